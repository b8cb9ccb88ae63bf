"""Rental-shop analytics on Spark.

The package loads the seven raw feeds of a costume rental shop (customers, staff,
product catalogue, categories, product-to-category links, rental orders and the
products in each rental), validates and keys them, keeps product availability and
a stored price list current, and answers the shop's reports and analyses.

Everything is expressed with the DataFrame API so that Catalyst can push filters
and projections into the Parquet scans and pick join strategies at run time.

Layout:

* ``sources``   - declared table schemas, readers and writers.
* ``functions`` - column expressions: text parsing, format rules, normalisation.
* ``operators`` - reusable relational building blocks (current versions,
  consecutive keys, validation checks, graph components, interval sweeps).
* ``plans``     - the reports, analyses, exports and loading jobs.
* ``streaming`` - Structured Streaming versions of the feed jobs.
* ``jobs``      - one entry point per job, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
