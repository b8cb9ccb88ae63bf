"""Matching: customer households, duplicate candidates, misspelt names and products rented together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardrobe.functions.normalize import letters_only, normalized_email, normalized_phone
from wardrobe.operators.current import distinct_items, item_partitions
from wardrobe.operators.graph import component_labels
from wardrobe.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within_groups
from wardrobe.sources.tables import Tables


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, attribute): normalised phones and e-mails of rows with an id, tagged by kind."""
    rows = customers.filter(F.col("customer_id").isNotNull())
    contacts = F.array(
        F.when(normalized_phone("phone").isNotNull(), F.concat(F.lit("phone:"), normalized_phone("phone"))),
        F.when(normalized_email("email").isNotNull(), F.concat(F.lit("email:"), normalized_email("email"))),
    )
    return (rows.select("customer_id", F.explode(F.array_compact(contacts)).alias("attribute"))
            .distinct())


def customer_household_groups(t: Tables) -> DataFrame:
    """Each customer id with the smallest id linked to it by shared contacts, and the group size."""
    ids = t.customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    labels = component_labels(contact_edges(t.customers), "customer_id", "attribute")
    grouped = (ids.join(labels, "customer_id", "left")
               .select("customer_id", F.coalesce("label", "customer_id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


_PHONE_SQL = ("nullif(regexp_replace(regexp_replace(regexp_replace(phone, '[^0-9+]', '', 'g'), "
              "'^(\\+421|00421)', '0'), '^\\++$', ''), '')")

_CONTACT_PAIRS_SQL = f"""
WITH n AS (
  SELECT customer_id,
    {_PHONE_SQL} AS phone,
    nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email
  FROM customers WHERE customer_id IS NOT NULL
),
attr AS (
  SELECT DISTINCT customer_id, 'phone:' || phone AS a FROM n WHERE phone IS NOT NULL
  UNION SELECT DISTINCT customer_id, 'email:' || email FROM n WHERE email IS NOT NULL
),
edge AS (SELECT DISTINCT x.customer_id AS s, y.customer_id AS d FROM attr x JOIN attr y ON x.a = y.a)
"""

CUSTOMER_HOUSEHOLD_GROUPS_SQL = _CONTACT_PAIRS_SQL + """,
ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
reach AS (
  WITH RECURSIVE r(s, d) AS (
    SELECT customer_id, customer_id FROM ids
    UNION SELECT r.s, edge.d FROM r JOIN edge ON r.d = edge.s
  ) SELECT * FROM r
)
SELECT s AS customer_id, min(d) AS group_id, count(DISTINCT d) AS group_size FROM reach GROUP BY s
"""


def shared_phone_groups(t: Tables) -> DataFrame:
    """Normalised phones held by several customer ids, with how many hold each."""
    held = (t.customers.select("customer_id", normalized_phone("phone").alias("phone"))
            .filter(F.col("customer_id").isNotNull() & F.col("phone").isNotNull()).distinct())
    return held.groupBy("phone").agg(F.count(F.lit(1)).alias("customers")).filter("customers > 1")


SHARED_PHONE_GROUPS_SQL = f"""
SELECT p AS phone, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, {_PHONE_SQL} AS p FROM customers) n
WHERE p IS NOT NULL GROUP BY p HAVING count(DISTINCT customer_id) > 1
"""


def duplicate_customer_candidates(t: Tables, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs of distinct customer ids sharing a normalised phone number, with the (smallest) phone.

    Every pair within a phone group is part of the answer. Ids are made distinct per
    phone first, so copies of a row add nothing, and a phone shared by very many
    customers is paired block by block over many tasks (``pairs_within_groups``).
    """
    phones = (t.customers.filter(F.col("customer_id").isNotNull())
              .select("customer_id", normalized_phone("phone").alias("phone"))
              .filter(F.col("phone").isNotNull()).distinct())
    pairs = pairs_within_groups(phones, "phone", "customer_id", "customer_id_a", "customer_id_b", block_size)
    return pairs.groupBy("customer_id_a", "customer_id_b").agg(F.min("phone").alias("phone"))


DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""
WITH p AS (
  SELECT DISTINCT customer_id,
    {_PHONE_SQL} AS phone
  FROM customers WHERE customer_id IS NOT NULL
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, min(a.phone) AS phone
FROM p a JOIN p b ON a.phone = b.phone AND a.customer_id < b.customer_id
WHERE a.phone IS NOT NULL GROUP BY 1, 2
"""


def one_slip(a: Column, b: Column) -> Column:
    """Whether one letter added, left out or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))))
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def misspelt_customer_pairs(t: Tables, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs of customer ids in one city whose names are equal (0 slips) or one slip apart.

    Two words one slip apart have a form in common once each has lost at most one letter.
    Distinct names meet at the hashes of such forms and are then compared exactly; only
    names that match lead back to their customers.
    """
    city, first, last = (letters_only(c).alias(c) for c in ("city", "first_name", "last_name"))
    rows = t.customers.filter("customer_id IS NOT NULL").select("customer_id", city, first, last).dropna()
    named = rows.select("customer_id", F.concat_ws(" ", "city", "first_name", "last_name").alias("person")).distinct()
    equal = pairs_within_groups(named, "person", "customer_id", "customer_id_a", "customer_id_b", block_size)

    def forms(kept: int, changing: int) -> Column:
        word = F.get("words", F.lit(changing))
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
            F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
        return F.transform(F.array_distinct(F.concat(F.array(word), shorter)), lambda form: F.xxhash64(
            F.get("words", F.lit(0)), F.get("words", F.lit(kept)), F.lit(changing), form))

    people = named.select("person").distinct().withColumn("words", F.split("person", " "))
    meeting = people.select("person", F.explode(F.array_distinct(F.concat(forms(1, 2), forms(2, 1)))).alias("form"))
    a, b = F.split("name_a", " "), F.split("name_b", " ")
    close = (pairs_within_groups(meeting, "form", "person", "name_a", "name_b", block_size).select("name_a", "name_b").distinct()
             .filter(a[0] == b[0]).filter(((a[1] == b[1]) & one_slip(a[2], b[2])) | ((a[2] == b[2]) & one_slip(a[1], b[1]))))
    slipped = (close.join(named.toDF("a", "name_a"), "name_a").join(named.toDF("b", "name_b"), "name_b").filter("a <> b")
               .select(F.least("a", "b").alias("customer_id_a"), F.greatest("a", "b").alias("customer_id_b"), F.lit(1).alias("slips")))
    return (equal.select("customer_id_a", "customer_id_b", F.lit(0).alias("slips")).union(slipped)
            .groupBy("customer_id_a", "customer_id_b").agg(F.min("slips").alias("slips")))


MISSPELT_CUSTOMER_PAIRS_SQL = """
WITH n AS (
  SELECT DISTINCT customer_id AS id, regexp_replace(strip_accents(lower(city)), '[^\\p{L}]', '', 'g') AS city,
    regexp_replace(strip_accents(lower(first_name)), '[^\\p{L}]', '', 'g') AS f, regexp_replace(strip_accents(lower(last_name)), '[^\\p{L}]', '', 'g') AS l
  FROM customers WHERE customer_id IS NOT NULL)
SELECT a.id AS customer_id_a, b.id AS customer_id_b, min(CASE WHEN a.f = b.f AND a.l = b.l THEN 0 ELSE 1 END) AS slips
FROM n a JOIN n b ON a.city = b.city AND a.id < b.id
WHERE a.city <> '' AND a.f <> '' AND a.l <> '' AND b.f <> '' AND b.l <> ''
  AND ((a.f = b.f AND damerau_levenshtein(a.l, b.l) <= 1) OR (a.l = b.l AND damerau_levenshtein(a.f, b.f) <= 1))
GROUP BY ALL
"""


def product_co_rental_pairs(t: Tables, min_support: int = 5, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs of products sharing at least ``min_support`` distinct rentals.

    A pair can only reach the support if each product alone does, so items are first
    reduced to products in at least ``min_support`` rentals (a grouped count); only
    then are the items of each rental paired, a very large rental block by block. The
    pairs are dealt out before they are counted: most differ, so that counting them where
    they are made would only keep them all in memory.
    """
    items = distinct_items(t.rental_items)
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_support).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    pairs = pairs_within_groups(kept, "rental_id", "product_id", "product_a", "product_b", block_size)
    return (pairs.repartition(item_partitions(t.rental_items), "product_a", "product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("rentals_together"))
            .filter(F.col("rentals_together") >= min_support))


PRODUCT_CO_RENTAL_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT product_id, rental_id FROM rental_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS rentals_together
FROM i a JOIN i b ON a.rental_id = b.rental_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""
