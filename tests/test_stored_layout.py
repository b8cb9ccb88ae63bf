"""What the storing jobs read, refuse and leave behind."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import T0, golden
from wardrobe import jobs
from wardrobe.plans import loading as ld
from wardrobe.plans import storing
from wardrobe.sources.tables import SchemaMismatch


@pytest.mark.parametrize("name,kind", [("product_id", "int"), ("price", "decimal(10,2)"), ("material", None)])
def test_product_scan_refuses_other_columns(spark, small_dir, tmp_path, name, kind):
    products = spark.read.parquet(f"{small_dir}/products.parquet")
    (products.withColumn(name, products[name].cast(kind)) if kind else products.drop(name)).write.parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(SchemaMismatch, match=name):
        jobs.table_scan(spark, str(tmp_path))


def test_buckets_follow_size_and_leave_no_table(spark, small_dir, tmp_path):
    before = spark.catalog.listTables()
    t = golden(spark)
    results = [storing.workload_on_bucketed(t.products, t.employees, f"{tmp_path}/{n}", rows_per_bucket=n) for n in (1, 1000)]
    assert sorted(map(tuple, results[0].collect())) == sorted(map(tuple, results[1].collect())) == [("Nora", "Pike", 3), ("Otis", "Reed", 2)]
    files = [{f.name.split("_")[-1] for f in (tmp_path / n / "products").glob("part*")} for n in ("1", "1000")]
    assert len(files[0]) > len(files[1]) == 1
    assert spark.catalog.listTables() == before


def rows_scanned(df) -> int:
    """Rows that the scan of a plan without shuffles returned, before any filter."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_small_batch_reads_few_stored_rows(spark, tmp_path):
    day = dt.datetime(2021, 6, 9)
    rental = lambda i: (i, "2021-06-01", day, "gala", "12,50", 10, 201, T0)
    store = ld.RentalStore(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ld.load_tables(golden(spark, rentals=[rental(i) for i in range(8000)]), store, "0001", ["rentals"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # One old rental is sent again, with two new ones.
    batch = golden(spark, rentals=[rental(i) for i in (17, 9000, 9001)])
    near = store.clean("rentals").filter(ld.key_ranges(batch.rentals, "rental_id")).select("rental_id")
    assert 1 <= rows_scanned(near) < 2000
    accepted = ld.load_tables(batch, store, "0002", ["rentals"])["rentals"]
    assert sorted(r.rental_id for r in accepted.collect()) == [9000, 9001]
    assert [(r.rental_id, r.reject_rules) for r in store.rejected("rentals", "0002").collect()] == [(17, ["primary_key"])]
