"""Feeds with other columns than declared, and a stream with one start far in the future."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import customers_rows, products_rows
from wardrobe.sources.schemas import RAW_SCHEMAS
from wardrobe.sources.tables import SchemaMismatch, Tables, read_feed_files


def test_other_types_and_absent_columns_are_refused(spark, tmp_path):
    products = spark.createDataFrame(products_rows(), RAW_SCHEMAS["products"])
    for name, changed in {"narrow": products.withColumn("product_id", products.product_id.cast("int")), "absent": products.drop("material")}.items():
        changed.write.parquet(f"{tmp_path}/{name}/products.parquet")
        with pytest.raises(SchemaMismatch):
            Tables.from_folder(spark, f"{tmp_path}/{name}").products


def test_customers_without_an_id_column(spark, tmp_path):
    spark.createDataFrame(customers_rows(), RAW_SCHEMAS["customers"]).drop("customer_id").write.parquet(f"{tmp_path}/customers.parquet")
    assert {r.customer_id for r in Tables.from_folder(spark, str(tmp_path)).customers.collect()} == {None}


def test_files_with_different_columns(spark, tmp_path):
    customers = spark.createDataFrame(customers_rows(), RAW_SCHEMAS["customers"])
    files = {"no_mail": customers.drop("email"), "no_phone": customers.drop("phone"), "reversed": customers.select(*reversed(customers.columns))}
    for name, rows in files.items():
        rows.write.parquet(f"{tmp_path}/{name}")
    found = read_feed_files(spark, [f"{tmp_path}/{name}" for name in files], "customers")
    assert found.refused == {f"{tmp_path}/no_phone": ["phone"]}
    expected = [*customers_rows(), *[(*r[:4], None, *r[5:]) for r in customers_rows()]]
    assert sorted(map(tuple, found.rows.collect()), key=repr) == sorted(expected, key=repr)
