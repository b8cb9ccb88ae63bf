"""Plan shapes that matter at scale: filters reach the Parquet scan, unused columns are not read."""

from __future__ import annotations

import contextlib
import io

import pytest

from wardrobe import jobs
from wardrobe.operators import current
from wardrobe.plans import analytics
from wardrobe.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_due_day_windows_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.return_notices(spark, small_dir))
    assert "GreaterThanOrEqual(due_at," in plan and "LessThan(due_at," in plan
    assert "ReadSchema: struct<rental_id:bigint,due_at:timestamp_ntz>" in plan


def test_delivery_range_reaches_the_scan(spark, small_dir):
    df = analytics.rentals_delivered_between(Tables.from_folder(spark, small_dir), "2020-06-01", "2020-07-01")
    plan = _plan(df)
    assert "GreaterThan(received_at,2020-06-01T00:00)" in plan
    assert "LessThanOrEqual(received_at,2020-07-01T00:00)" in plan


def test_one_employee_is_filtered_in_the_scan_and_columns_pruned(spark, small_dir):
    plan = _plan(jobs.products_of_employee(spark, small_dir))
    assert "EqualTo(employee_id,1)" in plan
    assert "ReadSchema: struct<product_name:string,employee_id:bigint>" in plan


def test_geography_reads_only_its_columns(spark, small_dir):
    plan = _plan(jobs.customer_geography(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,city:string,country:string>" in plan


def test_customer_spend_is_aggregated_before_the_join(spark, small_dir):
    # The physical plan prints the root first: an aggregation below the join appears after it.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.customer_totals(spark, small_dir).explain()
    plan = out.getvalue()
    assert "Join" in plan and "partial_sum(price#" in plan
    assert plan.index("Join") < plan.index("partial_sum(price#")


@pytest.mark.parametrize("job", ["category_rental_counts", "event_category_counts", "product_co_rental_pairs"])
def test_joined_rows_are_dealt_out_before_they_are_counted(spark, small_dir, job):
    # Between the last join and the exchange above it nothing may hold a key for each joined row.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, job)(spark, small_dir).explain()
    above = out.getvalue().split("Join", 1)[0]
    assert "Aggregate" not in above[above.rindex("Exchange"):]


@pytest.mark.parametrize("job", ["category_rental_counts", "event_category_counts", "product_co_rental_pairs"])
def test_counting_partitions_follow_the_items(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(current, "ITEMS_PER_PARTITION", 50)
    items = Tables.from_folder(spark, small_dir).rental_items.count()
    assert f", {items // 50})" in _plan(getattr(jobs, job)(spark, small_dir))
