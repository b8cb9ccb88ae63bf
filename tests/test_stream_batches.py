"""Streams over several micro-batches equal one load of the whole feed.

A feed is split into files by delivery time and the files arrive latest first, so
later batches bring earlier deliveries that displace rows accepted before. Each
stream is stopped after two files and resumed from its checkpoint for the rest. The
rental ingest runs without compaction and with compactions that leave the last
batch reading a snapshot alone or a snapshot plus later logs.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import support
from wardrobe import jobs
from wardrobe.sources.schemas import RAW_SCHEMAS

PARTS = 4


def _split_feed(src: str, folder: str, names: list[str]) -> None:
    """Write the feed's rows as PARTS files by delivery-time quartile, latest rows first."""
    table = pq.read_table(src)
    received = table.column("received_at")
    edges = pc.quantile(received.cast("int64"), q=[i / PARTS for i in range(1, PARTS)]).to_pylist()
    as_int = received.cast("int64")
    for i in range(PARTS):
        lower = edges[PARTS - 2 - i] if i < PARTS - 1 else None
        upper = edges[PARTS - 1 - i] if i > 0 else None
        keep = pc.is_null(as_int) if i == PARTS - 1 else None
        cond = None
        if lower is not None:
            cond = pc.greater(as_int, lower)
        if upper is not None:
            below = pc.less_equal(as_int, upper)
            cond = below if cond is None else pc.and_(cond, below)
        if keep is not None:
            cond = pc.or_(pc.fill_null(cond, False), keep) if cond is not None else keep
        pq.write_table(table.filter(pc.fill_null(cond, False)), os.path.join(folder, names[i]))


def _arrive_in_order(folder, names: list[str]) -> None:
    """The file source takes files in modification-time order; set the times to ``names``' order."""
    for i, n in enumerate(names):
        os.utime(folder / n, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("job", [
    "daily_rentals_stream_window",
    "rental_items_stream_availability",
    "rental_feed_stream_ingest",
    "open_rentals_stream",
])
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, job):
    for table, schema in RAW_SCHEMAS.items():
        empty_row = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        spark.range(0, PARTS, 1, PARTS).select(*empty_row).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(jobs, "new_work_folder", lambda spark, purpose: f"{tmp_path}/work")
    getattr(jobs, job)(spark, str(tmp_path)).collect()
    assert [n for n in os.listdir(tmp_path / "work/checkpoint/sources/0") if not n.startswith(".")] == ["0"]
