"""Erased customers: what stays, what goes, and what an interrupted erasure leaves."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from golden import customers_rows, golden
from wardrobe.plans import erasure
from wardrobe.plans import loading as ld


@pytest.fixture
def store(spark, tmp_path):
    """Two loads; the second brings a new customer and repeats the first load's, who go to quarantine."""
    store = ld.RentalStore(spark, str(tmp_path))
    ld.load_tables(golden(spark), store, "0001", ("customers",))
    new = (max(r[0] for r in customers_rows()) + 1, *customers_rows()[0][1:])
    ld.load_tables(golden(spark, customers=[*customers_rows(), new]), store, "0002", ("customers",))
    return store


def erase(store, *ids):
    return sorted(map(tuple, erasure.erase_customers(store, store.spark.createDataFrame([(i,) for i in ids], "customer_id long")).collect()))


def everything_stored(folder) -> str:
    """The rows of all files in the store, old copies included."""
    return "\n".join(str(row) for path in folder.rglob("*.parquet") for row in pq.ParquetFile(path).read().to_pylist())


def test_values_go_and_rows_stay(store, tmp_path):
    before = sorted(map(tuple, store.clean("customers").collect()))
    gone, stays = before[0], before[1:]
    assert str(gone[0]) in everything_stored(tmp_path) and gone[3] in everything_stored(tmp_path)
    quarantined = store.rejected("customers", "0002").count()
    # Unknown, repeated and missing ids change nothing.
    after = erase(store, gone[0], gone[0], None, 999_999)
    assert after == [(gone[0], *[None] * (len(gone) - 1)), *stays]
    rejected = store.rejected("customers", "0002").collect()
    assert len(rejected) == quarantined
    assert [r.phone for r in rejected if r.customer_id == gone[0]] == [None]
    assert all(r.phone for r in rejected if r.customer_id != gone[0])
    assert erase(store, gone[0]) == after


def test_two_requests_equal_one(store):
    first, second, *rest = sorted(map(tuple, store.clean("customers").collect()))
    erase(store, second[0])
    assert erase(store, first[0]) == [(r[0], *[None] * (len(r) - 1)) for r in (first, second)] + rest


def test_interrupted_erasure_is_finished(store, tmp_path, monkeypatch):
    before = sorted(map(tuple, store.clean("customers").collect()))
    replace, calls = erasure.replace_partitions, []

    def stops_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(erasure, "replace_partitions", stops_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        erase(store, *[r[0] for r in before])
    monkeypatch.setattr(erasure, "replace_partitions", replace)
    assert erase(store) == [(r[0], *[None] * (len(r) - 1)) for r in before]
    left = everything_stored(tmp_path)
    assert not any(value in left for row in before for value in (row[3], row[4]) if value)


def test_nothing_stored(spark, tmp_path):
    assert erase(ld.RentalStore(spark, str(tmp_path)), 1) == []
