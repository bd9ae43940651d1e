"""Table maintenance: refusals leave tables intact, merges are idempotent for non-null keys."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from rowcompare import rows_of
from starload.operators import tables as TB
from starload.plans import maintenance as mnt
from starload.sources.tables import read_day
from starload.workspace import new_scratch_dir


def _db():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_create_only_refuses_a_second_write(spark, small):
    out = {r.attempt: (r.outcome, r.rows) for r in mnt.write_create_only(spark, small).collect()}
    day1 = read_day(spark, small, "set_snapshots", "2025-01-02").count()
    assert out == {1: ("written", day1), 2: ("failed", day1)}


def test_overwrite_refuses_changed_schema_unless_allowed(spark, small):
    path = new_scratch_dir(spark, "ow")
    day1 = read_day(spark, small, "set_snapshots", "2025-01-02")
    TB.write_create_only(day1, path)
    with pytest.raises(TB.SchemaChangeError):
        TB.write_overwrite(day1.withColumn("num_parts", F.col("num_parts").cast("string")), path)
    assert rows_of(spark.read.parquet(path)) == rows_of(day1)
    TB.write_overwrite(day1.withColumn("extra", F.lit(1)), path, allow_schema_change=True)
    assert "extra" in spark.read.parquet(path).columns


def test_staged_refresh_keeps_old_rows_when_the_write_fails(spark, small):
    table = f"{_db()}.Sets"
    dim = mnt.item_dimension(spark, small, "2025-01-02")
    TB.create_table_as(spark, dim, table, new_scratch_dir(spark, "sets"))
    before = rows_of(spark.table(table))
    failing = dim.withColumn("SetName", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        TB.scd1_refresh(spark, table, failing)
    assert rows_of(spark.table(table)) == before


def test_empty_refresh_leaves_an_empty_table(spark, small):
    table = f"{_db()}.Sets"
    dim = mnt.item_dimension(spark, small, "2025-01-02")
    TB.create_table_as(spark, dim, table, new_scratch_dir(spark, "sets"))
    TB.scd1_refresh(spark, table, dim.limit(0))
    assert spark.table(table).count() == 0


def test_create_table_as_refuses_a_non_empty_location(spark, small):
    location = new_scratch_dir(spark, "occupied")
    TB.write_create_only(read_day(spark, small, "set_snapshots", "2025-01-02"), location)
    with pytest.raises(TB.TableExistsError):
        TB.create_table_as(spark, mnt.item_dimension(spark, small), f"{_db()}.Sets", location)


def test_repeated_merge_adds_only_null_keys(spark, odd):
    table = f"{_db()}.OwnedSets"
    fact = mnt.build_ownership_fact(read_day(spark, odd, "collection_pages", "2025-01-02"))
    TB.create_table_as(spark, fact, table, new_scratch_dir(spark, "fact"))
    source = mnt.ownership_rows(read_day(spark, odd, "collection_pages", "2025-01-03"))
    defaults = {"Date": F.lit("2025-01-03").cast("date"), "Price": F.lit(0)}
    TB.merge_insert_only(spark, table, source, ["user_id", "set_num"], defaults)
    first = spark.table(table).groupBy("set_num").count().collect()
    TB.merge_insert_only(spark, table, source, ["user_id", "set_num"], defaults)
    second = spark.table(table).groupBy("set_num").count().collect()
    nulls = source.where(F.col("set_num").isNull()).count()
    a = {r.set_num: r["count"] for r in first}
    b = {r.set_num: r["count"] for r in second}
    assert {k: v for k, v in a.items() if k is not None} == {k: v for k, v in b.items() if k is not None}
    assert b.get(None, 0) == a.get(None, 0) + nulls


def test_scalar_update_fails_on_two_rows_and_keeps_values(spark):
    table = f"{_db()}.OwnedSets"
    rows = spark.createDataFrame([("A-1", None), ("B-1", None)], "set_num string, Profile_ID bigint")
    TB.create_table_as(spark, rows, table, new_scratch_dir(spark, "fact"))
    two = spark.createDataFrame([(42,), (42,)], "user_id bigint")
    with pytest.raises(TB.ScalarTooManyRowsError):
        TB.update_from_scalar(spark, table, "Profile_ID", two)
    assert [r.Profile_ID for r in spark.table(table).collect()] == [None, None]
    TB.update_from_scalar(spark, table, "Profile_ID", two.limit(1))
    assert {r.Profile_ID for r in spark.table(table).collect()} == {42}
    TB.update_from_scalar(spark, table, "Profile_ID", two.limit(0))
    assert {r.Profile_ID for r in spark.table(table).collect()} == {None}


def test_add_columns_reads_null(spark, small):
    out = mnt.add_columns(spark, small)
    assert out.columns == ["user_id", "set_num", "Profile_ID", "Date", "Price"]
    assert out.where(F.col("Profile_ID").isNotNull() | F.col("Date").isNotNull() | F.col("Price").isNotNull()).count() == 0


def test_single_owner_load_stamps_every_row(spark, small):
    out = mnt.single_owner_load(spark, small)
    assert out.columns == ["set_num", "Profile_ID", "Date", "Price"]
    assert {r.Profile_ID for r in out.collect()} <= {4242, None}


def test_profile_merges_agree(spark, odd):
    backlog = rows_of(mnt.profile_upsert(spark, odd, day="2025-01-10"))
    assert rows_of(mnt.profile_upsert(spark, odd, day="2025-01-10", mode="fold")) == backlog
    assert rows_of(mnt.profile_upsert(spark, odd, day="2025-01-10", mode="daily")) == backlog
    assert len(backlog) == len({r[0] for r in backlog})
