"""Copying sources whose names, files and columns the library does not know. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from starload.operators.exact_types import with_exact_types
from starload.plans.ingest import ingest_any_source

DAY = dt.date(2025, 3, 4)


def land(root, source, dataset, name, text, day=DAY):
    folder = os.path.join(root, source, dataset, f"{day:%Y/%m/%d}")
    os.makedirs(folder)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_types_never_change_a_value(spark):
    columns = {
        "key": ["6080-1", "7140-2", None], "padded": ["007", "12", None], "count": ["0", "-12", None], "huge": ["9" * 30, "1", None],
        "price": ["12.50", "0.05", None], "ragged": ["1.5", "1.25", None], "zero": ["-0.00", "1.00", None], "day": ["2024-02-29", "1999-01-01", None],
        "no day": ["2024-02-30", "1999-01-01", None], "short.day": ["2024-2-3", "1999-01-01", None], "flag": ["true", "false", None],
        "Flag2": ["True", "false", None], "none": [None] * 3, "blank": [" 1", "2", None],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    typed = with_exact_types(df)
    changed = {c: t for c, t in typed.dtypes if t != "string"}
    assert changed == {"count": "bigint", "price": "decimal(20,2)", "day": "date", "flag": "boolean"}
    back = typed.select(*[typed[f"`{c}`"].cast("string").alias(c) for c in typed.columns])
    assert back.collect() == df.collect()
    assert with_exact_types(df.limit(0)).schema == df.schema


def test_sources_without_schema_are_copied_unchanged(spark, tmp_path):
    raw, curated = str(tmp_path / "raw"), str(tmp_path / "curated")
    land(raw, "Shop", "Purchases", "orders.csv", 'set_num,price,note\n6080-1,9.90,"a, ""b"""\n0070-1,,\n')
    land(raw, "Shop", "Returns", "returns.csv", "id\n1\n", DAY + dt.timedelta(days=1))
    land(raw, "Members", "Profile", "profile.json", '{"id": 1, "code": "01-02", "tag": null}\n{"id": 2, "code": "2024-01-01", "tag": null}\n')
    formats, names = {"Shop": "csv", "Members": "json"}, {("Shop", "Purchases"): "orders.csv"}

    status = {(r.source, r.dataset): tuple(r[2:]) for r in ingest_any_source(spark, raw, curated, formats, DAY, names).collect()}
    assert status == {("Members", "Profile"): ("profile.json", "skipped", None, None), ("Shop", "Purchases"): ("orders.csv", "skipped", None, None),
                      ("Shop", "Returns"): ("returns.csv", "missing", None, None)}
    assert not os.path.exists(curated)

    status = {(r.source, r.dataset): tuple(r[2:]) for r in ingest_any_source(spark, raw, curated, formats, DAY, names, "skip").collect()}
    assert status[("Shop", "Purchases")] == ("orders.csv", "loaded", 2, ["note", "price", "set_num"])
    assert status[("Members", "Profile")] == ("profile.json", "loaded", 2, ["code", "id", "tag"])
    rows = spark.read.parquet(f"{curated}/Shop/Purchases").collect()
    assert sorted((r.set_num, None if r.price is None else str(r.price), r.note) for r in rows) == [("0070-1", None, None), ("6080-1", "9.90", 'a, "b"')]
    assert {r.code for r in spark.read.parquet(f"{curated}/Members/Profile").collect()} == {"01-02", "2024-01-01"}


def test_the_day_is_today_by_default(spark, tmp_path):
    land(str(tmp_path / "raw"), "Shop", "Returns", "returns.csv", "id\n1\n", dt.date.today())
    status = ingest_any_source(spark, str(tmp_path / "raw"), str(tmp_path / "curated"), {"Shop": "csv"}).first()
    assert (status.status, status.rows) == ("loaded", 1)
