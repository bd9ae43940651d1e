"""Column expressions: file naming, path parsing, set numbers and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions import setnum
from starload.functions.dates import utc_date
from starload.functions.paths import derive_file_name, file_name_for, is_marker, is_padded, path_date, split_first


def test_file_names_follow_the_naming_rule(spark):
    names = [("Catalog", "Sets"), ("Catalog", "InventoryParts"), ("Catalog", "Inventories"),
             ("Catalog", "PartCategories"), ("Catalog", "Inventory"), ("Catalog", "MyInventory"),
             ("Catalog", "inventoryParts"), ("Users", "Sets"), ("Users", "Profile")]
    df = spark.createDataFrame(names, "source string, dataset string")
    got = [r[0] for r in df.select(derive_file_name("source", "dataset")).collect()]
    assert got == ["sets.csv", "inventory_parts.csv", "inventories.csv", "partcategories.csv", "inventory_.csv",
                   "myinvento_ry.csv", "inventoryparts.csv", "sets.json", "profile.json"]
    assert [file_name_for(s, d) for s, d in names] == got


def test_file_name_override(spark):
    df = spark.createDataFrame([("Catalog", "Sets"), ("Catalog", "Parts")], "source string, dataset string")
    got = [r[0] for r in df.select(derive_file_name("source", "dataset", overrides={("Catalog", "Parts"): "p.csv"})).collect()]
    assert got == ["sets.csv", "p.csv"]


def test_path_parts(spark):
    paths = ["Catalog/Sets/2025/01/07/sets.csv/part-0.csv", "Catalog/Sets/2025/1/7/sets.csv/_SUCCESS",
             "Catalog/Sets/2025/02/30/x.csv", "Top", "Users/.tmp"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = df.select(split_first("path"), path_date("path"), is_padded("path"), is_marker("path")).collect()
    assert [r[0] for r in rows] == ["Catalog", "Catalog", "Catalog", "Top", "Users"]
    assert [r[1] for r in rows] == [dt.date(2025, 1, 7), dt.date(2025, 1, 7), None, None, None]
    assert [bool(r[2]) for r in rows] == [True, False, True, False, False]
    assert [r[3] for r in rows] == [False, True, False, False, True]


def test_set_number_parts(spark):
    raw = [("SW31234-1",), (" 6080-2 ",), ("abc-1",), ("60801",)]
    df = spark.createDataFrame(raw, "raw string").select(setnum.normalized("raw").alias("norm"))
    rows = df.select("norm", setnum.is_valid(F.col("norm")), *setnum.parts(F.col("norm"))).collect()
    assert [tuple(r) for r in rows] == [
        ("SW31234-1", True, "SW", 31234, 1),
        ("6080-2", True, "", 6080, 2),
        ("abc-1", False, None, None, None),
        ("60801", False, None, None, None),
    ]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _python_path_date(path):
    parts = path.split("/")
    if len(parts) < 5:
        return None
    y, m, d = parts[2], parts[3], parts[4]
    if not (len(y) == 4 and y.isascii() and y.isdigit() and 1 <= len(m) <= 2 and m.isascii() and m.isdigit()
            and 1 <= len(d) <= 2 and d.isascii() and d.isdigit()):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def test_column_rules_match_plain_python_on_random_input(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    seg = st.text(alphabet="ab9_./-", min_size=0, max_size=4)
    num = st.integers(min_value=0, max_value=2099).map(str)
    paths = st.builds(lambda s, y, m, d, f: "/".join([s, "Sets", y, m, d, f]),
                      seg, st.one_of(num, seg), st.one_of(st.integers(0, 13).map(str), st.just("07")),
                      st.one_of(st.integers(0, 32).map(str), st.just("31")), seg)
    names = st.text(alphabet="InventoryPartsABC", min_size=1, max_size=20)
    found = []

    @settings(max_examples=1, deadline=None)
    @given(st.lists(paths, min_size=50, max_size=50), st.lists(names, min_size=50, max_size=50))
    def collect(ps, ns):
        found.append((ps, ns))

    collect()
    ps, ns = found[0]
    df = spark.createDataFrame([(p, n) for p, n in zip(ps, ns)], "path string, dataset string")
    rows = df.select(path_date("path"), derive_file_name(F.lit("Catalog"), "dataset")).collect()
    assert [r[0] for r in rows] == [_python_path_date(p) for p in ps]
    assert [r[1] for r in rows] == [file_name_for("Catalog", n) for n in ns]
