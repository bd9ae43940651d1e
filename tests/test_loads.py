"""A hand-written two-day load and its edge cases, on landing files that the tests write themselves.

All set numbers, names and users below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcompare import rows_of
from starload.operators import tables as TB
from starload.operators.calendar import date_dimension
from starload.plans import ingest, loads
from starload.plans.dimensions import build_sets_dimension
from starload.schemas import CATALOGUE_SETS, COLLECTION_PAGE
from starload.sources.scans import scan_csv, scan_json

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


class Landing:
    """Writes landing files ``<root>/<Source>/<Dataset>/YYYY/MM/DD/<file>`` for a test."""

    def __init__(self, root):
        self.root = str(root)

    def write(self, source, dataset, day, name, text, part=None):
        folder = os.path.join(self.root, source, dataset, f"{day:%Y}", f"{day:%m}", f"{day:%d}")
        path = os.path.join(folder, name) if part is None else os.path.join(folder, name, part)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)

    def sets(self, day, rows):
        lines = ["set_num,name,year,theme_id,num_parts,img_url,last_modified_dt"]
        for num, name, theme in rows:
            theme_txt = "" if theme is None else str(theme)
            lines.append(f"{num},{name},2020,{theme_txt},10,img/{num}.jpg,2024-05-01T10:00:00.000000Z")
        self.write("Catalog", "Sets", day, "sets.csv", "\n".join(lines) + "\n")

    def themes(self, day, rows):
        lines = ["id,name,parent_id"] + [f"{i},{n}," for i, n in rows]
        self.write("Catalog", "Themes", day, "themes.csv", "\n".join(lines) + "\n")

    def profile(self, day, users):
        self.write("Users", "Profile", day, "profile.json", "".join(json.dumps({"user_id": u}) + "\n" for u in users))

    def owned(self, day, user, keys, doc_id=1):
        results = [None if k is None else {"set": {"set_num": k}} for k in keys]
        page = {"doc_id": doc_id, "user_id": user, "page": 1, "count": len(keys), "results": results}
        self.write("Users", "Sets", day, "sets.json", json.dumps(page) + "\n", part=f"part-{doc_id:05d}.json")


def golden(landing: Landing):
    landing.sets(D1, [("A-1", "Tower", 1), ("B-1", "Rover", 2), ("C-1", "Barge", 99)])
    landing.themes(D1, [(1, "Keep"), (2, "Orbit")])
    landing.profile(D1, [42])
    landing.owned(D1, 42, ["A-1", "C-1"])
    landing.sets(D2, [("A-1", "Tall Tower", 1), ("B-1", "Rover", 2), ("D-1", "Kite", None)])
    landing.themes(D2, [(1, "Keep"), (2, "Deep Orbit")])
    landing.profile(D2, [42])
    landing.owned(D2, 42, ["A-1", "D-1", "D-1"])


def warehouse(spark, tmp_path, raw) -> loads.Warehouse:
    return loads.Warehouse(str(raw), str(tmp_path / f"wh-{uuid.uuid4().hex[:6]}"), f"wh_{uuid.uuid4().hex[:8]}")


def names_and_themes(spark, wh):
    return sorted((r.SetNumber, r.SetName, r.Theme) for r in spark.table(wh.table("Sets")).collect())


def test_two_day_golden_scenario(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    wh = warehouse(spark, tmp_path, landing.root)

    fact = loads.full_load(spark, wh, D1)
    assert sorted((r.user_id, r.set_num, r.Profile_ID, r.Date, r.Price) for r in fact.collect()) == [
        (42, "A-1", None, None, None),
        (42, "C-1", None, None, None),
    ]
    assert names_and_themes(spark, wh) == [("A-1", "Tower", "Keep"), ("B-1", "Rover", "Orbit"), ("C-1", "Barge", None)]
    assert [r.user_id for r in spark.table(wh.table("Profile")).collect()] == [42]
    assert spark.table(wh.table("Date")).count() == 396

    loads.incremental_load(spark, wh, D2)
    after = sorted(
        (r.set_num, r.Profile_ID, r.Date, None if r.Price is None else float(r.Price))
        for r in spark.table(wh.table("OwnedSets")).collect()
    )
    assert after == [("A-1", 42, None, None), ("C-1", 42, None, None), ("D-1", 42, D2, 0.0), ("D-1", 42, D2, 0.0)]
    assert names_and_themes(spark, wh) == [("A-1", "Tall Tower", "Keep"), ("B-1", "Rover", "Deep Orbit"), ("D-1", "Kite", None)]
    dates = spark.table(wh.table("Date")).agg(F.count("*"), F.min("Date"), F.max("Date")).first()
    assert tuple(dates) == (34, dt.date(2024, 12, 1), D2)

    before = rows_of(spark.table(wh.table("OwnedSets")))
    loads.incremental_load(spark, wh, D2)
    assert rows_of(spark.table(wh.table("OwnedSets"))) == before


def test_full_load_refuses_existing_tables(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    with pytest.raises(TB.TableExistsError):
        loads.full_load(spark, wh, D1)


def test_daily_load_with_a_missing_input_changes_nothing(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    locations = {t: TB.table_location(spark, wh.table(t)) for t in loads.TABLES}
    with pytest.raises(ingest.MissingInputError):
        loads.incremental_load(spark, wh, dt.date(2025, 1, 4))
    assert {t: TB.table_location(spark, wh.table(t)) for t in loads.TABLES} == locations


def test_null_element_is_inserted_on_every_run(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    landing.owned(D2, 42, [None], doc_id=2)
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    loads.incremental_load(spark, wh, D2)
    loads.incremental_load(spark, wh, D2)
    fact = spark.table(wh.table("OwnedSets"))
    assert fact.where(F.col("set_num").isNull()).count() == 2
    assert fact.where(F.col("set_num") == "D-1").count() == 2


def test_catch_up_equals_one_daily_load_after_another(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    d3, d5 = dt.date(2025, 1, 4), dt.date(2025, 1, 6)
    landing.sets(d3, [("A-1", "Tall Tower", 1), ("E-1", "Crane", 2)])
    landing.themes(d3, [(1, "Keep"), (2, "Deep Orbit")])
    landing.profile(d3, [])
    landing.owned(d3, 42, ["E-1", "E-1", None, "A-1"])
    landing.owned(d3, 7, ["E-1"], doc_id=3)
    landing.themes(dt.date(2025, 1, 5), [(1, "Keep")])  # no catalogue that day: skipped
    landing.sets(d5, [("E-1", "Crane", 2)])
    landing.themes(d5, [(2, "Orbit")])
    landing.profile(d5, [7])
    landing.owned(d5, 42, ["E-1", "F-1"])
    landing.owned(d5, 7, ["E-1", None], doc_id=4)
    results = []
    for caught_up in (True, False):
        wh = warehouse(spark, tmp_path, landing.root)
        loads.full_load(spark, wh, D1)
        if caught_up:
            loads.catch_up_loads(spark, wh, d5)
            report = {r.run_date: r.status for r in loads.load_report(spark, wh).collect()}
        else:
            for day in (D2, d3, d5):
                loads.incremental_load(spark, wh, day)
        results.append((rows_of(spark.table(wh.table("OwnedSets"))), rows_of(spark.table(wh.table("Sets")))))
        assert loads.last_loaded_day(spark, wh) == d5
    assert results[0] == results[1]
    assert report[dt.date(2025, 1, 5)] == "skipped"


def test_resumed_catch_up_equals_uninterrupted(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    d3 = dt.date(2025, 1, 4)
    landing.sets(d3, [("A-1", "Tall Tower", 1)])
    landing.themes(d3, [(1, "Keep")])
    landing.profile(d3, [42])
    landing.owned(d3, 42, ["G-1"])
    whole = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, whole, D1)
    expected = rows_of(loads.catch_up_loads(spark, whole, d3))
    parts = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, parts, D1)
    loads.catch_up_loads(spark, parts, d3, stop_after=D2)
    assert loads.last_loaded_day(spark, parts) == D2
    assert rows_of(loads.catch_up_loads(spark, parts, d3)) == expected


@pytest.mark.parametrize(
    "policy,loaded",
    [("fail", []), ("skip", ["Alpha", "Gamma"]), ("stop", ["Alpha"])],
)
def test_missing_file_policies(spark, tmp_path, policy, loaded):
    landing = Landing(tmp_path / "raw")
    for name in ("Alpha", "Beta", "Gamma"):
        day = D1 if name != "Beta" else D2
        landing.write("Catalog", name, day, f"{name.lower()}.csv", "k,v\n1,x\n")
    curated = str(tmp_path / f"curated-{policy}")
    status = {r.dataset: r.status for r in ingest.ingest_source(spark, landing.root, curated, "Catalog", D1, policy).collect()}
    assert sorted(k for k, v in status.items() if v == "loaded") == loaded
    assert status["Beta"] == "missing"
    for name in ("Alpha", "Gamma"):
        assert os.path.exists(os.path.join(curated, "Catalog", name)) == (name in loaded)


def test_csv_keys_stay_strings_and_doubled_quotes_unescape(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    text = (
        "set_num,name,year,theme_id,num_parts,img_url,last_modified_dt\n"
        '6080-1,"say ""hi"", ok",1990,1,5,,\n'
        '7140-2, blank edges ,1999,,,img.jpg,2024-01-01T00:00:00.000000Z\n'
    )
    landing.write("Catalog", "Sets", D1, "sets.csv", text)
    rows = scan_csv(spark, f"{landing.root}/Catalog/Sets/*/*/*/sets.csv", CATALOGUE_SETS, root=landing.root).collect()
    got = {r.set_num: r for r in rows}
    assert set(got) == {"6080-1", "7140-2"}
    assert got["6080-1"].name == 'say "hi", ok'
    assert got["7140-2"].name == " blank edges "
    assert got["7140-2"].theme_id is None and got["6080-1"].img_url is None
    assert got["6080-1"].load_date == D1
    assert got["6080-1"].file_path == "Catalog/Sets/2025/01/02/sets.csv"


def test_csv_header_order_is_checked(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    landing.write("Catalog", "Sets", D1, "sets.csv",
                  "name,set_num,year,theme_id,num_parts,img_url,last_modified_dt\nTower,A-1,2020,1,10,x,\n")
    with pytest.raises(Exception):
        scan_csv(spark, f"{landing.root}/Catalog/Sets/2025/01/02/sets.csv", CATALOGUE_SETS).collect()


def test_pretty_printed_and_empty_json(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    pretty = {"doc_id": 5, "user_id": 1, "page": 1, "count": 1, "results": [{"set": {"set_num": "A-1"}}]}
    landing.write("Users", "Sets", D1, "sets.json", json.dumps(pretty, indent=2), part="part-1.json")
    landing.write("Users", "Sets", D1, "sets.json", json.dumps({"doc_id": 6, "user_id": 2, "page": 1, "count": 0,
                                                              "results": []}), part="part-2.json")
    df = scan_json(spark, f"{landing.root}/Users/Sets/2025/01/02/sets.json", COLLECTION_PAGE, multi_line=True)
    got = {r.doc_id: r.results for r in df.collect()}
    assert got[5][0]["set"]["set_num"] == "A-1" and got[6] == []
    assert df.select(F.explode("results")).count() == 1


def test_calendar_range(spark):
    assert date_dimension(spark, "2025-01-03", "2025-01-02").count() == 0
    cal = date_dimension(spark)
    assert cal.count() == 396
    assert cal.columns == ["Date", "Month", "Day", "Year"]
    first = cal.orderBy("Date").first()
    assert (first.Date, first.Month, first.Day, first.Year) == (dt.date(2024, 12, 1), 12, 1, 2024)


def test_duplicate_theme_id_multiplies_rows(spark):
    sets = spark.createDataFrame([("A-1", "Tower", 2020, 1, 10, "x")], "set_num string, name string, year int, theme_id int, num_parts int, img_url string")
    themes = spark.createDataFrame([(1, "Keep"), (1, "Castle")], "id int, name string")
    out = build_sets_dimension(sets, themes)
    assert sorted(r.Theme for r in out.collect()) == ["Castle", "Keep"]


def test_drifted_csv_fails_the_daily_load_and_keeps_the_warehouse(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    landing.write("Catalog", "Sets", D2, "sets.csv",
                  "set_num,name,year,theme_id,num_parts,img_url,last_modified_dt,set_url\n"
                  "A-1,Tower,2020,1,10,img/A-1.jpg,,http://example.invalid/a\n")
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    locations = {t: TB.table_location(spark, wh.table(t)) for t in loads.TABLES}
    before = rows_of(spark.table(wh.table("OwnedSets")))
    with pytest.raises(Exception):
        loads.incremental_load(spark, wh, D2)
    assert {t: TB.table_location(spark, wh.table(t)) for t in loads.TABLES} == locations
    assert rows_of(spark.table(wh.table("OwnedSets"))) == before


def test_two_profiles_stop_the_single_owner_load_before_writing(spark, tmp_path):
    from starload.plans import maintenance as mnt

    folder = tmp_path / "tables"
    pages = spark.createDataFrame(
        [(1, 4242, None, D1, 1, dt.datetime(2025, 1, 2, 1), 1, None, [{"set": {"set_num": "A-1"}}], "x"),
         (2, 4242, None, D2, 1, dt.datetime(2025, 1, 3, 1), 1, None, [{"set": {"set_num": "B-1"}}], "y")],
        "doc_id bigint, user_id bigint, list_id int, load_date date, page int, fetched_at timestamp, count int, "
        "next string, results array<struct<set:struct<set_num:string>>>, file_path string",
    )
    pages.write.parquet(str(folder / "collection_pages.parquet"))
    twice = spark.createDataFrame([(4242, "u", None, None, D2, "p"), (4242, "u", None, None, D2, "p")],
                                  "user_id bigint, username string, location string, last_activity timestamp, "
                                  "load_date date, file_path string")
    twice.write.parquet(str(folder / "profile_snapshots.parquet"))
    databases = {d.name for d in spark.catalog.listDatabases()}
    with pytest.raises(TB.ScalarTooManyRowsError):
        mnt.single_owner_load(spark, str(folder))
    assert {d.name for d in spark.catalog.listDatabases()} == databases


def test_lookup_on_unique_keys_keeps_the_row_count(spark, odd):
    from starload.sources.tables import read_day

    day = "2025-01-25"
    unique_themes = read_day(spark, odd, "theme_snapshots", day).dropDuplicates(["id"])
    sets = read_day(spark, odd, "set_snapshots", day)
    assert build_sets_dimension(sets, unique_themes).count() == sets.count()


def damaged(landing, day):
    """Lands a profile document that breaks off (made up for the test)."""
    landing.write("Users", "Profile", day, "profile.json", '{"user_id": 42, "userna')


def curated_rows(spark, wh):
    return [rows_of(spark.read.parquet(wh.curated(*d))) for d in sorted(loads.LOAD_INPUTS)]


def test_damaged_day_stops_the_catch_up_and_changes_nothing(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    d3 = dt.date(2025, 1, 4)
    landing.sets(d3, [("A-1", "Tall Tower", 1)])
    landing.themes(d3, [(1, "Keep")])
    landing.profile(d3, [42])
    landing.owned(d3, 42, ["G-1"])
    damaged(landing, d3)
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    loads.incremental_load(spark, wh, D2)
    before = rows_of(spark.table(wh.table("OwnedSets"))), curated_rows(spark, wh)
    with pytest.raises(Exception):
        loads.catch_up_loads(spark, wh, d3)
    assert loads.last_loaded_day(spark, wh) == D2
    assert (rows_of(spark.table(wh.table("OwnedSets"))), curated_rows(spark, wh)) == before


def test_failed_first_load_can_be_run_again(spark, tmp_path):
    landing = Landing(tmp_path / "raw")
    golden(landing)
    damaged(landing, D1)
    wh = warehouse(spark, tmp_path, landing.root)
    with pytest.raises(Exception):
        loads.full_load(spark, wh, D1)
    landing.profile(D1, [42])
    assert loads.full_load(spark, wh, D1).count() > 0


def test_json_reads_every_document_of_mixed_files(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"a": 1}\n{"a": 2}\n')
    (tmp_path / "pretty.json").write_text('{\n  "a": 3\n}\n')
    rows = scan_json(spark, str(tmp_path), T.StructType([T.StructField("a", T.LongType())]), multi_line=True)
    assert sorted(r.a for r in rows.collect()) == [1, 2, 3]
