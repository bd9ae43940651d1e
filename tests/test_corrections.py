"""Late days, undone loads and purchase prices, on landing files that the tests write themselves.

All set numbers, users and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowcompare import rows_of
from starload.operators import tables as TB
from starload.plans import corrections, ingest, loads
from test_loads import D1, Landing, curated_rows, warehouse

DAYS = [D1 + dt.timedelta(days=i) for i in range(4)]
OWNED = [{42: ["A-1", "B-1"], 7: ["A-1"]}, {42: ["A-1", "C-1", "C-1", None], 7: ["D-1"], 8: ["A-1"]},
         {42: ["C-1", "E-1"], 7: ["D-1", "D-1", "D-1", None]}, {42: ["F-1", "C-1"], 8: ["G-1"]}]
OWNER_FACT = "set_num string, Profile_ID long, Date date, Price decimal(10,2)"
PROFILES = [[42, 7], [7], [42], [42, 8]]


def land(root, without=None) -> Landing:
    """Four days, of which ``without`` lacks its catalogue."""
    landing = Landing(root)
    for i, day in enumerate(DAYS):
        if day != without:
            landing.sets(day, [("A-1", f"Tower {i}", 1)])
        landing.themes(day, [(1, f"Keep {i}")])
        landing.profile(day, PROFILES[i])
        for doc, (user, keys) in enumerate(OWNED[i].items()):
            landing.owned(day, user, keys, doc_id=10 * i + doc)
    return landing


def caught_up(spark, tmp_path, landing, end=DAYS[-1]):
    wh = warehouse(spark, tmp_path, landing.root)
    loads.full_load(spark, wh, D1)
    loads.catch_up_loads(spark, wh, end)
    return wh


def state(spark, wh):
    return [rows_of(spark.table(wh.table(t))) for t in loads.TABLES] + curated_rows(spark, wh) + [loads.last_loaded_day(spark, wh)]


def statuses(spark, wh):
    return {r.run_date: r.status for r in loads.load_report(spark, wh).collect()}


def test_a_late_day_leads_to_the_same_warehouse_as_one_in_time(spark, tmp_path):
    want = state(spark, caught_up(spark, tmp_path, land(tmp_path / "whole")))
    landing = land(tmp_path / "late", without=DAYS[1])
    wh = caught_up(spark, tmp_path, landing)
    before = state(spark, wh)
    assert statuses(spark, wh)[DAYS[1]] == "skipped" and before != want
    with pytest.raises(ingest.MissingInputError):
        corrections.backfill_day(spark, wh, DAYS[1])
    landing.sets(DAYS[1], [("A-1", "Tower 1", 1)])
    for day in (D1 - dt.timedelta(days=1), DAYS[-1] + dt.timedelta(days=1)):
        with pytest.raises(ValueError):
            corrections.backfill_day(spark, wh, day)
    assert state(spark, wh) == before
    corrections.backfill_day(spark, wh, DAYS[1])
    assert state(spark, wh) == want and statuses(spark, wh)[DAYS[1]] == "loaded"
    corrections.backfill_day(spark, wh, DAYS[1])
    assert state(spark, wh) == want


def test_a_single_owners_warehouse(spark, tmp_path):
    """Only user 42's rows count, sets are known by number alone, and a day with two profiles is left out."""
    landing = land(tmp_path / "raw")
    landing.profile(DAYS[2], [42, 42, 7])
    wh = replace(warehouse(spark, tmp_path, landing.root), owner=42)
    assert rows_of(loads.full_load(spark, wh, D1)) == rows_of(spark.createDataFrame(
        [("A-1", None, None, None), ("B-1", None, None, None)], OWNER_FACT))
    loads.catch_up_loads(spark, wh, DAYS[2])
    assert [statuses(spark, wh)[d] for d in DAYS[:3]] == ["loaded", "loaded", "ambiguous profile"]
    assert loads.last_loaded_day(spark, wh) == DAYS[1]
    before = state(spark, wh)
    with pytest.raises(TB.ScalarTooManyRowsError):
        loads.incremental_load(spark, wh, DAYS[2])
    assert state(spark, wh) == before
    fact = loads.incremental_load(spark, wh, DAYS[3])
    price = Decimal("0.00")
    assert rows_of(fact) == rows_of(spark.createDataFrame(
        [("A-1", 42, None, None), ("B-1", 42, None, None), *[("C-1", 42, DAYS[1], price)] * 2, (None, 42, DAYS[1], price),
         ("F-1", 42, DAYS[3], price)], OWNER_FACT))
    assert [r.user_id for r in spark.table(wh.table("Profile")).collect()] == [42]
    landing.profile(DAYS[2], [7])
    fact = corrections.backfill_day(spark, wh, DAYS[2])
    assert fact.where("set_num = 'E-1'").first() == ("E-1", 42, DAYS[2], price) and fact.count() == 7


def test_rolled_back_loads_can_be_loaded_again(spark, tmp_path):
    landing = land(tmp_path / "raw")
    wh = caught_up(spark, tmp_path, landing, end=DAYS[1])
    early = state(spark, wh)
    loads.catch_up_loads(spark, wh, DAYS[-1])
    late = state(spark, wh)
    corrections.roll_back_loads(spark, wh, DAYS[-1])
    with pytest.raises(ValueError):
        corrections.roll_back_loads(spark, wh, D1 - dt.timedelta(days=1))
    assert state(spark, wh) == late
    for _ in range(2):
        corrections.roll_back_loads(spark, wh, DAYS[1])
        assert state(spark, wh) == early
        assert [statuses(spark, wh)[d] for d in DAYS] == ["loaded", "loaded", "rolled back", "rolled back"]
        loads.catch_up_loads(spark, wh, DAYS[-1])
        assert state(spark, wh) == late and set(statuses(spark, wh).values()) == {"loaded"}
    corrections.roll_back_loads(spark, wh, D1)
    assert loads.last_loaded_day(spark, wh) == D1
    assert {r.SetName for r in spark.table(wh.table("Sets")).collect()} == {"Tower 0"}


@pytest.mark.parametrize("failing", ["Date", "OwnedSets"])
def test_a_load_that_fails_at_the_end_changes_nothing(spark, tmp_path, monkeypatch, failing):
    landing = land(tmp_path / "raw")
    wh = caught_up(spark, tmp_path, landing, end=DAYS[2])
    before, switch, failed = state(spark, wh), TB.switch_location, []

    def fails_once(session, table, location):
        if table == wh.table(failing) and not failed:
            failed.append(table)
            raise OSError("made-up failure for the test")
        switch(session, table, location)

    monkeypatch.setattr(TB, "switch_location", fails_once)
    with pytest.raises(OSError):
        loads.incremental_load(spark, wh, DAYS[3])
    assert state(spark, wh) == before
    loads.incremental_load(spark, wh, DAYS[3])
    assert loads.last_loaded_day(spark, wh) == DAYS[3]


def test_first_purchase_records_price_the_fact(spark, tmp_path):
    wh = caught_up(spark, tmp_path, land(tmp_path / "raw"))
    before = rows_of(spark.table(wh.table("OwnedSets")).select("user_id", "set_num", "Profile_ID"))
    day = dt.date
    purchases = spark.createDataFrame([
        (5, 42, "C-1", day(2019, 5, 1), 9.5, day(2025, 1, 3)), (4, 42, "C-1", day(2020, 5, 1), 8.5, day(2025, 1, 4)),
        (3, 42, "C-1", None, 7.5, day(2025, 1, 3)), (6, 42, "A-1", day(2026, 2, 1), None, day(2025, 1, 3)),
        (7, 42, None, day(2018, 1, 1), 1.0, day(2025, 1, 3)), (8, 7, "A-1 ", day(2018, 1, 1), 1.0, day(2025, 1, 3)),
    ], "purchase_id long, user_id long, set_num string, purchased_on date, price double, load_date date")
    for _ in range(2):
        fact = corrections.price_from_purchases(spark, wh, purchases)
        assert rows_of(fact.select("user_id", "set_num", "Profile_ID")) == before
        of = {(r.user_id, r.set_num): (None if r.Price is None else float(r.Price), r.Date) for r in fact.collect()}
        assert of[42, "C-1"] == (7.5, DAYS[1]) and of[42, "A-1"] == (None, day(2026, 2, 1)) and of[7, "A-1"] == (None, None)
        calendar = spark.table(wh.table("Date"))
        assert tuple(calendar.agg(F.min("Date"), F.max("Date"), F.count("*"), F.countDistinct("Date")).first()) == (
            day(2024, 12, 1), day(2026, 2, 1), 428, 428)


def test_an_update_from_two_rows_for_one_key_is_refused(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "k int, v string")
    one = spark.createDataFrame([(1, "x"), (2, None), (None, "y"), (None, "z"), (5, "q")], "k int, v string")
    assert sorted(map(str, TB.matched_update(target, one, ["k"], ["v"]).collect())) == sorted(map(str, [
        *spark.createDataFrame([(1, "x"), (2, None), (None, "c")], target.schema).collect()]))
    with pytest.raises(TB.AmbiguousMatchError):
        TB.matched_update(target, one.unionByName(one), ["k"], ["v"])
