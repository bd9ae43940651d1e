"""Plan checks: filters and columns reach the scan, built-in expressions only on the hot paths."""

from __future__ import annotations

from starload.plans import collection_reports as col
from starload.plans import dimensions as dim


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(dim.item_dimension(spark, small, "2025-01-02"))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date,2025-01-02)" in plan
    assert "last_modified_dt" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_fact_reads_only_the_nested_set_number(spark, small):
    plan = _plan(dim.ownership_fact(spark, small))
    read = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "set_num" in read and "theme_id" not in read and "quantity" not in read


def test_no_python_in_core_reports(spark, small):
    for df in [dim.item_dimension(spark, small), col.collection_by_theme(spark, small), col.first_seen_owned(spark, small)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_small_lookup_is_broadcast_by_size(spark, small):
    plan = _plan(dim.item_dimension(spark, small, "2025-01-02"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_current_collection_reads_only_used_element_fields(spark, small):
    plan = _plan(col.collection_by_theme(spark, small))
    schemas = [line for line in plan.split("\n") if "results" in line and "ReadSchema" in line]
    assert schemas and all("include_spares" not in s and "set_img_url" not in s for s in schemas)


def test_merge_filters_target_keys_by_a_broadcast_of_the_source_keys(spark, small):
    from pyspark.sql import functions as F

    from starload.operators.tables import new_rows_for_merge
    from starload.sources.tables import read_day

    target = dim.build_ownership_fact(read_day(spark, small, "collection_pages", "2025-01-02"))
    source = dim.ownership_rows(read_day(spark, small, "collection_pages", "2025-01-03"))
    plan = _plan(new_rows_for_merge(target, source, ["user_id", "set_num"], {"Date": F.lit(None)}))
    assert "LeftSemi" in plan and "LeftAnti" in plan and "BroadcastExchange" in plan
