"""Reports over collections: what a task holds and what is shuffled must not follow the size of the pages."""

from __future__ import annotations

import pytest
from starload.plans import collection_reports as col
from starload.operators.collections import refetched_pages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [col.refetched_pages, col.page_completeness])
def test_pages_are_grouped_once_without_a_join(spark, small, report):
    assert "Join" not in plan(report(spark, small))


@pytest.mark.parametrize("report", [col.first_seen_owned, col.set_owner_counts_daily])
def test_owned_sets_are_dealt_over_all_partitions(spark, small, report):
    assert "REPARTITION_BY_NUM" in plan(report(spark, small))


def test_copies_differ_by_a_null_field_or_a_microsecond(spark):
    def page(doc_id, page, element):
        return f"SELECT {doc_id}L doc_id, 1L user_id, int(null) list_id, DATE'2025-01-02' load_date, {page} page, " \
               f"timestamp_seconds({doc_id}) fetched_at, {element} results"

    element = "array(named_struct('a', {}, 'at', TIMESTAMP'2025-01-02 00:00:00.{}'))"
    rows = [(1, 1, element.format("int(null)", "000001")), (2, 1, element.format("int(null)", "000001")),
            (3, 2, element.format("int(null)", "000001")), (4, 2, element.format("int(null)", "000002")),
            (5, 3, element.format("1", "0")), (6, 3, element.format("int(null)", "0"))]
    pages = spark.sql(" UNION ALL ".join(page(*r) for r in rows))
    got = {r.page: (r.copies, r.kept_doc_id, r.same_results) for r in refetched_pages(pages).collect()}
    assert got == {1: (2, 2, True), 2: (2, 4, False), 3: (2, 6, False)}
