"""Plan shapes that matter at scale: no Python in the record paths, one split
per line, partial aggregation before shuffles, no single-task windows over
records, column pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from flowtally.operators.parsing import parse_flows
from flowtally.plans import deliveries as D
from flowtally.plans import records as R
from flowtally.sources.tables import flow_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode: str | None = None) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode) if mode else df.explain()
    return buf.getvalue()


ROW_QUERIES = {
    "area_summary": R.area_summary,
    "totals_by_phone": R.totals_by_phone_query,
    "flow_distinct": R.flow_distinct,
    "top_phones_per_area": R.top_phones_per_area_query,
}


@pytest.mark.parametrize("name", sorted(ROW_QUERIES))
def test_no_python_in_record_paths(spark, sf0001, name):
    text = plan_text(ROW_QUERIES[name](spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_each_line_is_split_once(spark, sf0001):
    code = plan_text(parse_flows(flow_lines(spark, sf0001), on_error="drop"), "codegen")
    assert code.count(".split(") == 1


@pytest.mark.parametrize("name", ["area_summary", "totals_by_phone"])
def test_aggregations_combine_before_the_shuffle(spark, sf0001, name):
    assert "partial_" in plan_text(ROW_QUERIES[name](spark, sf0001))


def test_top_per_area_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(R.top_phones_per_area_query(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_positions_need_no_global_window(spark, sf0001):
    text = plan_text(R.sort_flows(spark, sf0001))
    assert "row_number()" not in text


def test_dictionary_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_text(R.area_lookup_table(spark, sf0001))


def _exchanges(text: str) -> tuple[int, int]:
    return text.count("Exchange hashpartitioning"), text.count("Exchange rangepartitioning")


def test_sort_job_shuffles_once_for_distinct_and_once_for_order(spark, sf0001):
    from flowtally.operators.records import format_lines
    from flowtally.plans.jobs import sorted_records

    records = parse_flows(flow_lines(spark, sf0001), on_error="drop")
    assert _exchanges(plan_text(format_lines(sorted_records(records, "distinct")))) == (1, 1)
    assert _exchanges(plan_text(format_lines(sorted_records(records, "keep_all")))) == (0, 1)


def test_per_phone_totals_shuffle_once(spark, sf0001):
    from flowtally.plans.jobs import phone_totals

    text = plan_text(phone_totals(flow_lines(spark, sf0001)))
    assert _exchanges(text) == (1, 0) and "partial_sum" in text


def test_repeated_lines_are_counted_without_copying_rows(spark, sf0001):
    assert "Expand" not in plan_text(D.duplicate_lines_by_edge(spark, sf0001))
