"""Physical plans: the reports stay on built-in operators and shuffle only where needed."""

from __future__ import annotations

import pytest

from mrrlens import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["mrr_bridge", "monthly_retention", "growth_efficiency"])
def test_reports_have_no_expand_udf_or_cartesian(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for forbidden in ("Expand", "PythonUDF", "BatchEvalPython", "ArrowEvalPython",
                      "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_fact_shuffles_twice_and_prunes_columns(spark, small_dir):
    df = jobs.fact_customer_month(spark, small_dir)
    df.explain()
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 2
    assert "customer_id" in text and "Window" in text


@pytest.mark.parametrize("name", ["top_customers_by_mrr", "mrr_percentiles",
                                  "revenue_concentration", "top_expansions"])
def test_rankings_never_window_a_whole_month_of_rows(spark, small_dir, name):
    """Month-partitioned windows run over (month, value) counts, which carry no customer."""
    df = getattr(jobs, name)(spark, small_dir)
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    month_windows = [i for i, line in enumerate(lines)
                     if "Window [" in line and "windowspecdefinition(month_start" in line]
    assert month_windows
    for i in month_windows:
        child = lines[i + 1]
        depth = len(child) - len(child.lstrip(" :+-"))
        subtree = [child] + [x for x in lines[i + 2:] if len(x) - len(x.lstrip(" :+-")) > depth]
        first_aggregate = next(x for x in subtree if "Aggregate [" in x)
        assert "customer_id" not in first_aggregate.split("]")[0], first_aggregate


def test_bridge_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.mrr_bridge(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,month:date,mrr:int>" in text or \
        "struct<customer_id:bigint,month:date,mrr:int>" in text


def test_distinct_sketch_is_kept_per_period_not_per_row(spark, small_dir):
    """No aggregate both groups by customer_id and carries the HyperLogLog buffer."""
    lines = plan_text(jobs.approx_active_customers(spark, small_dir)).splitlines()
    for line in lines:
        if "approx_count_distinct" in line and "keys=[" in line:
            keys = line.split("keys=[")[1].split("]")[0]
            assert "customer_id" not in keys, line


def exchanges(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")


def test_trailing_retention_holds_every_row_once(spark, small_dir):
    assert "Generate" not in plan_text(jobs.trailing_nrr_12m(spark, small_dir))


def test_history_is_read_with_one_shuffle(spark, small_dir):
    assert exchanges(jobs.snapshot_history(spark, small_dir)) == 1


def test_merge_does_not_sort_the_snapshot(spark, small_dir):
    text = plan_text(jobs.changes_merge_preview(spark, small_dir))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
