"""Physical plans: aggregations shuffle once with a partial step before the
shuffle, scans read only the columns used, and nothing runs in Python
unless the operator is a sketch."""

import pytest

from tallyspark.operators.reconcile import diff_report
from tallyspark.plans import departments, reconciliation, words
from tallyspark.plans.tables import table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_region_average_one_shuffle_partial_and_pruned(spark, sf001):
    plan = _plan(departments.region_average(spark, sf001))
    assert _exchanges(plan) == 1
    assert "partial_avg" in plan
    assert "nom_departement" not in plan.split("ReadSchema:")[1]
    assert "Python" not in plan


def test_word_count_one_shuffle_no_python(spark, sf001):
    df = words.word_count(spark, sf001)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning(word") == 1
    assert "partial_count" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_table_diff_is_one_shuffle_over_both_tables(spark, sf001):
    plan = _plan(reconciliation.table_diff(spark, sf001))
    assert _exchanges(plan) == 1
    assert "partial_bit_or" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("n", [20, 2000])
def test_diff_report_examples_are_a_bounded_top_n(spark, sf001, n):
    actual, expected = (table(spark, sf001, t).select("row_id", "label") for t in ("actual_rows", "expected_rows"))
    plan = _plan(diff_report(actual, expected, n=n))
    assert plan.count(f"TakeOrderedAndProject(limit={n}") == 2 and "Window" not in plan


def test_top_words_is_a_bounded_top_n(spark, sf001):
    plan = _plan(words.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_sort_rows_has_no_single_partition_sort(spark, sf001):
    plan = _plan(reconciliation.expected_in_order(spark, sf001))
    # Only the per-partition offsets (one row per partition) are gathered.
    assert plan.count("SinglePartition") == 1 and "BroadcastExchange" in plan
    assert plan.index("Window") < plan.index("SinglePartition") < plan.index("HashAggregate(keys=[__part")


def test_with_group_average_does_not_use_a_window(spark, sf001):
    plan = _plan(departments.departments_with_region_average(spark, sf001))
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = table(spark, sf001, "departements").where("code_region = '41'").select("code_departement")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(code_region), EqualTo(code_region,41)]" in plan


def test_word_queries_never_deal_out_their_lines(spark, sf001):
    for query in (words.word_count, words.tokenized_lines, words.word_file_frequency, words.text_file_stats):
        assert "RoundRobin" not in _plan(query(spark, sf001))


def test_distinct_word_sketches_are_united_in_two_steps(spark, sf001):
    plan = _plan(words.approx_distinct_words(spark, sf001))
    assert plan.count("hashpartitioning(__bucket") == 1 and "hll_union_agg" in plan


def test_word_splitting_stays_in_generated_code(spark, sf001):
    df = words.word_count(spark, sf001)
    df.collect()
    # Adaptive execution shows the code-generation stages in the final plan.
    plan = _plan(df).split("Initial Plan")[0]
    # Generate, the empty-word filter and the partial count share one codegen stage.
    stage = [line for line in plan.split("\n") if "partial_count" in line][0]
    assert stage.lstrip(" :+-").startswith("*(")
    assert any(line.lstrip(" :+-").startswith("*(") and "Generate" in line for line in plan.split("\n"))
