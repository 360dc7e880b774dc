"""Scalability tests: skew handling, predicate pushdown and avoiding pairwise joins."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardtide.operators import graph, relational
from cardtide.plans import (
    cohorts,
    cohorts_sql,
    dashboards,
    engagement,
    lifecycle,
    quality,
    support,
    support_sql,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.events import rows_per_task, rows_scanned
from tests.made_up import make_card, make_company, make_transactions, ticket, update


def executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    fact_df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 'hot', string(id % 997))")
    )
    dim_df = spark.range(500).groupBy(F.col("id").cast("string").alias("key")).count()
    assert "skew=true" in executed_plan(
        relational.lookup(fact_df, dim_df, ["key"], how)
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_across_partitions_match_global_sort(spark, many_slices, within):
    rng = random.Random(1)
    players = [
        (rng.choice(["hot", "hot", "hot", "", None]), rng.randrange(5), number)
        for number in range(600)
    ]
    groups = defaultdict(list)
    for player in sorted(players, key=lambda player: (-player[1], player[2])):
        groups[player[0] if within else None].append(player)
    expected = [
        (*row, rank, len(group))
        for group in groups.values()
        for rank, row in enumerate(group, start=1)
    ]
    df = spark.createDataFrame(players, "team string, score int, number int")
    assert_same_rows(
        relational.with_row_number(df, [F.desc("score"), "number"], within).collect(),
        expected,
    )


def test_explode_range_distributes_large_range_across_tasks(spark):
    exploded_df = relational.explode_range(
        spark.sql("SELECT explode(array(1L, 2L, 2000001L)) AS n"), "i", 2, "n"
    )
    summary_df = exploded_df.groupBy("n").agg(
        F.count("*"), F.min("i"), F.max("i"), F.sum("i")
    )
    assert rows(summary_df) == [
        (2, 1, 2, 2, 2),
        (2_000_001, 2_000_000, 2, 2_000_001, sum(range(2, 2_000_002))),
    ]
    assert (
        exploded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_000_000
    )


def test_salted_lookup_splits_hot_key_regardless_of_byte_size(
    spark, tmp_path, many_slices
):
    fact_df = spark.range(30_000).withColumn(
        "key", F.expr("if(id % 2 = 0, NULL, id % 101)")
    )
    dim_df = spark.sql("SELECT explode(array(NULL, 1L)) AS key, 1 AS found")
    counts_df = relational.salted_lookup(fact_df, dim_df, ["key"], spread_by="id").agg(
        F.count("*"), F.sum("found")
    )
    assert max(rows_per_task(spark, tmp_path / "log", counts_df.collect)) < 12_000
    assert rows(counts_df) == [(30_000, 15_149)]


@pytest.mark.parametrize("stickiness", [0.0, 0.9, 0.995])
def test_status_intervals_of_skewed_ticket_are_merged_across_partitions(
    spark, data, many_slices, stickiness
):
    rng, status, updates = random.Random(2), "new", []
    for i in range(900):
        status = (
            status
            if rng.random() < stickiness
            else rng.choice(["new", " New", "solved", None])
        )
        updates.append(
            update(i, ticket("hot" if i % 10 else f"K{i % 7}", status=status), i // 4)
        )
    data_dir = data(ticket_updates=updates + updates[::5])
    assert_matches_sql(
        support.ticket_time_in_status(spark, data_dir),
        support_sql.TICKET_TIME_IN_STATUS,
        data_dir,
    )


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    iterations, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda edges: iterations.append(1) or materialize(edges)
    )
    nodes = random.Random(3).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (n + 1, n) for n in range(1000, 1200)
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "node int, parent int")
    )
    assert rows(components_df) == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in range(1001, 1201)
    ]
    assert len(iterations) <= 12


def test_thousands_of_companies_with_same_name_form_one_alias_group(spark, data):
    companies = [
        make_company(f"C{n:04}", company_name="Same Ltd." if n % 2 else "same ltd")
        for n in range(5000)
    ]
    cards = [
        make_card("K", "C4999"),
        make_card("K", "linked"),
        make_card("L", "linked"),
        make_card("L", "ghost"),
        make_card("M", "ghost"),
    ]
    data_dir = data(
        companies=[*companies, make_company("linked"), make_company("alone")],
        cards=[*cards, make_card("M", "alone")],
    )
    groups_df = (
        lifecycle.company_alias_groups(spark, data_dir)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert rows(groups_df) == [("C0000", 5001, 5001), ("alone", 1, 1)]


def test_churn_flags_prune_columns_and_avoid_shuffling_transactions(
    spark, messy_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(lifecycle.churn_flag_counts(spark, messy_dir))
    assert "LessThanOrEqual(transaction_date,2024-06-30)" in plan
    assert "transaction_id" not in plan and "merchant_name" not in plan
    assert set(re.findall(r"hashpartitioning\((\w+)#\d+, 4\)", plan)) == {
        "company_id",
        "churn_flag",
    }


def test_feature_window_runs_over_daily_aggregates(spark, messy_dir):
    plan = executed_plan(lifecycle.features_dashboard(spark, messy_dir))
    assert re.search(
        r"Window .*HashAggregate\(keys=\[company_id#\d+, transaction_date#\d+\]",
        plan,
        re.DOTALL,
    )
    assert len(re.findall(r"FileScan parquet \[transaction_id", plan)) == 1


def test_top_companies_applies_partial_window_limit_before_shuffle(spark, messy_dir):
    plan = executed_plan(dashboards.top_companies_by_month(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_engagement_scans_transactions_once_plus_one_date_scan(spark, data, tmp_path):
    data_dir = data(
        transactions=make_transactions("A", *[day % 90 for day in range(5000)])
    )
    scanned = rows_scanned(
        spark,
        tmp_path / "log",
        lambda: rows(engagement.company_month_engagement(spark, data_dir)),
    )
    assert 2 * 5000 <= scanned < 2.1 * 5000


def test_early_signal_curve_counts_pairs_across_partitions(
    spark, messy_dir, many_slices
):
    assert_matches_sql(
        cohorts.early_signal_curve(spark, messy_dir),
        cohorts_sql.EARLY_SIGNAL_CURVE,
        messy_dir,
    )
