"""Tests for the persisted output of batch jobs, including reruns and interrupted runs."""

import pytest
from pyspark.sql import functions as F

from cardtide.operators import integrity
from cardtide.plans import (
    cleaning,
    cleaning_sql,
    dashboards,
    dashboards_sql,
    engagement_sql,
    lifecycle_sql,
    refresh,
    refresh_sql,
    risk_sql,
)
from cardtide.sources.inputs import SchemaError
from cardtide.sources.schemas import CARDS, COMPANIES, ENTITIES
from cardtide.sources.table import Table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    rows,
)
from tests.failures import stopping_at
from tests.made_up import (
    days_before_as_of,
    make_card,
    make_company,
    make_transactions,
    ticket,
    write_table,
)

# Synthetic CSV export: two valid lines around an empty one, then one with too few fields and one with an unparseable limit.
CARD_LINES = [
    'K1,A,"Doe, ""J""",,2024-01-02,tbd,live,500',
    "",
    "K2,A,,,,,,",
    "K3,A",
    "K4,A,,,,,,lots",
]


def stored(spark, output_dir: str, table_name: str):
    return Table(spark, f"{output_dir}/{table_name}").read()


def get_table_versions(spark, output_dir: str) -> dict[str, int]:
    return {
        name: Table(spark, f"{output_dir}/{name}").version().number
        for name in refresh.RELATIONS
    }


def test_cleaning_overwrites_table_and_reports_violations_without_dropping_invalid_rows(
    spark, data, out, caplog
):
    cleaning.clean_cards(spark, data(cards=[make_card("old", "A")]), out)
    cards = [
        make_card("K", "A"),
        make_card("K", "ghost"),
        make_card(None, None),
        *[make_card("L", "A", activation_date="tbd")] * 2,
    ]
    cleaning.clean_cards(
        spark,
        data(
            cards=cards, companies=[make_company("A"), make_company("A", plan="Plus")]
        ),
        out,
    )
    assert rows(stored(spark, out, "clean_cards"), "card_id") == [
        (None,),
        ("K",),
        ("K",),
        ("L",),
    ]
    assert rows(stored(spark, out, "clean_cards_faults").drop("table_name")) == [
        ("activation_date", "unreadable", "tbd", 2),
        ("card_id", "duplicate_key", "K", 2),
        ("card_id", "null_key", None, 1),
        ("company_id", "unknown_parent", "ghost", 1),
    ]
    assert "cards_raw.card_id: duplicate_key in 2 rows" in caplog.text


def test_spending_view_changes_only_when_snapshot_is_refreshed(spark, data, out):
    assert (
        cleaning.qualifying_transactions(
            spark, data(transactions=make_transactions("A", 40, 5)), out
        ).count()
        == 1
    )
    data_dir = data(transactions=make_transactions("A", 70, 40, 5))
    assert cleaning.qualifying_transactions(spark, data_dir, out).count() == 1
    cleaning.trim_last_month(spark, data_dir, out)
    assert cleaning.qualifying_transactions(spark, data_dir, out).count() == 2


def test_spending_view_reads_stored_snapshot_even_without_output_dir(spark, data):
    files = cleaning.qualifying_transactions(
        spark, data(transactions=make_transactions("A", 40, 5))
    ).inputFiles()
    assert files and all("/trim_last_month/" in file for file in files)


def test_enforce_keys_leaves_no_violations_and_reconciles_row_counts(
    spark, messy_dir, out
):
    reported_counts = rows(cleaning.enforce_keys(spark, messy_dir, out))
    accepted = {
        entity: cleaning.read_accepted_rows(spark, out, entity) for entity in ENTITIES
    }
    stored_counts = []
    for entity in ENTITIES:
        assert integrity.find_key_violations(
            accepted[entity], entity, accepted
        ).isEmpty()
        reason_counts = (
            cleaning.read_quarantined_rows(spark, out, entity)
            .groupBy("reason")
            .count()
            .collect()
        )
        stored_counts += [
            (entity.name, *row)
            for row in [("accepted", accepted[entity].count()), *reason_counts]
        ]
    assert_same_rows(stored_counts, reported_counts)


def test_quarantine_cascades_to_child_rows_and_clears_on_corrected_rerun(
    spark, data, out
):
    child_tables = {
        "cards": [make_card("K", "A")],
        "transactions": make_transactions(None, 1, card_id="K"),
    }
    cleaning.enforce_keys(
        spark,
        data(
            companies=[make_company("A"), make_company("A", plan="Plus")],
            **child_tables,
        ),
        out,
    )
    assert rows(spark.table("clean_transactions_quarantined"), "reason") == [
        ("missing_card",)
    ]
    cleaning.enforce_keys(spark, data(companies=[make_company("A")]), out)
    assert spark.table("clean_transactions_quarantined").isEmpty()
    assert spark.table("clean_transactions_accepted").count() == 1


def test_interrupted_refresh_resumes_and_publishes_expected_rows(spark, messy_dir, out):
    with stopping_at("features_dashboard"):
        refresh.full_refresh(spark, messy_dir, out)
    pending_tables = {
        name for name, version in get_table_versions(spark, out).items() if not version
    }
    assert pending_tables == {"features_dashboard", "early_stage_risk"}

    refresh.full_refresh(spark, messy_dir, out, database="default")
    assert set(get_table_versions(spark, out).values()) == {1}
    other_session = spark.newSession()
    modules = (cleaning_sql, lifecycle_sql, engagement_sql, risk_sql)
    statements = {
        name.lower(): sql for module in modules for name, sql in vars(module).items()
    }
    for name in refresh.RELATIONS:
        assert_matches_sql(other_session.table(name), statements[name], messy_dir)
    assert_matches_sql(
        spark.sql(refresh.ACCOUNT_OVERVIEW), refresh_sql.ACCOUNT_OVERVIEW, messy_dir
    )


def test_refresh_rebuilds_tables_affected_by_changed_rules_or_inputs(spark, data, out):
    data_dir = data(tickets=[ticket("K", resolved_date=days_before_as_of(-3))])
    later_as_of = days_before_as_of(-3)
    refresh.full_refresh(spark, data_dir, out)
    assert spark.table("support_tickets_snapshot").count() == 0
    refresh.full_refresh(spark, data_dir, out, later_as_of)
    assert (
        spark.table("support_tickets_snapshot").count()
        == get_table_versions(spark, out)["clean_tickets"]
        == 1
    )
    refresh.full_refresh(
        spark, data(tickets=[ticket("K"), ticket("L")]), out, later_as_of
    )
    assert spark.table("support_tickets_snapshot").count() == 2


def test_refresh_writes_nothing_on_input_schema_mismatch(spark, data, tmp_path, out):
    data_dir = data()
    write_table(tmp_path / "data/cards_raw.parquet", COMPANIES, [])
    with pytest.raises(SchemaError):
        refresh.full_refresh(spark, data_dir, out)
    assert not any(get_table_versions(spark, out).values())


def test_reregistering_replaces_existing_views(spark, messy_dir, empty_dir):
    query = " UNION ALL ".join(
        f"SELECT count(*) > 0 FROM {name}" for name in refresh.RELATIONS
    )
    assert set(rows(refresh.sql_views(spark, messy_dir, query=query))) == {(True,)}
    assert set(rows(refresh.sql_views(spark, empty_dir, query=query))) == {(False,)}


def test_dashboard_model_has_referential_integrity_and_matches_kpi_tables(
    spark, messy_dir, out
):
    row_counts = collect_by_key(
        dashboards.dashboard_model_export(spark, messy_dir, out),
        "table_name",
        "row_count",
    )
    assert len(row_counts) == 12 and all(row_counts.values())
    assert set(rows(stored(spark, out, "model_relationships"), "unmatched_keys")) == {
        (0,)
    }
    for dimension, key in {
        relationship[2:] for relationship in dashboards.RELATIONSHIPS
    }:
        assert (
            spark.table(dimension).select(key).dropna().distinct().count()
            == row_counts[dimension]
        )

    def read_measures(name: str, filtered_by: str, *columns: str) -> list[tuple]:
        return rows(
            spark.table(f"measures_{name}").filter(F.col("filtered_by") == filtered_by),
            *columns,
        )

    with connect_duckdb(messy_dir) as connection:
        health = connection.sql(dashboards_sql.KPI_BUSINESS_HEALTH)
        grand_total, *monthly_rows = read_measures(
            "business_health", "", *health.columns
        )
        assert_same_rows(monthly_rows, health.fetchall())
        spending = connection.sql(cleaning_sql.QUALIFYING_TRANSACTIONS)
        assert [grand_total[1:4]] == spending.aggregate(
            "sum(amount), count(*), count(DISTINCT company_id)"
        ).fetchall()

        engagement_mix = connection.sql(dashboards_sql.KPI_ENGAGEMENT_MIX)
        low_engagement_agg = "period_date, sum(companies), sum(if(engagement_label LIKE 'Low%', companies, 0))"
        assert_same_rows(
            read_measures("engagement", "", "period_date", "companies", "low"),
            engagement_mix.aggregate(low_engagement_agg).fetchall(),
        )

        risks = connection.sql(risk_sql.EARLY_STAGE_RISK).aggregate(
            "life_cycle_bucket, sum(total_volume)"
        )
        assert_same_rows(
            read_measures("risk", "life_cycle_bucket", "life_cycle_bucket", "volume"),
            risks.fetchall(),
        )

        support_columns = [
            "period_date",
            "ticket_type",
            "avg_resolution_days",
            "avg_satisfaction",
        ]
        tickets = connection.sql(dashboards_sql.KPI_SUPPORT_MONTHLY).select(
            *support_columns, "created"
        )
        assert_same_rows(
            read_measures(
                "support", "period_date,ticket_type", *support_columns, "tickets"
            ),
            tickets.fetchall(),
        )

    tickets_by_plan_df = spark.sql(
        "SELECT plan, count(*) FROM fact_tickets JOIN dim_company USING (company_key) GROUP BY 1"
    )
    assert read_measures("support", "plan", "plan", "tickets") == rows(
        tickets_by_plan_df
    )


def test_dashboard_model_is_empty_for_empty_input(spark, empty_dir):
    row_counts = collect_by_key(
        dashboards.dashboard_model_export(spark, empty_dir), "table_name", "row_count"
    )
    assert {name for name, row_count in row_counts.items() if row_count} == {
        "model_relationships"
    }
