import pytest

from cardtide import cli
from cardtide.sources.schemas import ENTITIES, TRANSACTIONS
from cardtide.sources.table import Table
from tests.compare import assert_matches_sql, rows
from tests.made_up import (
    days_before_as_of,
    make_company,
    make_month_close_transactions,
    make_transactions,
    ticket,
    write_table,
)


@pytest.fixture
def folder(spark, data) -> str:
    txns = make_transactions("A", 20, 12) + make_month_close_transactions()
    return data(
        companies=[make_company("A")],
        transactions=txns,
        tickets=[ticket("K", resolved_date=days_before_as_of(-1))],
    )


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.JOBS) and all(line.endswith(".") for line in lines)
    assert {"full_refresh", "churn_flag_counts", "load_csv_files"} <= cli.JOBS.keys()


def test_run_applies_rule_overrides_and_writes_result(spark, folder, out):
    overrides = ["--rule", "churn_days=10", "--rule", "activation_windows=7,90"]
    cli.main(["run", "features_dashboard", "--data", folder, "--out", out, *overrides])
    output_df = Table(spark, f"{out}/features_dashboard").read()
    assert rows(output_df, "churn_flag", "activation_7d_txns") == [("churned", 1)]


def test_run_passes_output_dir_and_cutoff_to_snapshot_job(spark, folder, out):
    cli.main(
        [
            "run",
            "support_tickets_snapshot",
            "--data",
            folder,
            "--out",
            out,
            "--rule",
            "ticket_cutoff=2024-07-01",
        ]
    )
    assert Table(spark, f"{out}/support_tickets_snapshot").read().count() == 1


@pytest.mark.parametrize(
    "extra",
    [["--rule", "unknown=1"], ["--rule", "churn_days=soon"], ["--database", "d"]],
)
def test_run_rejects_invalid_or_unsupported_options(folder, extra):
    with pytest.raises(SystemExit):
        cli.main(["run", "churn_flags", "--data", folder, *extra])


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_run_reports_duplicate_key_rows_for_selected_table(
    spark, messy_dir, out, entity
):
    cli.main(
        [
            "run",
            "rows_of_duplicate_keys",
            "--data",
            messy_dir,
            "--out",
            out,
            "--table",
            entity.name,
        ]
    )
    duplicates_sql = f"SELECT * FROM {entity.name} QUALIFY count({entity.key}) OVER (PARTITION BY {entity.key}) > 1"
    assert_matches_sql(
        Table(spark, f"{out}/rows_of_duplicate_keys").read(), duplicates_sql, messy_dir
    )


@pytest.mark.parametrize("stored", [False, True])
def test_sql_queries_registered_views(folder, out, capsys, stored):
    cli.main(
        [
            "sql",
            "--data",
            folder,
            *(["--out", out] if stored else []),
            "SELECT company_name FROM features",
        ]
    )
    assert "FIRM A" in capsys.readouterr().out


def test_stream_processes_files_in_landing_dir(folder, tmp_path, out, capsys):
    write_table(
        tmp_path / "landing/transactions_raw/1.parquet",
        TRANSACTIONS,
        make_transactions("newcomer", 1),
    )
    cli.main(
        [
            "stream",
            "clean_transactions",
            "--landing",
            str(tmp_path / "landing"),
            "--data",
            folder,
            "--out",
            out,
        ]
    )
    assert "newcomer" in capsys.readouterr().out
