"""Tests for the CLI, run in-process with the shared test SparkSession."""

from unittest.mock import Mock

from fundloom import cli
from fundloom.errors import ReconciliationError
from fundloom.sources.csv_files import write_csv
from fundloom.streaming.prices import FundDrawdown
from tests.helpers import (
    make_price_history,
    read_csv_parts,
    collect_rows,
    table,
    write_export,
)

PRICES_CSV = "amfi_code,date,nav\n1,2024-01-01,3\n1,2024-01-02,2\n"


def test_clean_accepts_input_output_and_cut_off(spark, tmp_path):
    export = write_export(tmp_path / "export.csv", {})
    assert cli.main(["clean", export, str(tmp_path), "--cut-off", "2020-01-01"]) == 0
    assert (
        read_csv_parts(tmp_path / "transactions_clean.csv")[0]["date_anomaly_flag"]
        == "true"
    )


def test_all_reports_are_non_empty_after_full_load(spark, tables, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    output_dir = tmp_path / "reports"
    cli.main(["load-full", tables, warehouse, "--database", "loading"])
    cli.main(["reports", warehouse, str(output_dir), "--database", "reporting"])
    assert [bool(read_csv_parts(report)) for report in output_dir.iterdir()] == [
        True
    ] * 10


def test_run_supports_csv_tables(spark, tmp_path):
    (tmp_path / "02_nav_history.csv").write_text(PRICES_CSV)
    folder = str(tmp_path)
    cli.main(["run", "drawdown_series", folder, "--output", folder, "--format", "csv"])
    output_rows = read_csv_parts(tmp_path / "drawdown_series.csv")
    assert [float(row["drawdown"]) for row in output_rows] == [0, -0.3333]


def test_stream_processes_available_csv_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/monday.csv").write_text(PRICES_CSV)
    cli.main(
        [
            "stream",
            "fund_drawdown",
            str(tmp_path / "inbox"),
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert collect_rows(
        FundDrawdown(spark, str(tmp_path)).read(), "peak_nav", "last_nav"
    ) == [(3, 2)]


def test_data_error_returns_nonzero_exit_code(spark, monkeypatch):
    monkeypatch.setattr(
        cli, "clean_export", Mock(side_effect=ReconciliationError("rows lost"))
    )
    assert cli.main(["clean", "in", "out"]) == 1


def test_plans_lists_every_plan_with_description(capsys):
    cli.main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_cut_off_and_index_overrides(spark, tmp_path):
    folder = str(tmp_path)
    write_export(tmp_path / "raw_transactions.csv", {})
    indices_csv = "date,close_value,index_name\n2024-01-01,5,Own\n2024-01-01,7,Own\n2024-01-02,9,X\n"
    (tmp_path / "benchmark_indices.csv").write_text(indices_csv)
    csv_args = [folder, "--output", folder, "--format", "csv"]
    cli.main(["run", "cleaning_audit", *csv_args, "--cut-off", "2020-01-01"])
    cli.main(["run", "index_panel", *csv_args, "--indices", "Own", "Absent"])
    assert read_csv_parts(tmp_path / "cleaning_audit.csv")[0]["future_dated"] == "1"
    panel = read_csv_parts(tmp_path / "index_panel.csv")
    assert panel == [{"date": "2024-01-01", "own": "7.0", "absent": ""}]


def test_scorecard_repairs_nav_and_runs_without_benchmark_map_file(spark, tmp_path):
    folder = str(tmp_path)
    output_dir = tmp_path / "out"
    write_csv(
        make_price_history(spark, {1: [100, 101, 102, 1030]}), folder, "nav_history"
    )
    write_csv(
        make_price_history(spark, {"M": [5, 6, 4, 7]}, "benchmark_indices"),
        folder,
        "benchmark_indices",
    )
    fund_master = table(spark, "fund_master", [{"amfi_code": 1, "benchmark": "Market"}])
    write_csv(fund_master, folder, "fund_master")
    cli.main(
        ["scorecard", folder, str(output_dir), "--benchmark", "Market", "M", "--repair"]
    )
    assert read_csv_parts(output_dir / "repairs.csv") == [
        {
            "amfi_code": "1",
            "date": "2024-01-04",
            "old_nav": "1030.0",
            "new_nav": "103.0",
        }
    ]
    for report in (
        "alpha_beta",
        "cagr_table",
        "sharpe_sortino_ranking",
        "max_drawdown",
    ):
        assert len(read_csv_parts(output_dir / f"{report}.csv")) == 1
