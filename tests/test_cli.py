"""Test the command-line interface."""

from datetime import date, datetime

import pytest

from tieout import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_prints_result(small_dir, capsys):
    cli.main(
        [
            "drill_down",
            small_dir,
            "--portfolio",
            "Portfolio123",
            "--date-text",
            "2023-10-27",
        ]
    )
    assert "No runid found for period 2023-10-27" in capsys.readouterr().out


def test_save_preserves_whitespace_and_refuses_to_overwrite(small_dir, tmp_path):
    command = [
        "live_positions",
        small_dir,
        "--save",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    cli.main(command)
    assert "Portfolio456 ,USD" in "".join(
        path.read_text() for path in tmp_path.rglob("*.csv")
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_option_types_match_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["top_breaks", "data", "--count", "3"]).count == 3
    assert parse_args(["resolve_runs", "data"]).today is None
    assert parse_args(["resolve_runs", "data", "--today", "2024-01-02"]).today == date(
        2024, 1, 2
    )
    merge_args = parse_args(["merge_ledger_runs", "data", "--cutoffs", "2024-01-02"])
    assert merge_args.cutoffs == [datetime(2024, 1, 2)]


@pytest.mark.parametrize(
    "call",
    [
        ["portfolio_reconciliation"],
        ["field_reconciliation", "--portfolio", "Portfolio123"],
        ["portfolio_balance", "--portfolio", "Portfolio123"],
        ["account_detail", "--portfolio", "Portfolio123", "--field", "Cash"],
    ],
)
def test_period_without_run_fails_unless_require_run_is_disabled(
    small_dir, capsys, call
):
    command = [*call, small_dir, "--date-text", "2023-10-27"]
    cli.main(command)
    assert "No runid found for period 2023-10-27" in capsys.readouterr().out
    cli.main([*command, "--no-require-run"])
    assert "FAILED" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        ("drill_down", "--date-text"),
        ("account_detail", "--portfolio, --date-text, --field"),
        ("account_lookup", "--account, --date-text"),
        ("reconciliation_as_of", "--moment"),
    ],
)
def test_missing_required_arguments_exit_with_error(capsys, job, missing):
    with pytest.raises(SystemExit):
        cli.main([job, "data"])
    assert capsys.readouterr().err.endswith(f"required: {missing}\n")
