"""Tests for the CLI and its exit codes."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.jobs import get_all_jobs
from orderloom.semantic.measures import MEASURES
from tests.comparing import assert_rows_equal
from tests.samples import (
    add_parquet_file,
    write_data_folder,
    fact_row,
    valid_dimensions,
)


@pytest.fixture
def star(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_data_folder(
        tmp_path / "in", **valid_dimensions(), fact_order_items=[fact_row(1)]
    )


def test_quality_gate_exits_0_for_valid_star_schema(star, capsys):
    assert cli.main(["quality_gate", star]) == 0
    assert "All checks passed" in capsys.readouterr().out


def test_quality_gate_exits_1_and_lists_all_failed_checks(star, tmp_path, capsys):
    add_parquet_file(
        tmp_path / "in",
        "fact_order_items",
        [fact_row(1, customer_id=9, sales=Decimal(-1))],
    )
    (file,) = (tmp_path / "in" / "dim_customer.parquet").iterdir()
    # The email address is synthetic test data.
    pq.write_table(
        pq.read_table(file).append_column(
            "customer_email", [["nobody@example.invalid"]]
        ),
        file,
    )
    assert cli.main(["quality_gate", star]) == 1
    summary = capsys.readouterr().err
    assert "Failed checks: 4" in summary
    assert all(
        check in summary
        for check in ("primary_key", "foreign_key", "personal_data", "negative_value")
    )


def test_report_accepts_settings_and_is_saved_under_job_name(star, target):
    settings = ['measures=["total_sales"]', 'by=["year"]', "date_role=ship"]
    assert (
        cli.main(
            [
                "adhoc_measure_query",
                star,
                "--output",
                target.root,
                *(f"--set={setting}" for setting in settings),
            ]
        )
        == 0
    )
    assert_rows_equal(target["adhoc_measure_query"], [(2018, 10.0)])


@pytest.mark.parametrize(
    ("job", "options", "complaint"),
    [
        ("make_coffee", [], "name a job"),
        ("profit_headline", ["--set", "colour=red"], "takes no colour"),
        ("refresh_end_to_end", ["--database", "sales"], "needs --output"),
        (
            "adhoc_measure_query",
            ["--set", 'measures=["sum_days_shipping_real"]'],
            "average only",
        ),
    ],
)
def test_invalid_arguments_exit_2(star, capsys, job, options, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main([job, star, *options])
    assert complaint in capsys.readouterr().err


def test_every_job_and_measure_is_listed_and_documented(capsys):
    assert cli.main(["--list"]) == 0
    assert {*get_all_jobs(), *MEASURES} <= set(capsys.readouterr().out.split())
    assert {*get_all_jobs(), *MEASURES} <= set(
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().split("`")
    )
