"""Test that every job is exposed as a documented CLI subcommand."""

from datetime import date
from pathlib import Path

import pytest

from mostrador import Shop, cli
from tests.helpers import write_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_derived_from_job_parameters():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["archive_delivered_orders", "in", "--today", "2026-02-01"]
    ).today == date(2026, 2, 1)
    assert (
        parse_args(["recompute_order_totals", "in", "--no-zero-empty"]).zero_empty
        is False
    )
    assert parse_args(
        ["approx_price_quantiles", "in", "--percentiles", "5", "95"]
    ).percentiles == [5, 95]
    assert "migrate_legacy_store" in cli.build_parser().format_help()


def test_job_publishes_tables_and_writes_report(spark, run, odd_dir, out_dir, tmp_path):
    run(
        "archive_delivered_orders",
        odd_dir,
        "--out-dir",
        out_dir,
        "--days",
        1,
        "--report-dir",
        tmp_path / "report",
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).count()
        == Shop(spark, out_dir)["pedidos_historico"].count()
        > 0
    )


def test_ad_hoc_sql_prints_results(run, odd_dir, capsys):
    run("run_sql", odd_dir, "--statement", "SELECT nombre_categoria(3) AS categoria")
    assert "Monitores" in capsys.readouterr().out


def test_ad_hoc_sql_works_without_live_tables(run, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, productos_bad=[dict(producto_id=1, nombre="Cable")]
    )
    run("run_sql", data_dir, "--statement", "SELECT nombre FROM productos_bad")
    assert "Cable" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
