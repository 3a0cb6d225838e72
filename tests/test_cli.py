"""Test every CLI command against the worked example."""

import json

import pytest
from pyspark.errors import AnalysisException

from shelfledger.cli import EXIT_INCOMPLETE_BATCH, main
from shelfledger.plans.product_dimension import ProductDimensionTable
from shelfledger.plans.recounts import StockCountTable
from shelfledger.plans.sales_history import SalesHistory
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.queries import get_all_reports
from tests.support import day, collect_sorted_rows
from tests.worked_example import EXPECTED_FACT_ROWS, SALES_ROWS


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


def test_daily_batch_from_staging_to_sql(example, landing, warehouse, capsys):
    batch = {"landing": landing.root, "run_date": "2025-03-01"}
    target = {"output": warehouse.root, "database": warehouse.database}
    assert run("refresh", **batch, **target) == EXIT_INCOMPLETE_BATCH
    assert len(json.loads(capsys.readouterr().out)["missing"]) == 5
    assert run("check", **batch) == EXIT_INCOMPLETE_BATCH

    assert run("stage", data=example.folder, **batch) == 0
    assert run("check", "--key-types", **batch) == 0
    assert run("refresh", app_name="nightly", **batch, **target) == 0
    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS

    assert run("status", **target) == 0
    assert "215.00" in capsys.readouterr().out
    assert run("sql", "SELECT sum(total_sales_amt) FROM fact", **target) == 0
    assert "215.00" in capsys.readouterr().out
    assert run("sql", "SELECT max(state_code) FROM fact_with_geography", **target) == 0
    assert "US-NY" in capsys.readouterr().out


def test_alternative_batch_load_commands(spark, example, landing, warehouse, tmp_path):
    manifest = landing.stage(example.feeds(), day("2025-03-01"))
    target = {"output": warehouse.root, "database": warehouse.database}
    assert run("publish", manifest=json.dumps(manifest), **target) == 0
    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS
    assert run("refresh-newest", landing=landing.root, **target) == 0
    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS
    assert run("load-sales", landing=landing.root, output=tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "sales")).count() == len(SALES_ROWS)
    assert run("publish-feeds", landing=landing.root, **target) == 0
    assert warehouse.table("sales").count() == len(SALES_ROWS)


def test_merge_backfill_and_upsert_commands_update_tables(spark, example, tmp_path):
    paths = {"data": example.folder, "output": tmp_path}
    run("merge-fact", **paths)
    run("merge-fact", since="2025-01-05", **paths)
    run("backfill-fact", "--weeks", "202403", "202404", **paths)
    run("upsert-counts", run_date="2025-01-05", **paths)
    run("upsert-products", **paths)
    assert (
        collect_sorted_rows(
            WeeklyFactTable(str(tmp_path / "fact_by_week"), example.calendar).read()
        )
        == EXPECTED_FACT_ROWS
    )
    assert StockCountTable(spark, str(tmp_path / "latest_counts")).read().count() == 8
    assert (
        ProductDimensionTable(spark, str(tmp_path / "all_products")).read().count() == 3
    )


def test_compacts_history_and_lists_unused_directories(
    spark, example, tmp_path, capsys
):
    history = SalesHistory(spark, str(tmp_path / "sales_history"))
    history.store(example.sales)
    history.add_load(example.sales.filter("sales_qty = 5"))
    assert run("compact-sales", output=tmp_path) == 0
    assert len(history.read().inputFiles()) == 3
    capsys.readouterr()
    assert run("unused", output=tmp_path / "sales_history") == 0
    months = [path.rpartition("=")[2] for path in capsys.readouterr().out.split()]
    assert months == ["2024-01-01"] * 2


def test_stream_processes_available_data_and_terminates(example, tmp_path):
    for name in ("sales_txn", "inventory"):
        example.read(name).write.parquet(str(tmp_path / "inbox" / name))
    run(
        "stream",
        "weekly-fact",
        inbox=tmp_path / "inbox",
        data=example.folder,
        output=tmp_path,
    )
    assert (
        collect_sorted_rows(
            WeeklyFactTable(str(tmp_path / "fact"), example.calendar).read()
        )
        == EXPECTED_FACT_ROWS
    )


def test_report_accepts_parameters_and_does_not_overwrite_output(
    spark, example, tmp_path
):
    options = {"data": example.folder, "save_to": tmp_path / "preview"}
    run("report", "sales_preview", count=3, **options)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("report", "sales_preview", **options)
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert set(get_all_reports()) <= set(capsys.readouterr().out.split())


def test_rejects_incomplete_manifest(capsys):
    with pytest.raises(SystemExit):
        run(
            "publish",
            manifest='{"sales": "sales.csv"}',
            output="out",
            database="retail",
        )
    assert "must map exactly" in capsys.readouterr().err
