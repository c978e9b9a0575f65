"""End-to-end CLI tests, from CSV ingestion to query results."""

from datetime import datetime

import pytest

from cartlake.cli import main
from cartlake.plans import star, views
from cartlake.sources.lake import GOLD, SILVER
from cartlake.sources.tables import Export
from cartlake.streaming import layers, totals
from tests.five_orders import write_files
from tests.made_up import write_export
from tests.support import assert_rows, collect_rows


def inputs(input_dir):
    return [
        "--input",
        str(input_dir),
        "--holidays",
        f"{input_dir}/holidays.json",
        "--year",
        "2018",
    ]


@pytest.fixture
def loaded(lake, tmp_path):
    assert (
        main(["refresh", "--lake", lake.root, *inputs(write_files(tmp_path / "in"))])
        == 0
    )
    return lake


def test_stages_run_individually_and_output_is_queryable(lake, tmp_path, capsys):
    assert (
        main(["bronze", "--lake", lake.root, *inputs(write_files(tmp_path / "in"))])
        == 0
    )
    assert [
        main([stage, "--lake", lake.root])
        for stage in ("gold", "silver", "gate", "gold")
    ] == [1, 0, 0, 0]
    assert (
        main(
            [
                "sql",
                "--lake",
                lake.root,
                "SELECT max(ticket_medio) FROM vw_receita_mensal",
            ]
        )
        == 0
    )
    assert "56.67" in capsys.readouterr().out


def test_quality_gate_failure_is_logged_and_exits_nonzero(lake, tmp_path, caplog):
    invalid_input_dir = write_files(tmp_path / "in", payments="o5,boleto,1,-1\n")
    assert main(["refresh", "--lake", lake.root, *inputs(invalid_input_dir)]) == 1
    assert "non_negative failed on payments.payment_value: observed 1" in caplog.text
    assert main(["gold", "--lake", lake.root]) == 1


def test_readers_see_only_releases_that_passed_quality_gate(
    spark, lake, tmp_path, capsys
):
    def run_release(name, **changes):
        return main(
            [
                "release",
                "--lake",
                lake.root,
                *inputs(write_files(tmp_path / name, **changes)),
            ]
        )

    def query_revenue(*options):
        assert (
            main(
                [
                    "sql",
                    "--lake",
                    lake.root,
                    *options,
                    "SELECT sum(receita) FROM vw_receita_mensal",
                ]
            )
            == 0
        )
        return float(capsys.readouterr().out.split("|")[-2])

    assert run_release("first") == 0
    assert run_release("faulty", payments="o5,boleto,1,-1\n") == 1
    assert query_revenue() == 170
    assert run_release("second", payments="o5,boleto,1,7\n") == 0
    assert (query_revenue(), query_revenue("--release", "1")) == (177, 170)
    assert main(["rollback", "--lake", lake.root, "1"]) == 0
    assert query_revenue() == 170

    assert (
        main(["history", "--lake", lake.root, "--output", f"{tmp_path}/history"]) == 0
    )
    payments_history_df = spark.read.parquet(f"{tmp_path}/history").where(
        "table_name = 'payments'"
    )
    expected = [
        (layer, *versions)
        for layer in ("bronze", "silver")
        for versions in ((1, 1), (2, 2), (3, 1))
    ]
    assert_rows(
        payments_history_df.select("layer", "release_no", "written_in"), expected
    )


@pytest.mark.parametrize("load", ["refresh", "release"])
def test_report_runs_on_silver_tables(spark, lake, tmp_path, load):
    assert main([load, "--lake", lake.root, *inputs(write_files(tmp_path / "in"))]) == 0
    assert (
        main(
            [
                "run",
                "business_day_delivery",
                "--data",
                lake.root,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [("o1", 1, 1), ("o2", 5, 4), ("o4", 0, 0)],
    )


def test_incremental_updates_and_streams_run_after_initial_load(
    spark, loaded, tmp_path
):
    update = (
        datetime(2019, 1, 2),
        "o5",
        "c2",
        "delivered",
        "2018-06-01",
        None,
        None,
        "2018-06-09",
        "2018-06-08",
    )
    new_export = Export(
        spark,
        write_export(
            tmp_path, order_updates=[update], payments=[("o5", 1, "card", 1, 12.5)]
        ),
    )
    assert (
        main(
            [
                "update",
                "--lake",
                loaded.root,
                "--updates",
                f"{tmp_path}/raw_order_updates.parquet",
            ]
        )
        == 0
    )
    assert_rows(
        loaded.read(GOLD, star.FACT).where("entregue_com_atraso").select("order_id"),
        [("o2",), ("o5",)],
    )

    new_export.stored("payments").write.parquet(f"{tmp_path}/arrivals/payments")
    assert (
        main(
            [
                "stream",
                "monthly-revenue",
                "--lake",
                loaded.root,
                "--input",
                f"{tmp_path}/arrivals",
            ]
        )
        == 0
    )
    assert_rows(totals.live_monthly_revenue(loaded), [("2018-06", 12.5, 1)])

    loaded_payments = collect_rows(loaded.read(SILVER, "payments"))
    assert (
        main(
            [
                "stream",
                "payments",
                "--lake",
                loaded.root,
                "--input",
                f"{tmp_path}/arrivals",
            ]
        )
        == 0
    )
    assert_rows(layers.get_payments_table(loaded).read(), [("o5", 1, "card", 1, 12.5)])
    assert_rows(loaded.read(SILVER, "payments"), loaded_payments)


def test_views_command_persists_to_lake_and_rejects_in_memory_catalog(loaded, caplog):
    assert main(["views", "--lake", loaded.root, "--database", "default"]) == 1
    assert "in memory" in caplog.text
    assert main(["views", "--lake", loaded.root]) == 0
    assert len(views.open_views(loaded.spark.newSession(), loaded.root)) == 9


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "late deliveries and review score" in capsys.readouterr().out
