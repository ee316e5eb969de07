"""End-to-end tests of the warehouse lifecycle through the CLI."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.tables import DELIVERY_STAR, FACTS, LEDGER, SOURCE_HEALTH
from tests.support.compare import collect_tuples
from tests.support.exports import write_export
from tests.support.rows import make_delivery, make_first_poll, make_pages_df, scan


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a command in the test SparkSession, checks its exit code and returns its report."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args, status=0):
        assert (
            cli.main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
            == status
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run


def test_end_to_end_from_landed_pages_to_payments_and_report(
    spark, warehouse, command, tmp_path
):
    landing_dir = str(tmp_path / "landed")
    make_pages_df(spark, make_first_poll(make_delivery("o1", 15))).write.parquet(
        landing_dir
    )
    command("archive", landing_dir)
    assert command("refresh")["cursors"][FACTS.name] == "2024-09-15 12:00:00"
    assert command("pay", "--at", "2024-10-11") == {"payments": 1}

    late_pages = scan(
        2,
        "deliveries",
        [make_delivery("o2", 12), make_delivery("o3", 12, sum="500,00")],
    )
    make_pages_df(spark, late_pages).write.mode("append").parquet(landing_dir)
    command("archive", landing_dir)
    assert command("stage") == {"deliveries_cursor": None}
    assert command("backfill", "--end", "2024-09-13") == {"upserted": 2}
    assert command("load")["blocked"] == []
    assert command("correct")["late_deliveries"] == 1
    assert command("replay-quarantine") == {"loaded": 1}
    assert command("compact")[FACTS.name] == 3
    assert command("trim-staging", "2024-09-14") == {"archived": 1}
    command("settle", "--minimum", "--incremental")
    command("star")
    assert collect_tuples(
        warehouse.read(LEDGER), "orders_total_sum", "courier_reward_sum"
    ) == [(2500, 885)]
    assert warehouse.read(DELIVERY_STAR).count() == 3

    assert command("expired") == {"expired": []}
    assert command("expired", "--keep", 1)["expired"]
    command("export", tmp_path / "export")
    command("query", "top_couriers", tmp_path / "export", "--out", tmp_path / "top")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "top")), "courier_name", "courier_reward_sum"
    ) == [("Anna", 535)]
    command("stream", "health", landing_dir, "--once")
    assert collect_tuples(warehouse.read(SOURCE_HEALTH), "documents") == [
        (1,),
        (2,),
        (3,),
    ]


def test_settle_exits_nonzero_when_ledger_is_rejected(command, unruly_dir):
    command("init", "--adopt", unruly_dir)
    assert command("settle", status=1) == {"refresh_no": 1, "refused": True}
    assert command("settle", "--hold-back") == {"refresh_no": 2, "refused": False}


def test_commands_can_target_single_collection_table_or_key_field(
    spark, warehouse, command, tmp_path
):
    make_pages_df(spark, make_first_poll(make_delivery("o1"))).write.parquet(
        str(tmp_path / "landed")
    )
    command("archive", tmp_path / "landed")
    assert command("stage", "--collection", "couriers") == {"deliveries_cursor": None}
    assert command("load", "--table", "dm_couriers")["cursors"] == {"dm_couriers": 2}
    assert command("ingest", "couriers", "name")["upserted"] == 2
    command("refresh", "--no-incremental")
    assert collect_tuples(
        warehouse.read(LEDGER), "courier_name", "courier_reward_sum"
    ) == [("Anna", 195)]
    assert command("restate") == {
        "dm_orders": 0,
        FACTS.name: 0,
        "refresh_no": 2,
        "refused": False,
    }


def test_init_exits_nonzero_when_export_has_key_violation(command, tmp_path):
    export_dir = write_export(tmp_path / "export", {FACTS: [(1, "o1"), (1, "o2")]})
    assert command("init", "--adopt", export_dir, status=1) == {
        "refused": True,
        "broken_rows": {f"{FACTS.name}.id": 2},
    }


def test_job_requires_warehouse_argument(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["refresh"])
    assert "needs --warehouse" in capsys.readouterr().err
