"""Tests for adapting the pipeline to a different data source through configuration only."""

import json
from datetime import datetime

import pytest

from cartlake.cli import main
from cartlake.plans import star
from cartlake.sources.lake import GOLD, SILVER
from tests.five_orders import write_files
from tests.support import assert_rows

STOCK_SETTINGS = {
    "schemas": {"stock": {"sku": "string", "units": "int"}},
    "time_columns": {"stock": {"counted": "dd/MM/yyyy"}},
    "rules": {
        "required_tables": ["stock"],
        "unique_keys": [["stock", "sku"]],
        "not_null": [["stock", "counted"]],
    },
    "builds_star": False,
}


def load(lake, input_dir, settings, command="refresh"):
    (input_dir / "settings.json").write_text(json.dumps(settings))
    return main(
        [
            command,
            "--lake",
            lake.root,
            "--input",
            str(input_dir),
            "--settings",
            f"{input_dir}/settings.json",
        ]
    )


def test_custom_source_is_validated_with_configured_rules(lake, tmp_path, caplog):
    (tmp_path / "stock.csv").write_text("SKU,Units,Counted\n007,3,05/01/2018\n")
    assert load(lake, tmp_path, STOCK_SETTINGS) == 0
    assert_rows(
        lake.read(SILVER, "stock").select("sku", "units", "counted"),
        [("007", 3, datetime(2018, 1, 5))],
    )

    (tmp_path / "stock.csv").write_text("SKU,Units,Counted\n007,3,2018-01-05\n")
    assert load(lake, tmp_path, STOCK_SETTINGS) == 1
    assert "not_null failed on stock.counted: observed 1" in caplog.text


def test_time_pattern_applies_to_all_timestamp_columns(lake, tmp_path):
    orders_path = write_files(tmp_path / "in") / "orders.csv"
    orders_path.write_text(orders_path.read_text().replace(" ", "T"))
    assert (
        load(lake, orders_path.parent, {"time_pattern": "yyyy-MM-dd'T'HH:mm:ss"}) == 0
    )
    assert_rows(
        lake.read(GOLD, star.FACT).select("tempo_entrega_dias").dropna(),
        [(0,), (4,), (-1,)],
    )


def test_rejects_unknown_setting(lake, tmp_path, capsys):
    with pytest.raises(SystemExit):
        load(lake, tmp_path, {"shemas": {}})
    assert "shemas" in capsys.readouterr().err
