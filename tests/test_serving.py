"""Tests for SQL access, lookups and the CLI."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from gaugeline.cli import JOBS, STREAMING_JOBS, build_parser, main
from gaugeline.plans import catalog
from tests.compare import collect_tuples
from tests.folders import attempt, bucket


def test_all_tables_and_views_can_be_queried_by_name(spark, folder):
    folder.post(bucket(0), attempt("a", 60, 30))
    session = spark.newSession()
    catalog.register_views(session, folder.write())

    registered_names = {table.name for table in session.catalog.listTables()}
    assert registered_names >= {
        *catalog.DASHBOARD_NAMES,
        *catalog.DASHBOARD_NAMES.values(),
    }
    assert collect_tuples(
        session.sql("SELECT success_rate FROM qos_indexer_daily")
    ) == [(0.5,)]
    assert collect_tuples(session.sql("SELECT require_verified FROM settings")) == [
        (True,)
    ]
    bounds_df = session.sql("SELECT min(day), max(last_start_epoch) FROM day_bounds")
    assert collect_tuples(bounds_df) == [(date(2001, 9, 10), 9_999_935_999)]


def test_cli_runs_sql_with_setting_overrides(spark, folder, output_dir):
    folder.post(bucket(0), attempt("unverified"), verified="false")
    options = [
        "--set",
        "require_verified=false",
        "--save",
        output_dir,
        "--format",
        "json",
    ]
    statement = "SELECT indexer, verified FROM QoS_Indexer_Attempt"

    assert main(["run_sql", folder.write(), statement, *options]) == 0
    (output_path,) = Path(output_dir).glob("*.json")
    assert json.loads(output_path.read_text()) == {
        "indexer": "unverified",
        "verified": False,
    }


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in ("--help", *JOBS, *STREAMING_JOBS):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([command, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: gaugeline" in capsys.readouterr().out
        )
