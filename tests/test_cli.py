"""Tests for CLI commands, using the source formats the businesses deliver: CSV and SQLite."""

import shutil
import sqlite3
from contextlib import closing
from pathlib import Path

import pandas as pd
import pytest

from martwright import cli
from martwright.plans.statements import load_statement
from martwright.sources.warehouse import Warehouse
from tests.samples import INPUTS
from tests.support import assert_matches_sql, rows

CSV_TABLES = ("raw_visits", "csv_txns")
PARQUET_TABLES = ("visit_calls", "new_visit_calls")


@pytest.fixture(scope="module")
def delivered(spark, sample_dir, tmp_path_factory):
    """Export the samples. CSV and SQLite tables get CamelCase columns and no position columns."""
    folder = tmp_path_factory.mktemp("delivered")
    with closing(sqlite3.connect(folder / "operations.sqlitedb")) as connection:
        for name, table in INPUTS.items():
            if name in PARQUET_TABLES:
                shutil.copyfile(
                    f"{sample_dir}/{name}.parquet", folder / f"{name}.parquet"
                )
                continue
            pdf = pd.read_parquet(
                f"{sample_dir}/{name}.parquet", dtype_backend="pyarrow"
            )
            pdf = pdf.sort_values(list(table.key)).drop(columns=list(table.key))
            pdf = pdf.astype("string")
            pdf = pdf.rename(columns=lambda column: column.title().replace("_", ""))
            if name in CSV_TABLES:
                pdf.to_csv(folder / f"{name}.csv", index=False)
            else:
                pdf.to_sql(name, connection, index=False)
    return str(folder)


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        values = [] if value is True else value if isinstance(value, list) else [value]
        arguments += [f"--{name.replace('_', '-')}", *map(str, values)]
    cli.main(arguments)


def test_dining_rebuild_is_idempotent(spark, delivered, sample_dir, tmp_path):
    for _ in range(2):
        run(
            "dining-rebuild",
            inputs=delivered,
            target=tmp_path / "db",
            report=tmp_path / "report",
        )
        counts_df = Warehouse(spark, str(tmp_path / "report")).read("row_counts")
        assert_matches_sql(counts_df, load_statement("dining_end_to_end"), sample_dir)


def test_load_accepts_any_filename_and_quarantines_malformed_records(
    spark, delivered, tmp_path
):
    visits_path = tmp_path / "visits (May).txt"
    db_path = f"{delivered}/operations.sqlitedb"
    # Append a synthetic malformed record.
    visits_path.write_bytes(
        Path(delivered, "raw_visits.csv").read_bytes() + b'Joe 12" Subs,7\n'
    )
    sources = {"visits": visits_path, "restaurants": db_path, "operations": db_path}
    targets = {
        "dining_target": tmp_path / "dining",
        "viewing_target": tmp_path / "viewing",
    }
    run("load-delivered", **sources, feed=f"{delivered}/csv_txns.csv", **targets)

    dining, viewing = (Warehouse(spark, str(target)) for target in targets.values())
    assert rows(dining.read("malformed_record"), "fault", "text") == [
        ("2 fields instead of 24", 'Joe 12" Subs,7')
    ]
    assert viewing.read("malformed_record").isEmpty()
    assert dining.read("visit").count() and viewing.read("fact_viewing").count()


def test_stream_processes_available_files_and_terminates(spark, sample_dir, tmp_path):
    (tmp_path / "streaming_txns").mkdir()
    shutil.copyfile(
        f"{sample_dir}/streaming_txns.parquet", tmp_path / "streaming_txns/1.parquet"
    )
    run(
        "stream",
        job="daily-fact",
        landing=tmp_path,
        target=tmp_path / "db",
        inputs=sample_dir,
    )
    fact_df = (
        Warehouse(spark, str(tmp_path / "db")).read("daily_fact").drop("streaming_year")
    )
    assert_matches_sql(fact_df, load_statement("operational_fact"), sample_dir)
