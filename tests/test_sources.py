"""Tests for the Parquet, CSV, SQLite and JDBC sources. The edge-case strings are synthetic."""

import csv
import random
import sqlite3
from contextlib import closing
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.plans.dining.schema import VISIT_CALLS
from martwright.plans.viewing.schema import ASSETS, CITIES, STREAMING_TXNS
from martwright.sources import csv_files, sqlite
from martwright.sources.columns import MissingColumns
from martwright.sources.csv_files import MalformedRecords, read_csv, write_csv
from martwright.sources.inputs import InputFiles, InputFolder
from martwright.sources.jdbc import Database
from martwright.sources.sqlite import read_sqlite
from tests import samples
from tests.support import plan, rows, shuffle_meter


def make_edge_case_texts(count):
    rng = random.Random(6)
    tokens = ['""', "\r\n", "N/A", *"\",\\\n\r \t#'é😀0b\0\uffff"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)]


def write_csv_file(path, *records, end="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(records)


def write_database(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_csv_round_trip_preserves_text_and_order(spark, tmp_path, as_if_large):
    texts = make_edge_case_texts(3000)
    records = [
        (n, *pair)
        for n, pair in enumerate(zip(texts, texts[::-1], strict=True), start=1)
    ]
    df = spark.createDataFrame(records, "n long, a string, b string")
    write_csv(df.orderBy("n").drop("n"), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert rows(read_csv(spark, str(tmp_path), ["a", "b"], "n")) == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_can_span_input_splits(spark, tmp_path, configure, line_end):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    texts = [
        *make_edge_case_texts(1500),
        'a "long"\n\nnote\n' * 200,
        *make_edge_case_texts(10),
    ]
    write_csv_file(
        tmp_path / "1.csv",
        ["b", "a"],
        *(["x", text] for text in texts),
        [],
        end=line_end,
    )
    df = read_csv(spark, str(tmp_path), ["a", "b"], "n")
    assert rows(df, "n", "a") == list(enumerate(texts, start=1))


def test_csv_columns_are_resolved_per_file(spark, tmp_path):
    write_csv_file(
        tmp_path / "b.csv", ["extra", "Tip Amount", "MealType"], ["?", "3", "Dinner"]
    )
    header_with_bom = ["\N{BYTE ORDER MARK}meal_type", "tip_amount"]
    write_csv_file(
        tmp_path / "a.csv", header_with_bom, ["NA", ""], ["meal_type", "N/A"]
    )
    write_csv_file(tmp_path / "ab.csv", ["tip_amount", "meal_type"])
    df = read_csv(spark, str(tmp_path), ["meal_type", "tip_amount"], "n")
    assert rows(df) == [(1, None, None), (2, "meal_type", "N/A"), (3, "Dinner", "3")]


def test_csv_missing_column_error_includes_file_name(spark, tmp_path):
    write_csv_file(tmp_path / "good.csv", ["meal", "tip"], ["1", "2"])
    write_csv_file(tmp_path / "poor.csv", ["meal", "bill"], ["1", "2"])
    with pytest.raises(MissingColumns, match=r"poor\.csv lacks the columns tip\."):
        read_csv(spark, str(tmp_path), ["meal", "tip"], "n")


def test_csv_unclosed_quote_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('meal,tip\nLunch,"1')
    with pytest.raises(ValueError, match=r"cut\.csv has a quote"):
        read_csv(spark, str(tmp_path), ["meal", "tip"], "n")


@pytest.mark.parametrize("stray_quotes", [1, 2, 60])
def test_csv_quote_in_unquoted_field_is_literal(
    spark, tmp_path, configure, stray_quotes
):
    configure({"spark.sql.files.maxPartitionBytes": "90"})
    rng = random.Random(stray_quotes)
    names = rng.choices(["Oak", '"Elm, ""the""\ntree"', '"a\n"', '""', '","'], k=100)
    for index in rng.sample(range(100), stray_quotes):
        names[index] = rng.choice(['Joe 12" Subs', 'Bo"', ' "x']) + '"' * (
            index % 3 // 2 * 2
        )
    lines = map("{},{}\n".format, ["name", *names], ["bill", *names[::-1]])
    (tmp_path / "1.csv").write_text("".join(lines))
    with (tmp_path / "1.csv").open(newline="") as file:
        expected = [
            (n, a or None, b or None) for n, (a, b) in enumerate(csv.reader(file))
        ][1:]
    assert len(expected) == 100
    assert rows(read_csv(spark, str(tmp_path), ["name", "bill"], "n")) == expected


def test_every_malformed_csv_record_is_reported(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'meal,tip\nLunch\n"a\nb",1\nLunch,1,2\n"Din"ner,3\nTea,4\n'
    )
    with pytest.raises(
        MalformedRecords, match=r"3\. .* record 1, in .*1\.csv, with 1 fields"
    ):
        read_csv(spark, str(tmp_path), ["tip"], "n")

    malformed_dfs = []
    valid_df = read_csv(spark, str(tmp_path), ["tip"], "n", malformed_dfs.append)
    assert rows(valid_df) == [(2, "1"), (5, "4")]
    assert rows(*malformed_dfs, "record_no", "fault", "text") == [
        (1, "1 fields instead of 2", "Lunch"),
        (3, "3 fields instead of 2", "Lunch,1,2"),
        (4, "text after a closing quote", '"Din"ner,3'),
    ]


def test_oversized_quoted_record_is_rejected_before_assembly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    (tmp_path / "1.csv").write_text(
        'meal,tip\nTea,1\n"Lunch,2\n' + "Tea,3\n" * 50 + 'Tea",4\n'
    )
    with pytest.raises(ValueError, match="stays open in record 2"):
        read_csv(spark, str(tmp_path), ["tip"], "n")


def test_remote_sqlite_file_is_read_in_parallel_ranges(spark, tmp_path, remote_path):
    write_database(
        tmp_path / "large feed.db",
        """CREATE TABLE cities AS WITH RECURSIVE n (id) AS (
            SELECT 1 UNION ALL SELECT id + 1 FROM n LIMIT 500
        ) SELECT id AS city_id, 7 AS country_id FROM n""",
    )
    db_path = f"{remote_path}/large feed.db"
    df = read_sqlite(spark, [db_path], "cities", CITIES.fields, "n", rows_per_range=50)
    assert rows(df) == [(n, n, 7) for n in range(1, 501)] and "binaryFile" not in plan(
        df
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_input_files_detect_format_by_content_and_number_rows_across_files(
    spark, tmp_path
):
    (tmp_path / "dump").mkdir()
    columns_by_file = {
        "x1": "'A1' asset_id, 'Judo' sport",
        "x2": "'Golf' SPORT, 'A1' AssetID",
    }
    for name, columns in columns_by_file.items():
        write_database(
            tmp_path / "dump" / name, f"CREATE TABLE assets AS SELECT {columns}"
        )
    write_csv_file(tmp_path / "places 2024.txt", ["CityID", "CountryID"], [4, 2])
    relative_paths = {
        "assets": "dump",
        "cities": "places 2024.txt",
        "streaming_txns": "dump",
    }
    locations = {name: str(tmp_path / path) for name, path in relative_paths.items()}
    tables = [ASSETS, CITIES, STREAMING_TXNS, VISIT_CALLS]
    inputs = InputFiles(
        spark, locations | {"visit_calls": str(tmp_path / "absent")}, tables
    )
    assert rows(inputs["assets"]) == [(1, "A1", "Judo"), (2, "A1", "Golf")]
    assert rows(inputs["cities"]) == [(4, 2)]
    for name, message in (
        ("streaming_txns", "no table streaming_txns"),
        ("visit_calls", "absent"),
    ):
        with pytest.raises(FileNotFoundError, match=message):
            inputs[name]


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_sqlite_ranges_do_not_drop_or_duplicate_rows(spark, tmp_path, rows_per_range):
    ids_by_file = {
        "a.db": [-(2**63), -1, 0, 5, 6, 7, 2**40],
        "b.db": [8, 2**63 - 1],
        "empty.db": [],
    }
    db_paths = [
        write_database(
            tmp_path / name,
            "CREATE TABLE assets (unused, Sport, AssetID);"
            + "".join(
                f"INSERT INTO assets (rowid, AssetID) VALUES ({n}, 'A{n}');"
                for n in row_ids
            ),
        )
        for name, row_ids in ids_by_file.items()
    ]
    bytes_before = [(tmp_path / name).read_bytes() for name in ids_by_file]
    df = read_sqlite(
        spark,
        db_paths,
        "assets",
        ASSETS.attributes,
        "row_no",
        "AssetID <> 'A6'",
        rows_per_range,
    )
    expected_ids = sorted(
        n for row_ids in ids_by_file.values() for n in row_ids if n != 6
    )
    assert rows(df) == [(n, f"A{n}", None) for n in expected_ids]
    assert [(tmp_path / name).read_bytes() for name in ids_by_file] == bytes_before


def test_sqlite_rows_are_numbered_across_files_without_being_shuffled(spark, tmp_path):
    row_counts = {"b.db": 3000, "empty.db": 0, "a.db": 2000}
    db_paths = [
        write_database(
            tmp_path / name,
            f"""CREATE TABLE cities (city_id, country_id);
            CREATE INDEX by_country ON cities (country_id, city_id DESC);
            WITH RECURSIVE n (id) AS (SELECT 0 UNION ALL SELECT id + 1 FROM n LIMIT {count})
            INSERT INTO cities (rowid, city_id, country_id) SELECT 5 * id - 9, id, id % 3 FROM n""",
        )
        for name, count in row_counts.items()
    ]
    with shuffle_meter(spark) as shuffle_metrics:
        df = read_sqlite(
            spark,
            db_paths,
            "cities",
            CITIES.fields,
            "n",
            "country_id = 1",
            700,
            renumber=True,
        )
        actual = rows(df, "n", "city_id")
    expected_ids = [
        city_id for count in row_counts.values() for city_id in range(1, count, 3)
    ]
    assert actual == list(enumerate(expected_ids, start=1))
    assert shuffle_metrics.rows < len(expected_ids) / 10


def test_long_sqlite_strings_are_fetched_untruncated_in_small_batches(
    spark, tmp_path, monkeypatch
):
    original_fetch = sqlite._fetch

    def fetch_with_size_check(ranges, **kwargs):
        for batch in original_fetch(ranges, **kwargs):
            if batch.nbytes > 6 << 20:
                raise ValueError(f"A batch holds {batch.nbytes} bytes.")
            yield batch

    monkeypatch.setattr(sqlite, "_fetch", fetch_with_size_check)
    sports = [*[None, ""] * 500, *["\0" + "é" * 50_000] * 100, "x" * (3 << 20), "Judo"]
    db_path = write_database(tmp_path / "assets.db", "CREATE TABLE assets (sport)")
    with closing(sqlite3.connect(db_path)) as connection, connection:
        connection.executemany("INSERT INTO assets VALUES (?)", zip(sports))
    df = read_sqlite(spark, [db_path], "assets", ASSETS.pick("sport"), "n")
    assert rows(df) == list(enumerate(sports, start=1))


def test_sqlite_values_of_the_wrong_type_become_null(spark, tmp_path):
    db_path = write_database(
        tmp_path / "feed.sqlite",
        """CREATE TABLE t (user_id, streaming_date, minutes_streamed);
        INSERT INTO t VALUES (7, '2024-5-6 10:00', 12.7), ('', 'soon', 'many');""",
    )
    fields = STREAMING_TXNS.pick("user_id", "streaming_date", "minutes_streamed")
    expected = [(1, "7", date(2024, 5, 6), 12), (2, "", None, None)]
    assert rows(read_sqlite(spark, [db_path], "t", fields, "n")) == expected
    with pytest.raises(MissingColumns, match="asset_id"):
        read_sqlite(spark, [db_path], "t", STREAMING_TXNS.attributes, "n")


@pytest.mark.parametrize("address", ["tmp_path", "remote_path"])
def test_input_folder_discovers_tables_in_mixed_formats(
    spark, tmp_path, request, address
):
    write_csv_file(tmp_path / "assets.csv", ["sport", "asset_id"], ["Judo", "A1"])
    write_database(
        tmp_path / "places.sqlitedb",
        "CREATE TABLE cities AS SELECT 4 city_id, 2 country_id",
    )
    location = str(request.getfixturevalue(address))
    inputs = InputFolder(spark, location, [ASSETS, CITIES, STREAMING_TXNS])
    assert (rows(inputs["assets"]), rows(inputs["cities"])) == (
        [(1, "A1", "Judo")],
        [(4, 2)],
    )
    with pytest.raises(FileNotFoundError, match="streaming_txns"):
        inputs["streaming_txns"]


def test_csv_input_preserves_call_numbers_and_types(spark, tmp_path):
    calls_df = samples.make_input_df(
        spark, "visit_calls", [{"call_no": 2**40}, {"call_no": 7, "tip": None}]
    )
    write_csv(calls_df, str(tmp_path / "visit_calls.csv"))
    assert rows(
        InputFolder(spark, str(tmp_path), [VISIT_CALLS])["visit_calls"]
    ) == rows(calls_df)


def test_parquet_input_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        samples.make_input_table("assets", [{}]).drop(["sport"]),
        tmp_path / "assets.parquet",
    )
    with pytest.raises(MissingColumns, match="sport"):
        InputFolder(spark, str(tmp_path), [ASSETS])["assets"]


def test_jdbc_publish_overwrites_existing_table(spark):
    database = Database.embedded(spark)
    records = list(
        enumerate([None, "", " tv ", "TV", "😀" * 40_000, *make_edge_case_texts(20)])
    )
    df = spark.createDataFrame(records, "id long, text string")
    assert database.publish("order", df.limit(3)) == 3
    assert database.publish("order", df, batch_size=4) == len(records)
    assert rows(database.read(spark, "order", "id", 5, 15)) == records

    database.append("order", df.filter("id = 3"))
    assert database.read(spark, "order", "id", 0, 0).count() == len(records) + 1


def test_jdbc_publish_retries_after_duplicate_task_commit(spark, monkeypatch):
    original_write, modes = Database._write, []

    def write_with_duplicates_once(database, table, df, mode, batch_size):
        original_write(database, table, df if modes else df.union(df), mode, batch_size)
        modes.append(mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates_once)
    database = Database.embedded(spark)
    assert (database.publish("t", spark.range(3)), len(modes)) == (3, 2)
    assert rows(database.read(spark, "t", "id", 0, 2)) == [(0,), (1,), (2,)]
