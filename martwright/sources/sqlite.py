"""Parallel, read-only access to operational tables in SQLite files.

Every file is read in rowid ranges, regardless of size. Files on a mount shared by all executors
are opened in place. SQLite cannot open files on HDFS or an object store, so Spark distributes a
copy to each executor, including replacements for lost executors.
"""

from __future__ import annotations

import sqlite3
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.functions.parsing import parse_iso_date, parse_whole_number
from martwright.operators.numbering import with_prefix_sum
from martwright.schema import DATE, INT, Field
from martwright.sources.columns import resolve_column_indexes
from martwright.sources.files import list_data_files
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 250_000
# A task emits a batch once its buffered rows reach this size, regardless of row count.
_BYTES_PER_FETCH = 2 << 20
# Approximate Python object overhead per value, excluding the string data.
_BYTES_PER_VALUE = 50
_LOWEST_ROW_ID = -(2**63)
_HIGHEST_ROW_ID = 2**63 - 1


def read_sqlite_column_names(spark: SparkSession, file: str, table: str) -> list[str]:
    """Return the table's column names, or an empty list if the file has no such table."""
    uri = _distribute_file(spark, file)
    if uri is None:
        return []
    with closing(_connect(uri)) as connection:
        cursor = connection.execute("SELECT name FROM pragma_table_info(?)", [table])
        return [name for (name,) in cursor]


def read_sqlite(
    spark: SparkSession,
    files: Sequence[str],
    table: str,
    fields: Sequence[Field],
    position: str,
    where: str = "true",
    rows_per_range: int = ROWS_PER_RANGE,
    renumber: bool = False,
) -> DataFrame:
    """Read `fields` from a table sharded across `files`, with the rowid as the `position` column.

    If rowids overlap between files, set `renumber` to make `position` a global row number starting
    at 1, ordered by file and then by rowid.

    The projection and `where`, a predicate in SQLite's dialect, are pushed down to SQLite. SQLite
    columns are dynamically typed, so values that cannot be cast to the declared type become null.
    Spark has no size statistics for the result, so materialize it before joining.
    """
    columns = [field.name for field in fields]
    string_fields = dict.fromkeys(columns, pa.string())
    arrow_schema = pa.schema(
        {position: pa.int64(), **string_fields, "_bytes": pa.int64()}
    )
    position_expr = (
        ":rows_before + row_number() OVER (ORDER BY rowid)" if renumber else "rowid"
    )
    range_clause = f"FROM {_quote_identifier(table)} t WHERE rowid BETWEEN :low AND :high AND ({where})"
    queries = [
        (
            file_no,
            _distribute_file(spark, file),
            f"SELECT {position_expr}, {_build_text_select_list(spark, file, table, columns)} {range_clause}",
        )
        for file_no, file in enumerate(files)
    ]
    queries_df = create_literal_df(
        spark, queries, "file_no bigint, uri string, query string"
    )
    count_query = f"SELECT count(*) {range_clause}" if renumber else None
    ranges_df = queries_df.repartition(max(len(files), 1)).mapInArrow(
        partial(_list_ranges, table=table, size=rows_per_range, counting=count_query),
        "file_no bigint, uri string, query string, low bigint, high bigint, kept bigint",
    )
    if renumber:
        ranges_df = with_prefix_sum(
            materialize(ranges_df), ["file_no", "low"], "kept", "rows_before"
        ).rows
    repartitioned_df = ranges_df.repartition(
        max(len(files), 2 * spark.sparkContext.defaultParallelism)
    )
    raw_df = repartitioned_df.mapInArrow(
        partial(_fetch, shape=arrow_schema), from_arrow_schema(arrow_schema)
    )
    return raw_df.select(
        position, *(_cast_field(field).alias(field.name) for field in fields)
    )


def _distribute_file(spark: SparkSession, location: str) -> str | None:
    """Make the file available to every executor and return its URI, or None if it is empty."""
    file = next(list_data_files(spark, location), None)
    if file is None or file.uri.startswith("file:"):
        return file and file.uri
    # Spark caches added files by file name only, for the lifetime of the application.
    same_name_uris = [
        uri for uri in spark.sparkContext.listFiles if _get_file_name(uri) == file.name
    ]
    if not same_name_uris:
        spark.sparkContext.addFile(file.uri)
    elif (
        same_name_uris != [file.uri]
        or file.changed_at > _get_local_path(file.uri).stat().st_mtime
    ):
        raise ValueError(
            f"This application has already read another file named {file.name}."
        )
    return file.uri


def _get_file_name(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


def _get_local_path(uri: str) -> Path:
    return Path(SparkFiles.get(_get_file_name(uri))).absolute()


def _connect(uri: str) -> sqlite3.Connection:
    local_uri = uri if uri.startswith("file:") else _get_local_path(uri).as_uri()
    return sqlite3.connect(f"{local_uri}?mode=ro", uri=True)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _build_text_select_list(
    spark: SparkSession, file: str, table: str, wanted: Sequence[str]
) -> str:
    """Build a SELECT list of the `wanted` columns cast to text, plus their total size in bytes."""
    available = read_sqlite_column_names(spark, file, table)
    names = [
        available[index]
        for index in resolve_column_indexes(wanted, available, f"{table} in {file}")
    ]
    select_list = ", ".join(
        f"CAST(t.{_quote_identifier(name)} AS TEXT)" for name in names
    )
    size_expr = " + ".join(
        f"ifnull(length(CAST(t.{_quote_identifier(name)} AS BLOB)), 0)"
        for name in names
    )
    return f"{select_list}, {size_expr}"


def _cast_field(field: Field) -> Column:
    column = F.col(field.name)
    if field.type == DATE:
        return parse_iso_date(column)
    return (
        parse_whole_number(column) if field.type == INT else column.try_cast(field.type)
    )


def _list_ranges(
    batches: Iterator[pa.RecordBatch], table: str, size: int, counting: str | None
) -> Iterator[pa.RecordBatch]:
    """Split each file into ranges of `size` rows. Splitting by count avoids skew from rowid gaps.

    `kept` is the result of the `counting` query for the range, or 0 if no query is given.
    """
    boundary_query = f"SELECT rowid FROM {_quote_identifier(table)} WHERE rowid >= ? ORDER BY 1 LIMIT 1 OFFSET ?"
    for file in (file for batch in batches for file in batch.to_pylist()):
        with closing(_connect(file["uri"])) as connection:
            start_row = connection.execute(
                boundary_query, [_LOWEST_ROW_ID, 0]
            ).fetchone()
            while start_row is not None:
                (low,) = start_row
                start_row = connection.execute(boundary_query, [low, size]).fetchone()
                high = _HIGHEST_ROW_ID if start_row is None else start_row[0] - 1
                row_range = file | {"low": low, "high": high}
                row_count = (
                    connection.execute(counting, row_range).fetchone()[0]
                    if counting
                    else 0
                )
                yield pa.RecordBatch.from_pylist([row_range | {"kept": row_count}])


def _fetch(
    batches: Iterator[pa.RecordBatch], shape: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row_range in (
        row_range for batch in batches for row_range in batch.to_pylist()
    ):
        with closing(_connect(row_range["uri"])) as connection:
            cursor = connection.execute(row_range["query"], row_range)
            while rows := _fetch_next_rows(cursor):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(shape)))


def _fetch_next_rows(cursor: sqlite3.Cursor) -> list[tuple]:
    """Fetch rows until they reach `_BYTES_PER_FETCH`. Each row ends with its data size in bytes."""
    rows, remaining_bytes = [], _BYTES_PER_FETCH
    row_overhead = _BYTES_PER_VALUE * len(cursor.description)
    for row in cursor:
        rows.append(row)
        remaining_bytes -= row_overhead + row[-1]
        if remaining_bytes <= 0:
            break
    return rows
