"""Read UTF-8 CSV files with headers (RFC 4180) by column name, tracking record order.

Spark's built-in reader processes each file in a single task in multiline mode, and matches columns
by position. This reader uses regular line-based input splits instead. Each split is evaluated for
both initial quote states (outside and inside quotes), and a small per-split summary table then
resolves the actual state.

A quote opens a quoted field only at the start of the field. In an unquoted field it is a literal.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.parsing import null_if_in
from martwright.operators.joins import lookup_join
from martwright.operators.numbering import with_prefix_sum
from martwright.sources.columns import resolve_column_indexes
from martwright.sources.scratch import materialize

# Field values that are read as null.
NULL_VALUES = ("", "NA")

# A multiline record above this size is assumed to be caused by a stray opening quote.
MAX_RECORD_BYTES = 256 << 20

_SPLIT_KEY = ["file", "block"]
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
# Matches a comma and the next field: quoted (inner quotes doubled), or up to the next comma.
_FIELD_PATTERN = f',((?:{_OPEN_QUOTE_PATTERN}")?+[^,]*+)'
_ENDS_IN_QUOTES_PATTERN = (
    rf"""^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z"""
)
_VALID_QUOTING_PATTERN = rf"""^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)(?:,|\z))*+\z"""

# Handler for malformed records, which have the columns `file`, `record_no`, `fault` and `text`.
OnMalformed = Callable[[DataFrame], None]


class MalformedRecords(ValueError):
    """Raised when records have the wrong number of fields, or text after a closing quote."""


def refuse(malformed: DataFrame) -> None:
    """Raise `MalformedRecords` with the malformed record count and details of the first one."""
    first_record = malformed.orderBy("record_no").first()
    raise MalformedRecords(
        f"Malformed records: {malformed.count()}. The first is record {first_record.record_no}, "
        f"in {first_record.file}, with {first_record.fault}."
    )


def write_csv(rows: DataFrame, location: str) -> None:
    """Write one CSV file per partition, each with a header. `location` should be new or empty."""
    rows.write.mode("append").csv(
        location,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    position: str,
    on_malformed: OnMalformed = refuse,
) -> DataFrame:
    """Read `columns` as strings, numbering records in `position` by file name and line order.

    Files may differ in column order and contain extra columns. Raises `MissingColumns` if a file
    lacks a requested column, and `ValueError` if a file ends inside a quoted field. Any malformed
    records are passed together to `on_malformed`, then dropped unless the handler raises.
    """
    lines = materialize(_read_lines_with_record_counts(spark, location))
    splits = materialize(_compute_split_offsets(lines))
    layouts = _resolve_header_layouts(splits, columns)
    records = _assemble_records(lines, splits).withColumn(
        "fields", _fields(F.col("text"))
    )
    has_invalid_quoting = F.col("text").contains('"') & ~F.col("text").rlike(
        _VALID_QUOTING_PATTERN
    )
    error_reason = F.when(has_invalid_quoting, "text after a closing quote").when(
        F.size("fields") != F.col("width"),
        F.format_string("%d fields instead of %d", F.size("fields"), "width"),
    )
    values = (
        null_if_in(_select_field(layouts, index), *NULL_VALUES)
        for index in range(len(columns))
    )
    parsed_records = materialize(
        records.withColumn("fault", error_reason).select(
            "record_no",
            F.expr(
                "if(fault IS NULL, NULL, struct(file, record_no, fault, text)) AS malformed"
            ),
            F.struct(
                *(value.alias(name) for value, name in zip(values, columns))
            ).alias("values"),
        )
    )
    malformed_records = parsed_records.filter("malformed.fault IS NOT NULL").select(
        "malformed.*"
    )
    if not malformed_records.isEmpty():
        on_malformed(malformed_records)
    valid_records = parsed_records.filter("malformed.fault IS NULL")
    return valid_records.select(F.col("record_no").alias(position), "values.*")


def _with_initial_quote_states(
    segments: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Propagate the quote state (1 inside quotes, 0 outside) across consecutive file segments.

    `ends` holds a segment's final state, indexed by its initial state. This adds `starts`, the
    segment's initial state, indexed by the initial state of the first segment. Each segment
    preserves, toggles or resets the state to a constant, so only the most recent reset and the
    toggles after it affect the result.
    """
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    with_flips = segments.withColumn(
        "flips", F.count_if(F.expr("ends[0] > ends[1]")).over(preceding_window)
    )
    last_reset = F.last(
        F.expr("if(ends[0] = ends[1], ends[0] + flips, NULL)"), True
    ).over(preceding_window)
    start_states = (
        F.expr(f"int((coalesce(fixed, {state}) + flips) % 2)") for state in (0, 1)
    )
    with_states = with_flips.withColumn("fixed", last_reset).withColumn(
        "starts", F.array(*start_states)
    )
    return with_states.drop("flips", "fixed")


def _read_lines_with_record_counts(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with their quote states and running record counts.

    `begun` counts the records started in the split up to and including each line, indexed by the
    split's initial quote state.
    """
    text = F.col("value")
    ends_in_quotes = (
        F.concat(F.lit(prefix), text).rlike(_ENDS_IN_QUOTES_PATTERN)
        for prefix in ("", '"')
    )
    end_states = F.when(text.contains('"'), F.array(*ends_in_quotes).cast("array<int>"))
    lines = spark.read.text(location, lineSep="\n").select(
        F.expr("_metadata.file_path AS file"),
        F.expr("_metadata.file_block_start AS block"),
        F.monotonically_increasing_id().alias("slot"),
        text.alias("text"),
        end_states.otherwise(F.lit([0, 1])).alias("ends"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("slot")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    is_header = (F.col("block") == 0) & (F.count("*").over(running_window) == 1)
    flagged_lines = _with_initial_quote_states(lines, split_window).withColumns(
        {
            "is_header": is_header,
            "has_content": ~is_header & ~F.col("text").isin("", "\r"),
        }
    )
    record_counts = (
        F.count_if(F.expr(f"has_content AND starts[{state}] = 0")) for state in (0, 1)
    )
    return flagged_lines.withColumn(
        "begun", F.array(*(count.over(running_window) for count in record_counts))
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's file `header`, offset (`records_before`) and initial quote `state`."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.expr("max_by(array(ends[starts[0]], ends[starts[1]]), slot) AS ends"),
        F.expr("array(max(begun[0]), max(begun[1])) AS begun"),
    )
    file_window = Window.partitionBy("file")
    split_counts = _with_initial_quote_states(
        splits, file_window.orderBy("block")
    ).withColumns(
        {
            "state": F.expr("starts[0]"),
            "records": F.expr("begun[starts[0]]"),
            "is_unclosed": F.max_by(F.expr("ends[starts[0]] = 1"), "block").over(
                file_window
            ),
        }
    )
    split_offsets = with_prefix_sum(
        split_counts, _SPLIT_KEY, "records", "records_before"
    ).rows
    headers = lines.filter("is_header").select(
        "file",
        F.col("text").alias("header"),
        F.md5("text").alias("layout"),
        F.size(_fields(F.col("text"))).alias("width"),
    )
    return split_offsets.join(headers, "file")


def _resolve_header_layouts(
    splits: DataFrame, columns: Sequence[str]
) -> dict[str, list[int]]:
    """Map each distinct header's hash to the field indexes of the requested columns."""
    layouts = {}
    distinct_headers = splits.groupBy("layout", "header", "is_unclosed").agg(
        F.min("file")
    )
    for layout, header, is_unclosed, file in distinct_headers.collect():
        if is_unclosed:
            raise ValueError(f"{file} has a quote that is never closed.")
        layouts[layout] = resolve_column_indexes(
            columns, next(csv.reader([header]), []), file
        )
    return layouts


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each record's number, source and full `text`. Only multiline records are shuffled."""
    record_columns = ["record_no", "file", "layout", "width"]
    split_offsets = splits.select(
        "block", "state", "records_before", *record_columns[1:]
    )
    numbered_lines = lookup_join(
        lines, split_offsets, _SPLIT_KEY, spread_by="slot"
    ).selectExpr(
        "*",
        "records_before + begun[state] AS record_no",
        "starts[state] = 0 AND ends[0] = 0 AS stands_alone",
    )
    single_line_records = numbered_lines.filter("stands_alone AND has_content").select(
        *record_columns, "text"
    )

    multiline_groups = numbered_lines.filter("NOT stands_alone").groupBy(
        *record_columns
    )
    record_sizes = multiline_groups.agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    if oversized_record := record_sizes.filter(
        F.col("bytes") > MAX_RECORD_BYTES
    ).first():
        record_no, file, *_ = oversized_record
        raise ValueError(f"{file} has a quote that stays open in record {record_no}.")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "slot", "text")))
    multiline_records = multiline_groups.agg(
        F.array_join(sorted_lines["text"], "\n").alias("text")
    )
    return single_line_records.union(multiline_records).withColumn(
        "text", F.rtrim("text", F.lit("\r"))
    )


def _fields(record: Column) -> Column:
    """Split a record into fields. Avoids `from_csv`, which treats U+FFFF as end of record."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _select_field(layouts: Mapping[str, Sequence[int]], column_index: int) -> Column:
    """Select the field for the requested column at `column_index`, using the record's layout."""
    layouts_by_index = defaultdict(list)
    for layout, field_indexes in layouts.items():
        layouts_by_index[field_indexes[column_index]].append(layout)
    default_index, *other_indexes = layouts_by_index or [column_index]
    field_index = F.lit(default_index)
    for index in other_indexes:
        field_index = F.when(
            F.col("layout").isin(layouts_by_index[index]), index
        ).otherwise(field_index)
    return F.get("fields", field_index)
