"""Helpers for collecting Spark results and comparing them with reference SQL."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from martwright.plans.statements import with_dependencies

_DOUBLE_FORMAT_SQL = """printf('%.11e', "{}")"""


def rows(frame, *columns):
    """Collect rows as tuples, sorted so the order does not depend on the query plan."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    results = df.select("place", column_fn(F.col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def plan(frame):
    """Return the formatted physical plan."""
    execution = frame._jdf.queryExecution()
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@contextmanager
def shuffle_meter(spark):
    """Measure shuffle writes of stages started in the block. `rows` and `bytes` are set on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(rows=0, bytes=0)
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.bytes += stage.shuffleWriteBytes()


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def assert_matches_sql(frame, sql, folder):
    """Assert that schema and rows match `sql`. Doubles are compared to 12 significant digits."""
    with connect_duckdb(folder) as connection:
        actual = frame.toArrow()
        connection.register("actual", actual)
        connection.execute(f"CREATE TABLE expected AS {sql}")

        def fetch(query):
            return connection.execute(query).fetchall()

        schema_sql = "SELECT column_name, column_type FROM (DESCRIBE {})"
        assert fetch(schema_sql.format("actual")) == fetch(
            schema_sql.format("expected")
        )

        columns = ", ".join(
            (_DOUBLE_FORMAT_SQL if pa.types.is_floating(field.type) else '"{}"').format(
                field.name
            )
            for field in actual.schema
        )
        diff_sql = f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}} ORDER BY ALL"
        extra = fetch(diff_sql.format("actual", "expected"))
        missing = fetch(diff_sql.format("expected", "actual"))
        assert (
            not extra and not missing
        ), f"{folder}\nextra: {extra[:3]}\nmissing: {missing[:3]}"


def query_single_row(frame, folder, sql):
    """Run `sql` and return its single row as a dict.

    The query can reference `frame` as `result`, the input tables and named SQL statements.
    """
    with connect_duckdb(folder) as connection:
        connection.register("result", frame.toArrow())
        cursor = connection.execute(with_dependencies(sql))
        (values,) = cursor.fetchall()
        return dict(
            zip((column[0] for column in cursor.description), values, strict=True)
        )
