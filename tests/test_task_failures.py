"""Tests that results are unaffected when tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from martwright.operators.numbering import number_rows
from tests.support import rows


def dying_once(frame):
    """Wrap the DataFrame so that each task's first attempt fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    return frame.mapInArrow(fail_first_attempt, frame.schema)


def test_row_numbers_have_no_gaps_or_duplicates_after_task_retry(spark, as_if_large):
    shuffled_df = spark.range(3000).repartition(5, F.xxhash64("id"))
    numbered_df, max_row_no = number_rows(
        dying_once(shuffled_df), ["id"], "n", prepare=dying_once
    )
    assert (rows(numbered_df), max_row_no) == (
        [(value + 1, value) for value in range(3000)],
        3000,
    )


def test_rows_are_written_exactly_once_after_task_retry(spark, warehouse):
    warehouse.save({"numbers": dying_once(spark.range(3000, numPartitions=4))})
    assert rows(warehouse.read("numbers")) == [(value,) for value in range(3000)]
