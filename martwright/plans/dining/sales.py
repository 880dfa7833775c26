"""Sales: visits joined to their orders and payments, the input to every dining report.

The loaders write one order and one payment per visit, but the schema allows any number. A sale is
one joined row, and `is_first_sale` flags one sale per visit, so visits can be counted without a
distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.constraints import ReadTable
from martwright.plans.dining import schema
from martwright.plans.dining.extract import Extract


def gross_amount() -> Column:
    """Return the food and alcohol total before discount, excluding the tip."""
    return F.expr("food_bill + alcohol_bill")


def net_amount() -> Column:
    """Return revenue as an exact decimal: the gross amount after discount, excluding the tip."""
    return F.expr("CAST((food_bill + alcohol_bill) * (1 - discount) AS decimal(18, 4))")


def paid_amount() -> Column:
    """Return the gross amount plus the tip, with no discount applied."""
    return gross_amount() + F.col("tip")


def visit_year() -> Column:
    """Return the calendar year of the visit, aliased as `year`."""
    return F.year("visit_date").alias("year")


def read_bills(read_table: ReadTable) -> DataFrame:
    """Read the stored orders joined to their payments."""
    return read_table(schema.ORDER.name).join(
        read_table(schema.PAYMENT.name), "order_id"
    )


def read_sales(read_table: ReadTable) -> DataFrame:
    """Read a warehouse's sales. A visit without a paid order yields one row with null amounts."""
    row_number = F.row_number().over(Window.partitionBy("visit_id").orderBy("pay_id"))
    bills = read_bills(read_table).withColumn("is_first_sale", row_number == 1)
    return (
        read_table(schema.VISIT.name)
        .join(bills, "visit_id", "left")
        .fillna({"is_first_sale": True})
    )


def extract_sales(extract: Extract, *id_cols: str) -> DataFrame:
    """Return the sales that loading the extract would produce, with only the given id columns."""
    detail_cols = (field.name for field in schema.VISIT_DETAILS)
    return extract.visits(*id_cols, *detail_cols).withColumn(
        "is_first_sale", F.lit(True)
    )
