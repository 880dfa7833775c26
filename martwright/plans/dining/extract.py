"""Lazily derive warehouse tables from a visits extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.operators.joins import lookup_join, materialise_for_lookups
from martwright.operators.numbering import (
    NumberingResult,
    range_partition_by_key,
    number_rows,
)
from martwright.plans.dining import cleaning, entities, schema
from martwright.plans.dining.tables import seed_rows
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize

# Maps each foreign key of a visit to the natural key columns it replaces in a cleaned line.
NATURAL_KEYS = {
    "rest_id": ("rest_name",),
    "server_id": ("server_emp_id",),
    "cust_id": entities.CUSTOMER_IDENTITY,
}

_MIN_LINES_PER_TASK = 2000


class Extract:
    """A normalized view of the `raw_visits` extract and `restaurants` master data in `inputs`.

    The load writes everything, while an ad-hoc report computes only the columns it requests. For
    example, a report without customers skips their id assignment and join. Results are cached in
    scratch tables, so an instance used inside a scratch scope is invalid once that scope exits.
    """

    def __init__(self, inputs: Inputs) -> None:
        self._inputs = inputs
        self.raw = inputs["raw_visits"]
        self.spark = self.raw.sparkSession

    @cached_property
    def restaurant_records(self) -> NumberingResult:
        return entities.restaurant_records(self.raw)

    @cached_property
    def server_records(self) -> NumberingResult:
        return entities.server_records(self.raw)

    @cached_property
    def customer_records(self) -> DataFrame:
        return materialize(entities.customer_records(self.raw))

    @cached_property
    def kept_customers(self) -> NumberingResult:
        return entities.assign_customer_ids(self.customer_records)

    @property
    def restaurant_names(self) -> DataFrame:
        """Restaurant ids and names, computed without matching against the master data."""
        return self.restaurant_records.rows.select("rest_id", "rest_name").dropna()

    @cached_property
    def restaurants(self) -> DataFrame:
        names = self.restaurant_records.rows.select("rest_id", "rest_name").dropna()
        return entities.enrich_restaurants(names, self._inputs["restaurants"])

    @property
    def servers(self) -> DataFrame:
        return self.server_records.rows.filter("server_id IS NOT NULL")

    @property
    def servers_as_written(self) -> DataFrame:
        return self.servers.select("raw.*", "server_id")

    @property
    def customers(self) -> DataFrame:
        return self.kept_customers.rows

    @cached_property
    def employees(self) -> DataFrame:
        """The mapping from employee id to `server_id`."""
        return materialize(entities.build_employee_server_map(self.servers))

    @cached_property
    def restaurant_servers(self) -> DataFrame:
        """Restaurant-server pairs, with the number of source lines for each as `line_count`."""
        lookups = self.directories("rest_id", "server_id")
        assignments = with_surrogate_keys(
            entities.get_restaurant_employee_pairs(self.raw), lookups, "first_line_no"
        )
        pairs = assignments.dropna(subset=["rest_id", "server_id"]).groupBy(
            "rest_id", "server_id"
        )
        return pairs.agg(F.sum("line_count").alias("line_count"))

    def directories(self, *id_columns: str) -> dict[str, DataFrame]:
        """Concurrently build the natural key lookup table for each id column."""
        builders = {
            "rest_id": lambda: self.restaurant_names,
            "server_id": lambda: self.employees,
            "cust_id": lambda: entities.build_customer_lookup(self.customers),
        }
        return dict(
            zip(
                id_columns,
                run_concurrently(self.spark, *(builders[name] for name in id_columns)),
                strict=True,
            )
        )

    def number_parties(self) -> None:
        """Eagerly assign restaurant, server and customer ids, running the three concurrently."""
        run_concurrently(
            self.spark,
            lambda: self.restaurant_records,
            lambda: self.server_records,
            lambda: self.kept_customers,
        )

    def parent_keys(self) -> dict[str, DataFrame]:
        """Return the keys a visit, order or payment could reference after a load, by table name."""
        self.number_parties()
        return {
            schema.RESTAURANT.name: self.restaurant_names,
            schema.SERVER.name: self.servers,
            schema.CUSTOMER.name: self.customers,
            **{table.name: seed_rows(self.spark, table) for table in schema.SEEDS},
        }

    def visits(self, *columns: str) -> DataFrame:
        """Return one row per valid line, with the requested ids and cleaned columns."""
        id_columns = [name for name in NATURAL_KEYS if name in columns]
        if "visit_id" not in columns:
            lines = cleaning.filter_valid_lines(cleaning.clean_lines(self.raw))
            keys_only = self.raw.select(*cleaning.named(cleaning.natural_key_columns()))
            return with_surrogate_keys(
                lines, self.directories(*id_columns), sample_from=keys_only
            ).select(*columns)

        line_columns = [key for name in id_columns for key in NATURAL_KEYS[name]]
        line_columns += [
            name
            for name in columns
            if name not in ("visit_id", "line_no", *id_columns, *line_columns)
        ]
        lookups, numbered = run_concurrently(
            self.spark,
            partial(self.directories, *id_columns),
            partial(number_lines, self.raw, line_columns),
        )
        return with_surrogate_keys(numbered.rows.filter("is_accepted"), lookups).select(
            *columns
        )


def number_lines(
    raw_visits: DataFrame, columns: Sequence[str], after: int = 0
) -> NumberingResult:
    """Clean all lines, select `columns`, and assign a `visit_id` to valid lines in line order."""
    lines = cleaning.clean_lines(
        range_partition_by_key(raw_visits, "line_no", _MIN_LINES_PER_TASK)
    )
    projected = lines.select(
        "line_no", cleaning.is_valid_line().alias("is_accepted"), *columns
    )
    is_accepted = F.col("is_accepted")
    return number_rows(
        projected, ["line_no"], "visit_id", after, only=is_accepted, in_ranges=True
    )


def with_surrogate_keys(
    lines: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: str = "line_no",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add each surrogate key from its lookup table, or null if the natural key has no match."""
    if sample_from is None:
        lines = sample_from = materialise_for_lookups(lines, lookups.values())
    keyed = lines
    for id_column, lookup in lookups.items():
        join_keys = NATURAL_KEYS[id_column]
        null_safe = id_column == "cust_id"
        key_map = lookup.select(*join_keys, id_column)
        keyed = lookup_join(
            keyed,
            key_map,
            join_keys,
            null_safe=null_safe,
            spread_by=spread_by,
            sample_from=sample_from,
        )
    return keyed
