"""Read a job's raw inputs with declared schemas, from one folder or from per-table locations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.schema import Table
from martwright.sources.columns import MissingColumns
from martwright.sources.csv_files import OnMalformed, read_csv, refuse
from martwright.sources.files import Folder, list_data_files, read_parquet_column_names
from martwright.sources.scratch import materialize, outside_scopes, scratch_scope
from martwright.sources.sqlite import read_sqlite, read_sqlite_column_names

SQLITE_SUFFIXES = (".sqlite", ".sqlitedb", ".db")

# A job's raw inputs: `InputFiles`, or any mapping of table name to DataFrame.
Inputs = Mapping[str, DataFrame]


class InputFiles(Mapping[str, DataFrame]):
    """A mapping of table name to DataFrame, each loaded lazily from its own location.

    A location is a file or a folder of files. The format (Parquet, SQLite or CSV) is detected from
    the content, not the file name. CSV and SQLite are materialized once to a scratch table, because
    jobs scan an input several times.

    A table's declared key is its ingestion order. Parquet stores it as a column. For CSV and SQLite
    it is derived from the file name and then row order, unless it is declared as required.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        tables: Iterable[Table],
        on_malformed: OnMalformed = refuse,
    ) -> None:
        self._spark = spark
        self._locations = locations
        self._on_malformed = on_malformed
        self._declared = {table.name: table for table in tables}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(self._declared[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._declared)

    def __len__(self) -> int:
        return len(self._declared)

    def _open(self, table: Table) -> DataFrame:
        location = self._locations[table.name]
        first_file = next(list_data_files(self._spark, location), None)
        if first_file is None:
            raise FileNotFoundError(f"There is no file of {table.name} in {location}.")
        if first_file.starts_with(b"PAR1"):
            return read_parquet(self._spark, location, table)
        if first_file.starts_with(b"SQLite format 3\0"):
            files = sorted(
                file.location for file in list_data_files(self._spark, location)
            )
            return self._copy(table, location, files)
        return self._copy(table, location)

    def _copy(
        self, table: Table, location: str, sqlite_files: list[str] | None = None
    ) -> DataFrame:
        """Materialize the typed table from `sqlite_files` if given, else from CSV at `location`."""
        has_implicit_key = any(not field.required for field in table.pick(*table.key))
        position_column = table.key_column if has_implicit_key else "_position"
        fields = [field for field in table.fields if field.name != position_column]
        typed_columns = (
            F.col(field.name).try_cast(field.type).alias(field.name)
            for field in table.fields
        )
        spark, name = self._spark, table.name
        with scratch_scope():
            if sqlite_files is None:
                columns = [field.name for field in fields]
                df = read_csv(
                    spark, location, columns, position_column, self._on_malformed
                )
            elif files := [
                file
                for file in sqlite_files
                if read_sqlite_column_names(spark, file, name)
            ]:
                needs_renumbering = has_implicit_key and len(files) > 1
                df = read_sqlite(
                    spark,
                    files,
                    name,
                    fields,
                    position_column,
                    renumber=needs_renumbering,
                )
            else:
                raise FileNotFoundError(f"{location} holds no table {name}.")
            with outside_scopes():
                return materialize(df.select(*typed_columns))


class InputFolder(InputFiles):
    """Input tables loaded from a single folder.

    Each table is read from `<name>.parquet` or `<name>.csv` (a file or a folder of files), or from
    the table of the same name in the folder's SQLite files.
    """

    def __init__(
        self, spark: SparkSession, location: str, tables: Iterable[Table]
    ) -> None:
        folder = Folder(spark, location)
        entries = {name: f"{folder.location}/{name}" for name in folder.names()}
        super().__init__(spark, entries, tables)
        self._location = folder.location

    def _open(self, table: Table) -> DataFrame:
        if parquet_path := self._locations.get(f"{table.name}.parquet"):
            return read_parquet(self._spark, parquet_path, table)
        if csv_path := self._locations.get(f"{table.name}.csv"):
            return self._copy(table, csv_path)
        sqlite_files = [
            file for file in self._locations.values() if file.endswith(SQLITE_SUFFIXES)
        ]
        return self._copy(table, self._location, sqlite_files)


def read_parquet(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read the declared columns, raising on missing ones that Spark would fill with nulls."""
    df = spark.read.schema(table.schema).parquet(location)
    available = {
        name.lower() for name in read_parquet_column_names(df) or table.columns
    }
    missing = [name for name in table.columns if name not in available]
    if missing:
        raise MissingColumns(f"{location} lacks the columns {', '.join(missing)}.")
    return df
