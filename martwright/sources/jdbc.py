"""JDBC table access with batched writes and parallel, range-partitioned reads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import java_class

BATCH_SIZE = 50_000
MAX_PUBLISH_ATTEMPTS = 3
# Spark config key for the default JDBC URL, used when a job is not given a database.
URL_CONF_KEY = "spark.martwright.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection options such as `user`, and a limit on concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by `URL_CONF_KEY`, falling back to an embedded one."""
        url = spark.conf.get(URL_CONF_KEY, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database in the driver JVM, for trying out jobs locally."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot see an embedded database. Set {URL_CONF_KEY}."
            )
        # Derby would otherwise leave a log file in the working directory.
        system = java_class(spark, "java.lang.System")
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true", connections=4)

    def append(self, table: str, df: DataFrame, batch_size: int = BATCH_SIZE) -> None:
        """Append `df`, creating the table from its schema if the table does not exist."""
        self._write(table, df, "append", batch_size)

    def publish(self, table: str, df: DataFrame, batch_size: int = BATCH_SIZE) -> int:
        """Create or truncate the table, write `df`, and return the verified row count.

        Tasks commit independently, so if an executor is lost just after a commit, the retried task
        writes duplicates. The row count check detects this and retries the whole write.
        """
        spark = df.sparkSession
        expected_count = df.count()
        count_query = f"SELECT COUNT(*) AS n FROM {self.quoted(spark, table)}"
        for _ in range(MAX_PUBLISH_ATTEMPTS):
            self._write(table, df, "overwrite", batch_size)
            (actual_count,) = self.query(spark, count_query).first()
            if actual_count == expected_count:
                return expected_count
        raise RuntimeError(
            f"{expected_count} rows were written to {table}, but it holds {actual_count}."
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(**self.options, url=self.url, query=sql)
            .load()
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read the whole table, with one range of the numeric `partition_column` per connection.

        The bounds only set the partition stride; rows outside them are still read.
        """
        return spark.read.jdbc(
            self.url,
            self.quoted(spark, table),
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=max(lower_bound, upper_bound),
            numPartitions=self.connections,
            properties={"fetchsize": str(BATCH_SIZE), **self.options},
        )

    def quoted(self, spark: SparkSession, identifier: str) -> str:
        """Quote an identifier for this database, allowing reserved words such as `order`."""
        return self.dialect(spark).quoteIdentifier(identifier)

    def dialect(self, spark: SparkSession) -> JavaObject:
        """Return Spark's `JdbcDialect` for this database."""
        return java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)

    @contextmanager
    def connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a JDBC connection for catalog lookups and statements that transfer no rows."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        options_class = java_class(
            spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        connection_factory = self.dialect(spark).createConnectionFactory(
            options_class(self.url, "none", scala_options)
        )
        with closing(connection_factory.apply(-1)) as connection:
            yield connection

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the SQL statements in order."""
        with self.connection(spark) as connection, closing(
            connection.createStatement()
        ) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)

    def _write(self, table: str, df: DataFrame, mode: str, batch_size: int) -> None:
        writer = df.write.options(
            batchsize=batch_size, numPartitions=self.connections, truncate=True
        )
        writer.jdbc(
            self.url, self.quoted(df.sparkSession, table), mode, dict(self.options)
        )
