"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_MAX_DRIVER_FOOTER_READS = 32


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._spark = spark
        self._to_path = java_class(spark, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(f"{self.location}/")
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, non-recursively."""
        if not self._system.exists(self._path):
            return []
        # Fetch the listing as one string, since every Py4J call is a socket round trip.
        statuses = self._system.listStatus(self._path)
        paths = java_class(self._spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            java_class(self._spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def has(self, name: str) -> bool:
        """Return whether this folder directly contains a file or subfolder called `name`."""
        return self._system.exists(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._to_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        target_path = self._to_path(self._path, name)
        temp_path = self._to_path(self._path, f".{uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name}")


class DataFile:
    """A file on any file system. `uri` is fully qualified; `location` is the path Spark reads."""

    def __init__(self, fs: JavaObject, status: JavaObject) -> None:
        self._system, self._path = fs, status.getPath()
        self.name = self._path.getName()
        self.location = self._path.toString()
        self.uri = self._path.toUri().toASCIIString()
        self.changed_at = status.getModificationTime() / 1000

    def starts_with(self, magic_bytes: bytes) -> bool:
        """Return whether the file starts with `magic_bytes`."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(len(magic_bytes))) == magic_bytes


def list_data_files(spark: SparkSession, location: str) -> Iterator[DataFile]:
    """Yield the file at `location` or the files directly under it, skipping hidden or empty ones."""
    path = java_class(spark, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"There is nothing at {location}.")
    for status in fs.listStatus(path):
        if (
            status.isFile()
            and status.getLen()
            and status.getPath().getName()[0] not in "._"
        ):
            yield DataFile(fs, status)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/martwright-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Read column names from the first input file's footer, if any, without running a Spark job."""
    files = df._jdf.inputFiles()
    if len(files) == 0:
        return None
    with closing(_open_parquet(df.sparkSession, files[0])) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def count_parquet_rows(spark: SparkSession, files: Sequence[str]) -> int:
    """Sum the row counts in the Parquet footers. Runs a Spark job only if there are many files."""
    if len(files) > _MAX_DRIVER_FOOTER_READS:
        return spark.read.schema("unread int").parquet(*map(unquote, files)).count()
    row_count = 0
    for file in files:
        with closing(_open_parquet(spark, file)) as reader:
            row_count += reader.getRecordCount()
    return row_count


def _open_parquet(spark: SparkSession, uri: str) -> JavaObject:
    java_uri = java_class(spark, "java.net.URI")(uri)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file = java_class(spark, "org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
        java_class(spark, "org.apache.hadoop.fs.Path")(java_uri), hadoop_conf
    )
    options = (
        java_class(spark, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    return java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        file, options
    )
