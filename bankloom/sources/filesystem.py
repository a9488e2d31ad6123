"""Small-file I/O on the file system configured for the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """The path as Spark reports it: with its scheme, but not percent-encoded."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def parquet_files(self) -> list[str]:
        """List the non-empty Parquet files from a single write. Only Spark's first task can write an empty one."""
        names = sorted(name for name in self.names() if name.endswith(".parquet"))
        if not names or self._n_rows(names[0]):
            return names
        return names[1:]

    def _n_rows(self, name: str) -> int:
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(
            self._files.getConf(), self._hadoop_path(self._path, name)
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        with self.drafting(name) as temp_name:
            stream = self._files.create(self._hadoop_path(self._path, temp_name), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary file name to write to, and rename the file to ``name`` on success."""
        temp_path = self._hadoop_path(self._path, f".draft-{uuid.uuid4().hex}")
        yield temp_path.getName()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._hadoop_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)


def empty_dataframe(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
