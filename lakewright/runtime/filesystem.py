"""File operations used by tables, for any file system that Spark can write to."""

import json
import re
from bisect import bisect_left
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _java_array_to_strings(jvm: Any, array: Any) -> list[str]:
    """Convert a Java array to a list of strings, fetching all elements in a single Py4J call."""
    joined = jvm.scala.Predef.genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


def list_input_files(df: DataFrame) -> list[str]:
    """Return the encoded URIs of a DataFrame's input files, including empty files."""
    return _java_array_to_strings(df.sparkSession._jvm, df._jdf.inputFiles())


def get_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, spark._jsc.hadoopConfiguration())
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(input_file.getConfiguration())
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> Any:
        return self._path_class(self / name)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._at("")).toString().rstrip("/")

    def uri(self) -> str:
        """Return the fully qualified path as an encoded URI, for libraries other than Spark."""
        return (
            self._files.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")
        )

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = _java_array_to_strings(
            self._jvm,
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count_numbered(self, template: str) -> int:
        """Count the files ``template.format(0)``, ``template.format(1)``, ... by binary search, without listing them."""
        upper_bound = 1
        while self.has(template.format(upper_bound - 1)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda i: not self.has(template.format(i)),
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by the current run."""
        self._files.delete(self._at(""), True)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a fully written file or directory to its final name."""
        if self.has(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"Could not publish {self / name}; is another job writing there?"
            )

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(temp_name, name)
