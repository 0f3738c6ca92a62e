"""Read a landing directory as one row per file. Spark's file listing ignores names that start with '.' or '_'."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.operators.rows import union_by_name
from lakewright.runtime.filesystem import Folder, list_input_files, escape_glob
from lakewright.runtime.small_tables import create_literal_df

# By default, a file stream skips files more than a week older than the latest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PATHS_PER_SCAN = 10_000


def uri_to_location(uri: ColumnOrName = "_metadata.file_path") -> Column:
    """Decode a file URI to the format of the ``location`` column."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


def _select_file_columns(files: DataFrame, directory: str) -> DataFrame:
    prefix_length = len(Folder(files.sparkSession, directory).qualified()) + 1
    return files.select(
        F.substr("path", F.lit(prefix_length + 1)).alias("file_path"),
        F.col("path").alias("location"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("length").alias("file_size"),
        "content",
    )


def read_files(spark: SparkSession, directory: str, name_glob: str = "*") -> DataFrame:
    """Read files recursively, returning file_path (relative), location (absolute), modified_ts, file_size and content.

    Files are opened only if the content column is used. Spark returns no row for an empty file, so
    empty files are added from the file listing with a null modified_ts.
    """
    non_empty_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=name_glob)
        .load(directory)
    )
    listing_df = create_literal_df(
        spark, zip(list_input_files(non_empty_df)), "uri string"
    ).select(uri_to_location("uri").alias("path"))
    empty_df = listing_df.join(
        non_empty_df.select("path"), "path", "left_anti"
    ).selectExpr("path", "0L AS length", "X'' AS content")
    return _select_file_columns(union_by_name([non_empty_df, empty_df]), directory)


def stream_files(
    spark: SparkSession,
    directory: str,
    name_glob: str = "*",
    files_per_batch: int = 500,
) -> DataFrame:
    """Stream files with the same schema as ``read_files``. Each file is delivered once, regardless of age.

    An empty file triggers a micro-batch but produces no row.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=name_glob,
        maxFilesPerTrigger=files_per_batch,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    return _select_file_columns(reader.load(directory), directory)


def collect_locations(files: DataFrame) -> list[str]:
    """Collect a batch's file locations to the driver, where Spark needs them to plan a scan."""
    return files.select("location").toArrow().column(0).to_pylist()


def scan_locations(
    read_fn: Callable[[list[str]], DataFrame], paths: Sequence[str]
) -> DataFrame:
    """Read one or more files with ``read_fn``, passing the paths in chunks, and union the results."""
    escaped_paths = [escape_glob(path) for path in paths]
    return union_by_name(
        read_fn(escaped_paths[start : start + _PATHS_PER_SCAN])
        for start in range(0, len(escaped_paths), _PATHS_PER_SCAN)
    )


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def as_text_files(files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Prepare files for ``TextFiles.open``. UTF-8 files are read later by location; others are decoded in full."""
    decoded_df = (
        files
        if encoding.upper() == "UTF-8"
        else files.withColumn("file_text", F.decode("content", encoding))
    )
    return decoded_df.drop("content")
