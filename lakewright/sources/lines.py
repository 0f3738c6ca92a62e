"""Read text files as numbered lines. Lines with invalid UTF-8 are flagged without affecting other lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.joins import join_dimension
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df
from lakewright.sources.files import uri_to_location, collect_locations, scan_locations

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BLOCK_KEYS = ("location", "block")


def _scan_lines(files: DataFrame) -> DataFrame:
    """Read lines with Spark's text source, which processes each block of a large file in a separate task."""
    spark = files.sparkSession
    if not (paths := collect_locations(files)):
        return create_literal_df(
            spark, [], "location string, block long, line string, place long"
        )

    def read_text(chunk: list[str]) -> DataFrame:
        block_start = F.col("_metadata.file_block_start").alias("block")
        return spark.read.text(chunk, lineSep="\n").select(
            uri_to_location().alias("location"), block_start, "value"
        )

    line_expr = "IF(endswith(value, '\\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value) AS line"
    return scan_locations(read_text, paths).selectExpr(
        *_BLOCK_KEYS, line_expr, "monotonically_increasing_id() AS place"
    )


def _join_first_line(files: DataFrame, lines: DataFrame) -> DataFrame:
    first_lines = (
        lines.filter("block = 0")
        .groupBy("location")
        .agg(F.min_by("line", "place").alias("first_line"))
    )
    return files.join(first_lines, "location", "left")


def with_first_line(files: DataFrame) -> DataFrame:
    """Add a first_line column, read from each file's location. It is null for empty files."""
    return _join_first_line(files, _scan_lines(files))


def _split_lines(text: Column) -> Column:
    """Split text into lines. Invalid UTF-8 is split as Latin-1, because a direct split would mask the invalid bytes."""
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    normalised = F.replace(without_bom, F.lit("\r\n"), F.lit("\n"))
    latin1_lines = F.split(F.decode(normalised.cast("binary"), "ISO-8859-1"), "\n")
    raw_lines = F.transform(
        latin1_lines, lambda line: F.encode(line, "ISO-8859-1").cast("string")
    )
    return F.when(F.is_valid_utf8(text), F.split(normalised, "\n")).otherwise(raw_lines)


@dataclass(frozen=True)
class TextFiles:
    """A collection of text files that can be read line by line.

    ``files`` has one row per file with file_path, modified_ts, file_size (null if unreadable) and first_line.
    """

    files: DataFrame
    _stored_lines: DataFrame | None = None

    @classmethod
    def open(cls, files: "DataFrame | TextFiles") -> "TextFiles":
        """Create an instance from rows with file_path, modified_ts and either file_text, or location and file_size.

        Files given by location may be of any size. They are read once, in blocks, and their lines are materialized.
        """
        if isinstance(files, cls):
            return files
        if "file_text" in files.columns:
            first_line = F.regexp_replace(
                F.substring_index("file_text", "\n", 1),
                rf"\A{_BYTE_ORDER_MARK}|\r\z",
                "",
            )
            file_size = F.octet_length("file_text").cast("long")
            return cls(
                files.withColumns({"file_size": file_size, "first_line": first_line})
            )
        files = materialize(files)
        lines = materialize(_scan_lines(files))
        return cls(materialize(_join_first_line(files, lines)), lines)

    def _numbered(self, files: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        if self._stored_lines is None:
            lines = files.select(
                *passthrough_cols,
                F.posexplode(_split_lines(F.col("file_text"))).alias("index", "line"),
            )
            # Repartition before parsing to avoid skew when one file holds much of the data.
            return lines.filter(F.col("line") != "").repartition(
                F.col("file_path"), F.shiftright("index", 8)
            )
        block_stats = self._stored_lines.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("lines"), F.max("place").alias("last")
        )
        offset = (
            F.sum("lines").over(Window.partitionBy("location").orderBy("block"))
            - 1
            - F.col("last")
        )
        block_offsets = block_stats.select(*_BLOCK_KEYS, offset.alias("shift")).join(
            files.select("location", *passthrough_cols), "location"
        )
        lines = join_dimension(
            self._stored_lines.filter(F.col("line") != ""),
            materialize(block_offsets),
            _BLOCK_KEYS,
            ["place"],
            "inner",
        )
        return lines.withColumn("index", (F.col("place") + F.col("shift")).cast("int"))

    def lines(self, **file_cols: Column) -> DataFrame:
        """Return the non-empty lines with source_file, line_no, modified_ts, raw_line and is_text.

        line_no is 1-based and counts empty lines. If is_text is false, invalid bytes in raw_line are replaced
        with U+FFFD. ``file_cols`` adds columns that are computed once per file.
        """
        files = self.files.select(
            "*", *[column.alias(name) for name, column in file_cols.items()]
        )
        return self._numbered(files, ["file_path", "modified_ts", *file_cols]).select(
            F.col("file_path").alias("source_file"),
            (F.col("index") + 1).alias("line_no"),
            "modified_ts",
            F.make_valid_utf8("line").alias("raw_line"),
            F.is_valid_utf8("line").alias("is_text"),
            *file_cols,
        )
