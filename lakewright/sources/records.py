"""Parse JSON and CSV text into records, line by line.

Spark's built-in JSON and CSV readers provide no line numbers, require one schema for all files, and return
partial results for malformed lines. These readers preserve each line's number and raw text, take field
names from each file, and either parse a line completely or mark it as corrupt.
"""

import re
import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.functions.records import JSON_NUMBER, make_record
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import computed_once
from lakewright.operators.schemas import most_frequent_names
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df
from lakewright.sources.files import uri_to_location, collect_locations, scan_locations
from lakewright.sources.lines import TextFiles

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Marks text inserted by the reader. It is random to avoid collisions with input, and never appears in the output.
_SENTINEL = secrets.token_hex(8)
_INTEGER_PATTERN = r"(?!-0)-?\d++(?![.eE])"
# Captures the next number outside a string that the parser would convert to a double, and the text before it.
_FRACTION = rf'\G((?:"[^"\\]*(?:\\.[^"\\]*)*+"|[^"\d-]+|{_INTEGER_PATTERN})*+)({JSON_NUMBER})(?=\s*+[,}}\]])'
_DECIMAL_VALUE_PATTERN = (
    rf":[ \t\r\n]*+(?!{_INTEGER_PATTERN})({JSON_NUMBER})(?=\s*+[,}}])"
)
# The Parquet reader rejects footers above this size, so a larger file with no readable rows is corrupt.
_MAX_FOOTER_BYTES = 100 << 20


@dataclass(frozen=True)
class CsvDialect:
    """CSV parsing options. Multiline values are not supported.

    A quote inside a quoted value is escaped by doubling it, or with ``escape`` if set. Empty values and
    ``null_value`` are read as null. If ``header`` is false, all lines are data. ``names`` overrides the column
    names, which otherwise come from the header, or default to _c0, _c1, ... for each value in the first line.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = ""
    null_value: str = ""
    header: bool = True
    names: tuple[str, ...] = ()

    def values(self, line: Column) -> Column:
        """Split a line into unquoted, untrimmed values. Return null if a quote is unclosed."""
        delimiter, quote, escape = map(
            re.escape, (self.delimiter, self.quote, self.escape or self.quote)
        )
        lone_escape_pattern = "" if escape == quote else f"|{escape}"
        escaped_pattern = f"{escape}[{quote}{escape}]"
        quoted_pattern = f"{quote}((?:[^{quote}{escape}]++|{escaped_pattern}{lone_escape_pattern})*+){quote}([^{delimiter}]*+)"
        value_pattern = f"({quoted_pattern}|(?!{quote})[^{delimiter}]*+){delimiter}"

        def unquote(text: Column) -> Column:
            content = F.regexp_replace(
                F.regexp_extract(text, quoted_pattern, 1),
                f"{escape}([{quote}{escape}])",
                "$1",
            )
            suffix = F.regexp_extract(text, quoted_pattern, 2)
            return F.when(
                text.startswith(self.quote), F.concat(content, suffix)
            ).otherwise(text)

        terminated_line = F.concat(line, F.lit(self.delimiter))
        return F.when(~line.contains(self.quote), F.split(line, delimiter)).when(
            terminated_line.rlike(rf"\A(?:{value_pattern})*+\z"),
            F.transform(
                F.regexp_extract_all(terminated_line, F.lit(value_pattern)), unquote
            ),
        )

    def column_names(self) -> Column:
        """Return a file's column names based on first_line. Empty names and repeats of an earlier name become null."""
        if self.names:
            return F.lit(list(self.names))
        first_line_values = self.values(F.col("first_line"))
        if not self.header:
            return F.transform(
                first_line_values,
                lambda _, index: F.concat(F.lit("_c"), index.cast("string")),
            )

        def nullify_invalid_names(names: Column) -> Column:
            def nullify_empty_or_duplicate(name: Column, index: Column) -> Column:
                return F.when(
                    (name != "") & (F.array_position(names, name) > index), name
                )

            return F.transform(names, nullify_empty_or_duplicate)

        return F.when(
            ~F.col("first_line").contains("\r"),
            F.transform(F.array(first_line_values), nullify_invalid_names)[0],
        )

    def header_fault(self) -> Column:
        """Return an error message if first_line is an invalid header, or null if it is valid or no header is expected."""
        header_line = F.when(F.lit(self.header), F.col("first_line"))
        return F.when(
            ~F.is_valid_utf8(header_line), "The header is not valid UTF-8"
        ).when(header_line.contains("\r"), "The lines do not end with LF or CRLF")


def _with_object_fields(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into a map column, which is null unless the text is exactly one JSON object."""
    # The parser ignores content after a complete value, so wrap the text in sentinels to detect trailing content.
    wrapped = F.concat(
        F.lit(f'{{"found{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"found{_SENTINEL} array<map<string,string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    objects = F.col(output_col)[f"found{_SENTINEL}"]
    corrupt_record = F.col(output_col)["fault"]
    is_single_object = (
        corrupt_record.isNull()
        & (F.size(objects) == 2)
        & F.get(objects, 1)[_SENTINEL].isNotNull()
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_single_object, F.get(objects, 0))
    )


def with_json_record(
    df: DataFrame, text: ColumnOrName, output_col: str = "record"
) -> DataFrame:
    """Parse ``text`` into a record column, which is null unless the text is exactly one well-formed JSON object.

    Decimals are quoted before parsing so they are not rounded to doubles. For flat objects, it is enough to quote
    decimals that follow a colon: a quote inserted inside a string closes it before a number, which always fails
    to parse. Other input falls back to a scan that skips string literals and tags decimals with the sentinel.
    """
    json_col = F.col("_json")
    is_flat = (
        json_col.startswith("{")
        & ~json_col.contains("[")
        & (F.substring_index(json_col, "{", 2) == json_col)
    )
    quoted_json = F.when(
        is_flat, F.regexp_replace(json_col, _DECIMAL_VALUE_PATTERN, ':"$1"')
    )
    needs_fallback = F.isnull("_flat") & json_col.rlike(r"\A\s*\{")
    tagged_json = F.when(
        needs_fallback, F.regexp_replace(json_col, _FRACTION, f'$1"{_SENTINEL}$2"')
    )

    def strip_sentinel(_: Column, value: Column) -> Column:
        nested_value = F.when(
            value.contains(_SENTINEL),
            F.regexp_replace(value, f'"{_SENTINEL}([^"]*)"', "$1"),
        ).otherwise(value)
        return F.when(
            value.startswith(_SENTINEL), F.substr(value, F.lit(len(_SENTINEL) + 1))
        ).otherwise(nested_value)

    first_pass_df = _with_object_fields(
        df.withColumn("_json", as_column(text)), quoted_json, "_flat"
    )
    fields = F.coalesce("_flat", F.transform_values("_marked", strip_sentinel))
    record = F.when(
        F.isnotnull("_flat") | F.isnotnull("_marked"), make_record(fields, json_col)
    )
    return computed_once(
        _with_object_fields(first_pass_df, tagged_json, "_marked"), output_col, record
    ).drop("_json", "_flat", "_marked")


def _with_csv_record(lines: DataFrame, text: Column, dialect: CsvDialect) -> DataFrame:
    def has_name_and_value(entry: Column) -> Column:
        return entry["names"].isNotNull() & ~entry["values"].isin(
            "", dialect.null_value
        )

    entries = F.filter(F.arrays_zip("names", "values"), has_name_and_value)
    record = F.when(
        F.array_size("values") == F.array_size("names"),
        make_record(F.map_from_entries(entries)),
    )
    return computed_once(
        lines.withColumn("values", dialect.values(text)), "record", record
    ).drop("names", "values")


def read_records(
    files: DataFrame | TextFiles, dialect: CsvDialect | None = None
) -> DataFrame:
    """Parse text files into one row per non-empty data line. See ``TextFiles.open`` for the input columns.

    Files are parsed as CSV if a dialect is given, and as JSON Lines otherwise. Returns source_file, line_no
    (1-based, counting all lines), modified_ts, raw_line and record, which is null for a corrupt line.
    Empty CSV values are omitted from the record.
    """
    files = TextFiles.open(files)
    text = F.when(F.col("is_text"), F.col("raw_line"))
    if dialect is None:
        return with_json_record(files.lines(), text).drop("is_text")
    lines = files.lines(names=dialect.column_names()).filter(
        F.col("line_no") > int(dialect.header)
    )
    return _with_csv_record(lines, text, dialect).drop("is_text")


def get_header_names(
    files: DataFrame | TextFiles, dialect: CsvDialect, known: Collection[str] = ()
) -> list[str]:
    """Return the ``most_frequent_names`` across valid CSV headers, excluding those in ``known``."""
    valid_files = TextFiles.open(files).files.filter(dialect.header_fault().isNull())
    names_df = valid_files.select(F.explode(dialect.column_names()).alias("name"))
    return most_frequent_names(names_df.filter(~F.col("name").isin(*known)))


def _read_row_locations(
    read_fn: Callable[[list[str]], DataFrame], files: DataFrame
) -> DataFrame:
    """Read files with ``read_fn`` and return each row's source file location."""
    if not (paths := collect_locations(files)):
        return create_literal_df(files.sparkSession, [], "location string")
    return materialize(
        scan_locations(
            lambda chunk: read_fn(chunk).select(uri_to_location().alias("location")),
            paths,
        )
    )


def with_parquet_check(files: DataFrame) -> DataFrame:
    """Check the file at each location and set file_size to null if it lacks a Parquet footer.

    Tasks open the files through Spark's readers, so any storage accessible to the session is supported. A file
    passes if its footer reports at least one row. The remaining files are either corrupt or footer-only, and
    are distinguished by their trailing magic bytes.
    """
    spark = files.sparkSession

    def read_first_rows(paths: list[str]) -> DataFrame:
        empty_schema_reader = spark.read.schema(StructType()).option(
            "ignoreCorruptFiles", True
        )
        return empty_schema_reader.parquet(*paths).filter("_metadata.row_index = 0")

    def read_files_with_magic_bytes(paths: list[str]) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .load(paths)
            .filter(F.substring("content", -4, 4) == F.lit(b"PAR1"))
        )

    non_empty_files = files.filter("file_size > 0")
    files_with_rows = _read_row_locations(read_first_rows, non_empty_files)
    unverified_files = non_empty_files.filter(
        F.col("file_size") <= _MAX_FOOTER_BYTES
    ).join(files_with_rows, "location", "left_anti")
    valid_files = (
        files_with_rows.union(
            _read_row_locations(read_files_with_magic_bytes, unverified_files)
        )
        .distinct()
        .withColumn("whole", F.lit(True))
    )
    checked_files = files.join(valid_files, "location", "left")
    return checked_files.withColumn(
        "file_size", F.expr("IF(whole, file_size, NULL)")
    ).drop("whole")


def read_parquet_records(files: DataFrame) -> DataFrame:
    """Read records from the files that passed ``with_parquet_check``.

    Returns the same schema as ``read_records``; line_no is the row number and raw_line is the row as JSON.
    """

    def read_as_json_lines(paths: list[str]) -> DataFrame:
        return (
            files.sparkSession.read.option("mergeSchema", True)
            .parquet(*paths)
            .select(
                uri_to_location().alias("location"),
                (F.col("_metadata.row_index") + 1).cast("int").alias("line_no"),
                F.to_json(F.struct("*"), _ISO_TIMESTAMP_OPTIONS).alias("raw_line"),
            )
        )

    readable_files = files.filter("file_size > 0").select(
        F.col("file_path").alias("source_file"), "location", "modified_ts"
    )
    if paths := collect_locations(readable_files):
        lines = join_dimension(
            scan_locations(read_as_json_lines, paths),
            readable_files,
            ["location"],
            ["line_no"],
            how="inner",
        )
    else:
        lines = readable_files.withColumns({"line_no": F.lit(0), "raw_line": F.lit("")})
    return with_json_record(
        lines.select("source_file", "line_no", "modified_ts", "raw_line"), "raw_line"
    )
