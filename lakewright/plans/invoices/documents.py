"""Distributed extraction of page text from document files, using caller-supplied codecs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.functions.text import strip_whitespace
from lakewright.operators.joins import anti_join_existing
from lakewright.operators.per_file import try_apply_codec
from lakewright.operators.rows import spread
from lakewright.runtime.scratch import materialize
from lakewright.sources.files import read_files
from lakewright.storage.tables import AppendTable

PDF_GLOB = "*.[pP][dD][fF]"
# Documents with fewer embedded text characters than this are treated as scans.
MIN_EMBEDDED_CHARACTERS = 100

_COLUMN_GAP_PATTERN = r"[ \t]{2,}|\t"


@dataclass(frozen=True)
class Codecs:
    """Document decoding functions that run on executors. Each must be picklable and may raise on invalid input.

    ``read_text`` returns the embedded text of each page, ``render`` returns an image of each page, and
    ``recognise`` runs OCR on one image. OCR is skipped unless both ``render`` and ``recognise`` are set.
    """

    read_text: Callable[[bytes], Sequence[str | None]]
    render: Callable[[bytes], Sequence[bytes]] | None = None
    recognise: Callable[[bytes], str] | None = None


def is_scan(page_texts: ColumnOrName = "page_texts") -> Column:
    return (
        F.length(strip_whitespace(F.array_join(page_texts, "")))
        < MIN_EMBEDDED_CHARACTERS
    )


def concat_pages(pages: ColumnOrName) -> Column:
    """Concatenate page texts with newlines, treating null pages as empty strings."""
    return F.array_join(pages, "\n", "")


def extract_text_tables(text: ColumnOrName) -> Column:
    """Extract tables as rows of cells from consecutive lines with 3+ cells delimited by tabs or multiple spaces."""
    cell_pattern = r"\S++(?: \S++)*+"
    row_pattern = rf"^[ \t]*+{cell_pattern}(?:(?:{_COLUMN_GAP_PATTERN}){cell_pattern}){{2,}}+[ \t]*+$"
    blocks = F.regexp_extract_all(
        text, F.lit(rf"(?m)({row_pattern}(?:\R{row_pattern})*+)")
    )
    return F.transform(
        blocks,
        lambda block: F.transform(
            F.split(block, r"\R"),
            lambda line: F.split(strip_whitespace(line), _COLUMN_GAP_PATTERN),
        ),
    )


def with_page_texts(files: DataFrame, codecs: Codecs) -> DataFrame:
    """Decode ``content`` into page_texts. For unreadable files, page_texts is null and read_error is set."""
    decoded = files.withColumn(
        "read", try_apply_codec(codecs.read_text, "content", "array<string>")
    )
    return decoded.withColumns(
        {"page_texts": F.col("read.value"), "read_error": F.col("read.error")}
    ).drop("read")


def extract_pages(files: DataFrame, codecs: Codecs) -> DataFrame:
    """Return one row per page (1-based) with its text and tables. A file without pages gets one row with any error."""
    pages = with_page_texts(files, codecs).select(
        "file_path",
        "read_error",
        F.posexplode_outer("page_texts").alias("index", "text"),
    )
    text = F.when(F.isnotnull("index"), F.coalesce("text", F.lit("")))
    return pages.select(
        "file_path",
        (F.col("index") + 1).alias("page_no"),
        text.alias("text"),
        extract_text_tables(text).alias("tables"),
        F.col("read_error").alias("error"),
    )


def ocr_scanned_pages(documents: DataFrame, codecs: Codecs) -> DataFrame:
    """Run OCR on the scanned documents and return file_path, page_no, text and error for each page.

    OCR is by far the most expensive step, so the data is repartitioned by page rather than by file
    to prevent long scans from causing straggler tasks.
    """
    no_pages_error = "IF(index IS NULL, 'The scan has no page images', NULL)"
    return (
        documents.filter(is_scan())
        .select(
            "file_path",
            try_apply_codec(codecs.render, "content", "array<binary>").alias("pages"),
        )
        .select(
            "file_path",
            "pages.error",
            F.posexplode_outer("pages.value").alias("index", "image"),
        )
        .transform(spread, "file_path", "index")
        .withColumn("read", try_apply_codec(codecs.recognise, "image", "string"))
        .selectExpr(
            "file_path",
            "index + 1 AS page_no",
            "read.value AS text",
            f"coalesce(error, read.error, {no_pages_error}) AS error",
        )
    )


def read_documents(files: DataFrame, codecs: Codecs) -> DataFrame:
    """Decode files into materialized invoice_files rows. scan_texts is null unless OCR succeeded on every page.

    read_error holds the error from the codec that failed, if any.
    """
    documents = with_page_texts(files, codecs)
    columns = ("file_path", "modified_ts", "page_texts", "read_error")
    if not (codecs.render and codecs.recognise):
        return materialize(
            documents.selectExpr(*columns, "CAST(NULL AS array<string>) AS scan_texts")
        )
    documents = materialize(
        documents.withColumn("content", F.when(is_scan(), F.col("content")))
    )
    ordered_texts = F.sort_array(
        F.collect_list(F.when(F.isnotnull("page_no"), F.struct("page_no", "text")))
    )["text"]
    scan_texts = F.when(F.count("error") == 0, ordered_texts).alias("scan_texts")
    ocr_results = (
        ocr_scanned_pages(documents, codecs)
        .groupBy("file_path")
        .agg(scan_texts, F.min("error").alias("error"))
    )
    joined = documents.select(*columns).join(ocr_results, "file_path", "left")
    return materialize(
        joined.withColumn("read_error", F.coalesce("read_error", "error")).drop("error")
    )


def read_new_documents(
    folder: str, codecs: Codecs, processed_table: AppendTable, name_glob: str = PDF_GLOB
) -> DataFrame:
    """Run ``read_documents`` on the files under ``folder`` whose file_path is not yet in ``processed_table``."""
    files = read_files(processed_table.spark, folder, name_glob)
    return read_documents(
        (
            anti_join_existing(files, processed_table.read().select("file_path"))
            if processed_table.exists()
            else files
        ),
        codecs,
    )
