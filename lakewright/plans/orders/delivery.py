"""Decrypt source files into date-partitioned landing folders. Each file is processed by the task that reads it."""

import hashlib
import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.runtime.filesystem import Folder
from lakewright.sources.files import read_files
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable

ENCRYPTED_SUFFIX = ".pgp"

FileSystemFactory = Callable[[str], tuple[FileSystem, str]]

_AUDIT_SCHEMA = "file_name string, status string, landed_path string, byte_count bigint, content_md5 string, error string"


def delivery_audit_table(lake: Lake) -> AppendTable:
    return lake.append_table("audit.delivered_files")


def decrypt_and_land_files(
    lake: Lake,
    files: DataFrame,
    landing_folder: str,
    run_date: date,
    decrypt: Callable[[bytes], bytes],
    fs_factory: FileSystemFactory | None = None,
) -> DataFrame:
    """Decrypt files (file_path, content) to ``<landing_folder>/yyyy/MM/dd/`` and return their audit records.

    Each file is logged as DOWNLOADED, DECRYPTED and UPLOADED. An error is logged as FAILED and does not
    block other files. Output is moved to its final path only once fully written, so task retries are safe.
    Tasks write through PyArrow, which cannot access the session's Hadoop credentials. If PyArrow's defaults
    are insufficient, pass ``fs_factory`` to resolve the folder URI to a file system and a path within it.
    """
    root_uri = Folder(lake.spark, landing_folder).uri()
    date_path = f"{run_date:%Y/%m/%d}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = (
            fs_factory(root_uri)
            if fs_factory
            else FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root_uri))
        )

        def upload(landed_path: str, content: bytes) -> None:
            if ".." in landed_path.split("/"):
                raise ValueError("The name leads out of the landing folder")
            parent = posixpath.dirname(f"{base_path}/{landed_path}")
            temp_path = f"{parent}/_{uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as output:
                output.write(content)
            fs.move(temp_path, f"{base_path}/{landed_path}")

        def process_file(name: str, content: bytes) -> Iterator[dict]:
            yield {"status": "DOWNLOADED"}
            try:
                plaintext = decrypt(content)
                yield {"status": "DECRYPTED"}
                landed_path = f"{date_path}/{name.removesuffix(ENCRYPTED_SUFFIX)}"
                upload(landed_path, plaintext)
                digest = hashlib.md5(plaintext).hexdigest()
                yield {
                    "status": "UPLOADED",
                    "landed_path": landed_path,
                    "byte_count": len(plaintext),
                    "content_md5": digest,
                }
            except Exception as exc:
                yield {"status": "FAILED", "error": f"{type(exc).__name__}: {exc}"}

        for batch in batches:
            audit_records = [
                {"file_name": name, "error": "", **event}
                for name, content in zip(
                    batch["file_path"].to_pylist(), batch["content"]
                )
                for event in process_file(name, content.as_py())
            ]
            yield pa.RecordBatch.from_pylist(audit_records, arrow_schema)

    encrypted_files = files.where(F.col("file_path").endswith(ENCRYPTED_SUFFIX)).select(
        "file_path", "content"
    )
    table = delivery_audit_table(lake)
    batch = table.append(
        encrypted_files.mapInArrow(process_partition, _AUDIT_SCHEMA).withColumn(
            "logged_ts", F.current_timestamp()
        )
    )
    return table.read([batch]).drop("logged_ts")


def land_deliveries(
    lake: Lake,
    source_folder: str,
    landing_folder: str,
    run_date: date,
    decrypt: Callable[[bytes], bytes],
    fs_factory: FileSystemFactory | None = None,
) -> DataFrame:
    """Run ``decrypt_and_land_files`` on the encrypted files under ``source_folder``."""
    files = read_files(lake.spark, source_folder, f"*{ENCRYPTED_SUFFIX}")
    return decrypt_and_land_files(
        lake, files, landing_folder, run_date, decrypt, fs_factory
    )
