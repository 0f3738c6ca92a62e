"""String normalization and row hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

OPERATIONS = ("INSERT", "UPDATE", "DELETE")

_WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def code(text: ColumnOrName) -> Column:
    """Normalize a code for comparison by trimming spaces and converting to upper case."""
    return F.upper(F.trim(text))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE))


def change_operation(op_type: ColumnOrName) -> Column:
    """Map a CDC operation name or initial to INSERT, UPDATE or DELETE. Null maps to INSERT, unknown values to null."""
    op_code = code(op_type)
    operation = F.when(as_column(op_type).isNull(), "INSERT")
    for op_name in OPERATIONS:
        operation = operation.when(op_code.isin(op_name, op_name[0]), op_name)
    return operation


def concat_md5(*columns: ColumnOrName) -> Column:
    """Return the MD5 of the columns joined by '||'. Nulls and their separators are skipped, so positions are lost."""
    return F.md5(F.concat_ws("||", *columns))


def fingerprint(*columns: str) -> Column:
    """Return an MD5 row hash of the columns that is position-sensitive and distinguishes null from ''."""
    return F.md5(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS))
