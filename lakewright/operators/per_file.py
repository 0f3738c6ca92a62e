"""Apply a user-supplied codec, such as a document parser or recogniser, to file contents on the executors."""

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName


def try_apply_codec(
    codec: Callable[[bytes], Any], content: ColumnOrName, return_type: str
) -> Column:
    """Apply the codec and return a struct with its result in ``value`` or its exception in ``error``.

    Exceptions are captured per row and do not fail the job. Both fields are null for null content.
    """

    def try_decode(data: bytes | None) -> tuple[Any, str | None]:
        try:
            return (None if data is None else codec(data)), None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    @F.pandas_udf(f"value {return_type}, error string")
    def decode_udf(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [try_decode(data) for data in contents],
            columns=["value", "error"],
            dtype=object,
        )

    # Mark the UDF as nondeterministic so that Catalyst does not re-evaluate it for a filter on its result.
    return decode_udf.asNondeterministic()(content)
