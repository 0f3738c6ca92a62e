"""File job and report entry points over a source data directory. Jobs run in a new scratch lake."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.records import field_text, non_null_field_names
from lakewright.functions.times import DAY, start_of_day
from lakewright.operators.history import select_validity_intervals
from lakewright.operators.rows import split_by_boundaries, union_by_name
from lakewright.operators.schemas import conform_records
from lakewright.plans.calendar import REPORTING_DAY
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.small_tables import parse_name_list
from lakewright.sources.records import with_json_record
from lakewright.sources.tables import read_table, stream_table
from lakewright.storage.lake import Lake
from lakewright.streaming.runner import await_streams

_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "region")
# Control table rows that specify only a dataset's location and file format.
_UNDECLARED_DATASETS = ()
