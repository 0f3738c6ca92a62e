"""Tests for parsing lines into records, type casting, schema conformance and rescued data.

The malformed lines in this module are synthetic test data.
"""

import csv
import json
import random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.records import (
    content_hash,
    field_json_type,
    non_null_field_names,
    cast_fields,
)
from lakewright.operators.schemas import (
    compare_schemas,
    conform_columns,
    conform_records,
    rescue_records,
    merge_schemas,
)
from lakewright.runtime.small_tables import MAX_CONTROL_TABLE_ROWS, collect_settings
from lakewright.sources.broker import Subscription, as_envelopes
from lakewright.sources.files import as_text_files, read_files
from lakewright.sources.records import (
    CsvDialect,
    get_header_names,
    read_records,
    with_json_record,
    with_parquet_check,
)
from lakewright.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    settings,
    source,
    utc,
    values,
    write_file,
)


def parse_json_lines(*lines: str | None):
    return with_json_record(
        make_df("raw_line string", *[(line,) for line in lines]), "raw_line"
    )


def make_text_file_df(text: str | None):
    return source(
        "landing_files",
        {"file_path": "file", "modified_ts": utc("2025-06-01"), "file_text": text},
    )


def parse_fields_by_line(text: str | None, dialect: CsvDialect | None) -> dict:
    rows = collect_rows(
        read_records(make_text_file_df(text), dialect), "line_no", "record.text"
    )
    return {
        line_no: None if fields is None else dict(fields) for line_no, fields in rows
    }


def test_json_record_requires_exactly_one_valid_object():
    corrupt_lines = [
        *(
            "",
            None,
            "[]",
            "1",
            "null",
            '[{"a":1}]',
            '{"a":1',
            '{"a":"cut',
            '{"a":1,"b":{"c":',
            '{"a":1,}',
            "{a:1}",
        ),
        *(
            '{"a":1} x',
            '{"a":1}}',
            '{"a":1}]}',
            '{"a":1},{"b":2}',
            '{"a":1}{"b":2}',
            '{"a":1},null',
            '{"a":1 "b":2}',
        ),
        *(
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\\q","b":1}',
            '{"a":tru,"b":1}',
            '{"a":[1,,2],"b":1}',
            '{"a":"\t"}',
        ),
    ]
    corrupt_lines += ['{"a":1}],"items":[{"b":2}', '{"a":1}],[{"b":2}']
    corrupt_lines += [
        '{"order_id":"A"}]],"x":[[1',
        '{"a":1}],"x":[1',
        '{"a":1},{"":""}]}',
    ]
    corrupt_lines += ["{1.5:2}", '{"a":01.5}', '{"a":1.}']
    valid_lines = [
        "{}",
        ' {"a":1} ',
        '{"a":1,"a":2}',
        '{"found":[],"fault":"x","is_whole":false}',
    ]
    assert_rows(
        parse_json_lines(*corrupt_lines, *valid_lines)
        .filter("record IS NOT NULL")
        .select("raw_line"),
        [(line,) for line in valid_lines],
    )


def generate_mutations(line: str, alphabet: str, count: int) -> list[str]:
    """Return distinct variants of a line with random deletions, insertions or replacements."""
    rng, mutations = random.Random(13), {}
    while len(mutations) < count:
        text = line
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *alphabet])
                + text[start + rng.choice([0, 1, 1, 4, 99]) :]
            )
        mutations[text] = None
    return list(mutations)


def test_fuzzed_json_validity_and_types_match_strict_parser():
    def parse_expected_types(line: str) -> dict | None:
        type_names = {
            str: "string",
            int: "number",
            float: "number",
            bool: "boolean",
            dict: "object",
            list: "array",
        }
        try:
            parsed = json.loads(
                line, object_pairs_hook=lambda pairs: dict(reversed(pairs))
            )
            return {
                name: type_names[type(value)]
                for name, value in parsed.items()
                if value is not None
            }
        except (ValueError, AttributeError):
            return None

    valid_line = '{"a":"x\\"y","b":-1.5e1,"c":[1,{"d":null}],"e":{"f":true},"g":"12","h":null,"i":false}'
    lines = generate_mutations(valid_line, '{}[]",:\\ 1e.-é', 20_000)
    field_names = non_null_field_names("record")
    field_types = F.map_from_arrays(
        field_names,
        F.transform(field_names, lambda name: field_json_type("record", name)),
    )
    for line, pairs in collect_rows(
        parse_json_lines(*lines).select("raw_line", field_types)
    ):
        assert (None if pairs is None else dict(pairs)) == parse_expected_types(
            line
        ), line


def test_flat_json_preserves_numeric_literals_without_fraction_regex():
    with patch("lakewright.sources.records._FRACTION", "(?!)()()"):
        records_df = parse_json_lines(
            '{"a":1.10,"b" : -0 ,"c":"12:30:01.50Z","d":2E+3}'
        )
    assert values(records_df, "record.text") == [
        [("a", "1.10"), ("b", "-0"), ("c", "12:30:01.50Z"), ("d", "2E+3")]
    ]


def test_fuzzed_flat_json_matches_strict_parser_regardless_of_string_content():
    def parse_expected_fields(line: str) -> list | None:
        try:
            parsed = json.loads(
                line, object_pairs_hook=list, parse_float=str, parse_int=str
            )
        except ValueError:
            return None
        return parsed if isinstance(parsed, list) else None

    valid_lines = [
        '{"a":1.50,"b":"x\\"y","c": -0,"d":null,"e":7}',
        '{"a":":1.50,","b\\":2.0}":1e1,"c":"k: -2.5 }"}',
    ]
    lines = [
        line
        for valid_line in valid_lines
        for line in [
            valid_line,
            *generate_mutations(valid_line, '{}",:\\ \f10e.-é', 5000),
        ]
    ]
    for line, pairs in collect_rows(
        parse_json_lines(*lines), "raw_line", "record.text"
    ):
        assert pairs == parse_expected_fields(line), line


def test_fuzzed_csv_matches_standard_library_parser():
    def parse_expected_fields(line: str) -> dict | None:
        # Detect unclosed quotes: they pull the second line into the same row.
        rows = list(csv.reader([line, "end"]))
        is_valid = len(rows) == 2 and len(rows[0]) == 4
        return (
            {name: value for name, value in zip("abcd", rows[0]) if value}
            if is_valid
            else None
        )

    lines = [
        line for line in generate_mutations('x,"y,""z""",,w w', '",x é', 5000) if line
    ]
    actual = parse_fields_by_line("\n".join(["a,b,c,d", *lines]), CsvDialect())
    assert actual == {
        line_no: parse_expected_fields(line) for line_no, line in enumerate(lines, 2)
    }


def test_type_mismatch_does_not_affect_other_fields():
    records_df = parse_json_lines(
        '{"id":"a","n":7,"x":1.5,"ok":true,"at":"2025-06-01T00:00:00Z"}',
        '{"id":12,"n":"7","x":"1.5","ok":"true","at":5}',
        '{"ID":"a","id":{"k":[1]},"n":2.0,"x":1e2}',
        '{"n":2147483648,"x":"NaN","other":"2147483648"}',
        '{"n":7,"x":"\\u0031","other":"7"}',
    )
    schema = "id string, n int, x double, ok boolean, at timestamp"
    assert collect_rows(records_df.select(*cast_fields("record", schema))) == [
        ("a", 7, 1.5, True, utc("2025-06-01")),
        ("12", None, None, None, None),
        ('{"k":[1]}', None, 100.0, None, None),
        (None, None, None, None, None),
        (None, 7, None, None, None),
    ]
    lenient_rows = collect_rows(conform_records(records_df, schema), "n", "x", "ok")
    assert lenient_rows[1:] == [
        (7, 1.5, True),
        (None, 100.0, None),
        (None, None, None),
        (7, 1.0, None),
    ]


def test_numeric_literals_are_preserved():
    numbers = [
        "12345678.5",
        "12345678901234567890.12",
        "1.10",
        "1.1",
        "1e400",
        "-0",
        "2E+3",
        '[0.10,{"1.50":"2.50"}]',
    ]
    records_df = parse_json_lines(
        *[f'{{"text":"a \\" 1.0, \\\\","n" : {number} }}' for number in numbers]
    )
    conformed_df = conform_records(records_df, "n string, text string")
    assert collect_rows(conformed_df, "n", "text") == [
        (n, 'a " 1.0, \\') for n in numbers
    ]
    assert values(rescue_records(records_df, "text string"), "rescued_data") == [
        f'{{"n":{n}}}' for n in numbers
    ]
    assert (
        len(set(values(records_df.select(content_hash("record", ignoring="")))))
        == len(numbers) - 1
    )


def test_field_json_type_treats_quoted_values_as_strings():
    fields = {
        "a": "x",
        "b": 1.25e22,
        "c": False,
        "d": {"k": 1},
        "e": [1],
        "f": "12",
        "g": "false",
        "h": '{"k":1}',
        "i": None,
    }
    field_names_df = parse_json_lines(json.dumps(fields)).withColumn(
        "name", F.explode(non_null_field_names("record"))
    )
    field_types = dict(
        collect_rows(
            field_names_df.select("name", field_json_type("record", F.col("name")))
        )
    )
    assert field_types == {
        "b": "number",
        "c": "boolean",
        "d": "object",
        "e": "array",
    } | dict.fromkeys("afgh", "string")


def test_content_hash_depends_on_values_not_formatting():
    equivalent_lines = [
        '{"a":10,"b":"x","c":{"k":1,"l":2},"d":20000000,"e":0.5}',
        '{ "b": "x", "a": 10.00, "op": "U", "gone": null, "c": {"l": 2.0, "k": 1}, "d": 2e7, "e": 0.50 }',
        '{"a":1e1,"b":"\\u0078","c":{"k":1,"l":2},"d":20000000.0,"e":5e-1}',
    ]
    distinct_lines = [
        '{"a":10}',
        '{"a":"10"}',
        '{"a":10.5}',
        '{"A":10}',
        '{"a":""}',
        "{}",
        '{"a":{"op":1}}',
        '{"a":{"op":2}}',
    ]
    hashes = values(
        parse_json_lines(*equivalent_lines, *distinct_lines).select(
            content_hash("record", ignoring="op")
        )
    )
    assert len(set(hashes[:3])) == 1
    assert len(set(hashes)) == 1 + len(distinct_lines)


def test_rescued_data_preserves_schema_mismatches_and_corrupt_records():
    records_df = parse_json_lines(
        '{"id":"a","n":1}',
        '{"id":5,"n":"2","Extra":{"k":[true]},"none":null}',
        '{"id":"cut',
    )
    rescued_rows = collect_rows(
        rescue_records(records_df, "id string, n int"),
        "id",
        "n",
        "is_corrupt",
        "rescued_fields",
        "rescued_data",
    )
    assert rescued_rows[0] == ("a", 1, False, [], None)
    assert rescued_rows[1][:4] == (None, None, False, ["Extra", "id", "n"])
    assert json.loads(rescued_rows[1][4]) == {"id": 5, "n": "2", "Extra": {"k": [True]}}
    assert rescued_rows[2] == (None, None, True, [], '{"id":"cut')


def test_csv_lines_are_numbered_unquoted_and_never_trimmed():
    text = (
        '﻿id,"na,me"\r\n1," a ""b"",c"\r\n\n2,\n3\n4,x,y\n5,"open\n 6 ,""\n7,a"b\n8,x\r'
    )
    assert parse_fields_by_line(text, CsvDialect()) == {
        2: {"id": "1", "na,me": ' a "b",c'},
        4: {"id": "2"},
        **dict.fromkeys((5, 6, 7)),
        8: {"id": " 6 "},
        9: {"id": "7", "na,me": 'a"b'},
        10: {"id": "8", "na,me": "x\r"},
    }


@pytest.mark.parametrize("delimiter", [";", "|", "\t"])
def test_csv_supports_custom_delimiters_and_quotes(delimiter):
    text = "a;b;a;\n'1;''';2,3;4;5".replace(";", delimiter)
    assert parse_fields_by_line(text, CsvDialect(delimiter, "'")) == {
        2: {"a": f"1{delimiter}'", "b": "2,3"}
    }
    assert get_header_names(make_text_file_df(text), CsvDialect(delimiter, "'")) == [
        "a",
        "b",
    ]


def test_csv_supports_escapes_null_markers_and_headerless_files():
    dialect = CsvDialect(escape="\\", null_value="n/a", header=False)
    assert parse_fields_by_line('"a\\"b\\\\c\\d",n/a\nx', dialect) == {
        1: {"_c0": 'a"b\\c\\d'},
        2: None,
    }
    assert parse_fields_by_line(
        "1\n2,3", CsvDialect(header=False, names=("a", "b"))
    ) == {1: None, 2: {"a": "2", "b": "3"}}


def test_split_read_of_large_file_matches_whole_file_read(spark, tmp_path):
    lines = [
        b"" if n % 7 == 0 else b"%d,\xff" % n if n % 100 == 1 else f"{n},é".encode()
        for n in range(3000)
    ]
    content = "\N{BYTE ORDER MARK}id,name\r\n".encode() + b"\r\n".join(lines)
    write_file(tmp_path / "odd [name] {+}.csv", content)
    with settings({"spark.sql.files.maxPartitionBytes": "4000"}):
        split_df = read_records(
            as_text_files(read_files(spark, str(tmp_path))), CsvDialect()
        ).drop("source_file", "modified_ts")
    whole_file_df = make_text_file_df(None).withColumn(
        "file_text", F.lit(content).cast("string")
    )
    assert_rows(
        split_df,
        read_records(whole_file_df, CsvDialect()).drop("source_file", "modified_ts"),
    )
    assert (
        len(split_df.inputFiles()) > 5
        and split_df.filter("record.text.id + 2 != line_no").isEmpty()
    )
    assert split_df.filter("record IS NULL").count() == sum(
        b"\xff" in line for line in lines
    )


def test_long_quoted_values_are_not_truncated():
    value = 'a "quote", ' * 50_000
    assert parse_fields_by_line(
        'id,note\n1,"' + value.replace('"', '""') + '"', CsvDialect()
    ) == {2: {"id": "1", "note": value}}


def test_empty_and_header_only_files_yield_no_records():
    assert (
        parse_fields_by_line(None, CsvDialect())
        == parse_fields_by_line("", None)
        == parse_fields_by_line("id,name\n", CsvDialect())
        == {}
    )
    assert parse_fields_by_line('﻿{"a":1}\n\n ', None) == {1: {"a": "1"}, 3: None}


def test_large_file_records_are_distributed_across_partitions(no_coalescing):
    records_df = read_records(make_text_file_df('{"a":1}\n' * 20_000))
    assert (
        max(values(records_df.groupBy(F.spark_partition_id()).count(), "count")) < 5_000
    )


def test_schemas_are_compared_by_name_and_type():
    stored_schema = StructType.fromDDL("id string NOT NULL, amount double, note string")
    drift = compare_schemas(
        stored_schema, StructType.fromDDL("amount string, id string, Note string")
    )
    assert (drift.added, drift.dropped, drift.retyped) == (
        ["Note"],
        ["note"],
        {"amount": ("double", "string")},
    )
    assert not compare_schemas(stored_schema, stored_schema.toNullable())
    assert merge_schemas(
        stored_schema, StructType.fromDDL("region string, id string")
    ).names == ["id", "amount", "note", "region"]
    with pytest.raises(TypeError, match="amount"):
        merge_schemas(stored_schema, StructType.fromDDL("amount int"))


def test_conform_columns_supports_merge_drop_and_cast_modes():
    df = make_df("n string, extra int", ("1", 2), ("x", 3))
    target_schema = StructType.fromDDL("n int, missing date")
    assert collect_rows(conform_columns(df, target_schema, "merge")) == [
        ("1", 2),
        ("x", 3),
    ]
    assert collect_rows(conform_columns(df, target_schema, "drop")) == [("1",), ("x",)]
    assert collect_rows(conform_columns(df, target_schema, "cast")) == [
        (1, 2),
        (None, 3),
    ]
    with pytest.raises(ValueError):
        conform_columns(df, target_schema, "guess")


def test_parquet_files_are_validated_on_executors(spark, tmp_path):
    folder = tmp_path / "price lists+"
    write_file(folder / "empty", b"")
    pq.write_table(
        pa.table({"id": range(3000)}), folder / "rows [1]", row_group_size=500
    )
    pq.write_table(pa.table({"id": pa.array([], pa.string())}), folder / "no rows")
    write_file(folder / "cut", (folder / "rows [1]").read_bytes()[:-1])
    write_file(folder / "short", b"R1")
    files_df = read_files(spark, str(folder)).drop("content")

    forbid_driver_access = patch(
        "lakewright.runtime.filesystem.Folder._at",
        side_effect=AssertionError("outside a task"),
    )
    with forbid_driver_access, settings({"spark.sql.files.maxPartitionBytes": "4096"}):
        file_sizes = dict(
            collect_rows(with_parquet_check(files_df), "file_path", "file_size")
        )
        assert with_parquet_check(files_df.limit(0)).isEmpty()
    valid_file_sizes = {
        name: (folder / name).stat().st_size for name in ("rows [1]", "no rows")
    }
    assert file_sizes == valid_file_sizes | dict.fromkeys(["empty", "cut", "short"])


def test_oversized_control_table_is_rejected(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_settings(spark.range(MAX_CONTROL_TABLE_ROWS + 1), "routes")


def test_kafka_subscription_options_and_envelope_schema():
    options = Subscription(
        "broker:9092", ["a", "b"], security={"security.protocol": "SSL"}
    ).options()
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50000",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SSL",
    }
    kafka_df = make_df(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    assert as_envelopes(kafka_df).schema == StructType.fromDDL(
        SCHEMAS["topic_messages"]
    )
