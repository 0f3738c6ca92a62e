"""Test the order job against real directories, using a fake cipher and a synthetic corrupt file."""

import json
from datetime import date

from pyarrow.fs import LocalFileSystem

from lakewright.operators.schemas import MAX_COLUMNS
from lakewright.plans.orders import delivery, layers, reports
from lakewright.storage.ledger import FileLedger
from tests.support import (
    assert_rows,
    fails_once,
    make_df,
    collect_rows,
    source,
    values,
    write_file,
)

TODAY = date(2025, 6, 15)


def test_land_deliveries_preserves_bytes_and_isolates_failures(lake, tmp_path):
    inbox_dir = tmp_path / "inbox"
    landing_dir = tmp_path / "landing zone"
    plaintext = "id\r\né".encode()
    write_file(inbox_dir / "east/a.csv.gz.pgp", plaintext.hex())
    write_file(inbox_dir / "damaged.csv.pgp", "not hex")
    write_file(inbox_dir / "notes.txt", "00")
    audit_df = delivery.land_deliveries(
        lake,
        str(inbox_dir),
        str(landing_dir),
        TODAY,
        lambda ciphertext: bytes.fromhex(ciphertext.decode()),
    )

    assert [file.read_bytes() for file in landing_dir.rglob("*") if file.is_file()] == [
        plaintext
    ]
    assert_rows(
        audit_df.selectExpr("file_name", "status", "landed_path", "error != ''"),
        [
            ("east/a.csv.gz.pgp", "DOWNLOADED", None, False),
            ("east/a.csv.gz.pgp", "DECRYPTED", None, False),
            ("east/a.csv.gz.pgp", "UPLOADED", "2025/06/15/east/a.csv.gz", False),
            ("damaged.csv.pgp", "DOWNLOADED", None, False),
            ("damaged.csv.pgp", "FAILED", None, True),
        ],
    )
    assert (landing_dir / "2025/06/15/east/a.csv.gz").exists()


def test_landing_rejects_path_traversal(lake, tmp_path):
    files_df = make_df(
        "file_path string, content binary", ("../../../../escaped.pgp", b"x")
    )
    assert "FAILED" in values(
        delivery.decrypt_and_land_files(
            lake, files_df, str(tmp_path / "landing"), TODAY, bytes
        ),
        "status",
    )
    assert not (tmp_path / "escaped").exists()


def test_landing_accepts_custom_filesystem(lake, tmp_path):
    files_df = make_df("file_path string, content binary", ("a.pgp", b"x"))
    custom_root = str(tmp_path / "elsewhere")
    delivery.decrypt_and_land_files(
        lake,
        files_df,
        str(tmp_path / "in"),
        TODAY,
        bytes,
        lambda _: (LocalFileSystem(), custom_root),
    )
    assert (tmp_path / "elsewhere/2025/06/15/a").read_bytes() == b"x"


def test_load_bronze_accounts_for_all_malformed_lines_and_files(lake, tmp_path):
    contents = {
        "one bad byte.csv": b"order_id,note\na,x\nb,\xff\nc,y",
        "empty.csv": b"",
        "no header.csv": b"d,x\ne,y",
        "only CR.csv": "\r".join(
            ["order_id,amount", *[f"f{n},{n}" for n in range(11_000)]]
        ),
    }
    for name, content in contents.items():
        write_file(tmp_path / "drops" / name, content)
    assert (
        layers.load_bronze(
            lake, layers.read_landed_order_files(lake, str(tmp_path / "drops"))
        )
        == 3
    )

    bronze = layers.bronze_orders(lake)
    assert bronze.read().columns[-2:] == ["row_hash", "note"]
    assert_rows(bronze.read().select("order_id"), [("a",), ("c",), (None,)])
    assert collect_rows(layers.corrupt_lines_table(lake).read()) == [
        ("one bad byte.csv", 3, "b,�")
    ]
    ledger_df = FileLedger(bronze).read().selectExpr("file_path", "error IS NULL")
    assert_rows(ledger_df, zip(contents, [True, True, False, False]))


def test_load_bronze_preserves_fields_beyond_column_limit(lake, tmp_path):
    extra_fields_by_order = {
        "a": {f"extra_{index}": f"a{index}" for index in range(600)},
        "b": {f"extra_{index}": f"b{index}" for index in range(500, MAX_COLUMNS + 20)},
    }
    for order_id, extra_fields in extra_fields_by_order.items():
        lines = [
            ["order_id", "amount", *extra_fields],
            [order_id, "1.5", *extra_fields.values()],
        ]
        write_file(
            tmp_path / "drops" / f"{order_id}.csv", "\n".join(map(",".join, lines))
        )
    assert (
        layers.load_bronze(
            lake, layers.read_landed_order_files(lake, str(tmp_path / "drops"))
        )
        == 2
    )

    for row in layers.bronze_orders(lake).read().collect():
        record = row.asDict()
        extra_columns = {
            name: value
            for name, value in record.items()
            if name.startswith("extra_") and value
        }
        assert (
            extra_columns | json.loads(record.get("other_fields", "{}"))
            == extra_fields_by_order[row.order_id]
        )
        assert row.amount == 1.5


def test_order_job_is_incremental_and_recovers_from_crash(spark, lake, tmp_path):
    landing_dir = tmp_path / "drops"
    masters_df = source(
        "order_masters",
        {
            "master_id": "c",
            "master_kind": "customer",
            "master_name": "Cy",
            "master_class": "PLUS",
        },
    )
    header = "order_id,customer_id,amount,status,order_date_str"
    write_file(
        landing_dir / "1.csv",
        f"{header}\na,c,1,PENDING,2025-06-14\nb, c ,2.005,failed ,2025-06-15\n,c,3,PENDING,\ncut",
    )
    layers.run_order_job(lake, str(landing_dir), masters_df)

    write_file(
        landing_dir / "2.csv",
        f"fulfilled_date,note,{header}\n2025-06-17,rush,a,x,1.10,Completed,2025-06-15",
    )
    with fails_once("lakewright.plans.orders.layers.upsert_silver"):
        layers.run_order_job(lake, str(landing_dir), masters_df)
    layers.run_order_job(lake, str(landing_dir), masters_df)

    assert_rows(
        layers.bronze_orders(lake).read().select("order_id", "note"),
        [("a", None), ("b", None), (None, None), ("a", "rush")],
    )
    assert_rows(
        layers.daily_summary(lake)
        .read()
        .drop("region", "channel", "product_category", "load_ts"),
        [
            (TODAY, None, 1, 1.1, None, None, 2.0, 1),
            (TODAY, "PLUS", 1, None, None, 1, None, 1),
        ],
    )
    assert (
        layers.load_bronze(lake, layers.read_landed_order_files(lake, str(landing_dir)))
        == 0
    )

    reports.register_views(lake, TODAY)
    assert spark.table("todays_orders").count() == 2
    assert collect_rows(spark.table("failed_orders"), "customer_name", "amount") == [
        ("Cy", 2.01)
    ]
    assert collect_rows(spark.table("revenue_by_channel")) == [
        (TODAY, None, 1.1, 2, 2.0)
    ]
