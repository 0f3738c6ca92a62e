"""Test invoice jobs from extraction to contract variance, using synthetic documents, codecs and invalid patterns."""

import json
import math
from datetime import date

from lakewright.plans.invoices import documents, standard_fields, suppliers, variance
from tests.support import assert_rows, make_df, collect_rows, source, values, write_file

MARCH = date(2025, 3, 1)
# Each fake document is a JSON object holding its embedded text and the OCR text of its page images.
JSON_CODECS = documents.Codecs(
    read_text=lambda content: json.loads(content)["text"],
    render=lambda content: [page.encode() for page in json.loads(content)["images"]],
    recognise=lambda image: image.decode("ascii"),
)


def make_supplier_terms(
    supplier_id: str,
    filename_pattern: str | None,
    patterns: dict | str | None,
    **fields
) -> dict:
    patterns_json = json.dumps(patterns) if isinstance(patterns, dict) else patterns
    return {
        "supplier_id": supplier_id,
        "filename_pattern": filename_pattern,
        "field_patterns_json": patterns_json,
        "is_active": True,
        **fields,
    }


def test_standard_field_patterns_do_not_match_across_lines():
    texts = (
        "FROM:\tA & B, Inc.  \r\ninvoice no.AB-1 x\nInvoiceDate-1/2/25\nDue Date 01-02-2025\nAccount # 7\n"
        "Subtotal: $1,234.5\nGST 1.\nTotal 9\nTotal  Payable: 3\nTotal Due: 4",
        "Invoice No:\n5\nVendor: X1\nfrom Y\nGST: ,\nTotal Amount: $ 3",
    )
    extracted_df = make_df("text string", *[(text,) for text in texts]).select(
        *standard_fields.extract_standard_fields("text")
    )
    assert collect_rows(extracted_df) == [
        ("AB-1", "1/2/25", "01-02-2025", "A & B, Inc.", "7", 1234.5, 1.0, 3.0),
        (None, None, None, "Y", *[None] * 4),
    ]


def test_extract_folder_handles_digital_scanned_and_corrupt_documents(lake, tmp_path):
    contents = {
        "digital.PDF": {"text": ["Invoice No: 1\n" + "x" * 86, None]},
        "2025/scan.pdf": {
            "text": ["\n " + "x" * 99 + "\t"],
            "images": ["cover"] * 11 + ["Invoice No: 2", "Invoice No: 3"],
        },
        "smudged.pdf": {"text": [], "images": ["Invoice No: 4", "é"]},
        "unopenable.pdf": {},
        "letter.txt": {"text": ["Invoice No: 5"]},
    }
    for name, content in contents.items():
        write_file(tmp_path / "inbox" / name, json.dumps(content))
    write_file(tmp_path / "inbox/empty.pdf", "")
    standard_fields.extract_folder(lake, str(tmp_path / "inbox"), JSON_CODECS)

    extracted_df = (
        standard_fields.extracted_invoices(lake)
        .read()
        .select("file_path", "extraction_method", "page_count", "invoice_number")
    )
    assert_rows(
        extracted_df,
        [("digital.PDF", "TEXT", 2, "1"), ("2025/scan.pdf", "OCR", 13, "2")],
    )
    errors = dict(
        collect_rows(
            standard_fields.failed_invoices_table(lake).read(), "file_path", "error"
        )
    )
    expected_errors = {
        "smudged.pdf": "UnicodeDecodeError",
        "unopenable.pdf": "KeyError",
        "empty.pdf": "JSONDecodeError",
    }
    assert errors.keys() == expected_errors.keys() and all(
        expected_errors[name] in error for name, error in errors.items()
    )

    write_file(tmp_path / "inbox/empty.pdf", json.dumps(contents["digital.PDF"]))
    retried_df = standard_fields.extract_folder(
        lake, str(tmp_path / "inbox"), JSON_CODECS
    )
    assert sorted(values(retried_df, "status")) == ["FAILED", "FAILED", "SUCCESS"]
    failed_paths = values(
        standard_fields.failed_invoices_table(lake).read(), "file_path"
    )
    assert sorted(failed_paths) == ["smudged.pdf", "unopenable.pdf"]


def test_extract_pages_numbers_pages_and_reports_file_errors():
    files_df = make_df(
        "file_path string, content binary",
        ("good", '{"text": ["Łódź", null]}'.encode()),
        ("bad", b"{}"),
    )
    pages_df = documents.extract_pages(files_df, JSON_CODECS).drop("tables")
    assert_rows(
        pages_df,
        [
            ("good", 1, "Łódź", None),
            ("good", 2, "", None),
            ("bad", None, None, "KeyError: 'text'"),
        ],
    )


def test_extracts_tables_from_consecutive_lines_with_column_gaps():
    pages_df = make_df(
        "text string",
        ("Title  two\r\n1  pole rent  5.00\r\n2\tduct\t6.00 \nSum 11\n a  b  c  d",),
        ("",),
    )
    assert values(pages_df.select(documents.extract_text_tables("text"))) == [
        [[["1", "pole rent", "5.00"], ["2", "duct", "6.00"]], [list("abcd")]],
        [],
    ]


def test_load_invoices_applies_supplier_settings_and_reports_invalid_settings(lake):
    settings = [
        make_supplier_terms(
            "a",
            "^acme",
            {
                "total_amount": r"sum(.*)",
                "invoice_date": "on ([0-9",
                "meter_id": "no group",
            },
        ),
        make_supplier_terms(
            "b", "_copy", {"invoice_number": r"ref (\w+)"}, invoice_type="POLES"
        ),
        make_supplier_terms("c", "(unclosed", None),
        make_supplier_terms("d", "^delta", '{"cut'),
        make_supplier_terms("e", ".", None, is_active=False),
    ]
    pages = ["REF x9 Colour red", None, "Sum  -$1,234.50 "]
    paths = ("in/ACME_copy.pdf", "acme/b_copy.pdf", "delta.pdf", "unclosed.pdf")
    files_df = source(
        "invoice_files",
        *[{"file_path": path, "page_texts": pages} for path in paths],
        {"file_path": "acme.pdf"},
    )
    report = suppliers.load_invoices(
        lake, files_df, source("supplier_terms", *settings)
    )
    assert (report.extracted, report.unmatched_files, report.unreadable_files) == (
        2,
        1,
        1,
    )
    assert {
        supplier: len(errors) for supplier, errors in report.faulty_settings.items()
    } == {"a": 2, "c": 1, "d": 1}

    suppliers.load_invoices(
        lake,
        files_df,
        source(
            "supplier_terms",
            *settings[:2],
            make_supplier_terms("c", "unclosed", {"colour": r"colour (\w+)"}),
        ),
    )
    invoices_df = (
        suppliers.invoice_table(lake)
        .read()
        .select(
            "supplier_id", "invoice_type", "invoice_number", "total_amount", "colour"
        )
    )
    assert_rows(
        invoices_df,
        [
            ("a", "UNKNOWN", None, -1234.5, None),
            ("b", "POLES", "x9", None, None),
            ("c", "UNKNOWN", None, None, "red"),
        ],
    )


def test_exactly_five_percent_variance_is_within_tolerance():
    cases = [
        (1.155, 1.1, "WITHIN_TOLERANCE"),
        (1.045, 1.1, "WITHIN_TOLERANCE"),
        (105.01, 100.0, "RECALCULATE"),
        (94.99, 100.0, "UNDERBILLED"),
        (-106.0, -100.0, "RECALCULATE"),
        *[
            (actual, theoretical, None)
            for actual, theoretical in ((1.0, 0.0), (None, 1.0), (1.0, math.nan))
        ],
    ]
    invoices_df = make_df(
        """file_path string, supplier_id string, billing_period date, invoice_number string, invoice_type string,
        total_amount double""",
        *[(str(n), str(n), MARCH, None, None, case[0]) for n, case in enumerate(cases)],
    )
    assets = [
        {
            "supplier_id": str(n),
            "billing_period": MARCH,
            "theoretical_monthly_cost": case[1],
        }
        for n, case in enumerate(cases)
    ]
    for compute_variances in (variance.asset_variances, variance.invoice_variances):
        actions = values(
            compute_variances(invoices_df, source("asset_register", *assets)).orderBy(
                "file_path"
            ),
            "contract_action",
        )
        assert actions == [case[2] for case in cases]


def test_analyse_folder_is_idempotent(lake, tmp_path):
    write_file(
        tmp_path / "inbox/acme.txt", json.dumps({"text": ["for 03/2025 pay 120"]})
    )
    settings_df = source(
        "supplier_terms",
        make_supplier_terms(
            "a", "acme", {"billing_period": r"for (\S+)", "total_amount": r"pay (\S+)"}
        ),
    )
    assets = [
        {"supplier_id": "a", "billing_period": MARCH, "theoretical_monthly_cost": cost}
        for cost in (100.0, 120.0)
    ]
    for _ in range(2):
        counts = variance.analyse_folder(
            lake,
            str(tmp_path / "inbox"),
            JSON_CODECS,
            settings_df,
            source("asset_register", *assets),
        )
        assert counts == {"total_count": 2, "recalculate_count": 1}
