"""Tests for reading workbooks, CSV files and code lists. The malformed documents are synthetic test data."""

import pytest

from seatloom.queries import intake, normalization
from seatloom.schema import (
    BOOKING_WORKBOOKS,
    CSV_FILES,
    NORMALIZED_TABLES,
    PASSENGERS_NORM,
    SEAT_EXPORT,
)
from seatloom.sources.archives import restore_workbooks
from seatloom.sources.csv_files import (
    infer_column_types,
    read_by_header,
    read_by_position,
    read_with_header,
)
from seatloom.sources.workbooks import (
    malformed_workbooks,
    read_workbooks,
    workbook_cells,
)
from tests import by_hand
from tests.made_up import SPREADSHEET_NAMESPACE, START_TIME, workbook
from tests.support import assert_rows_equal, create_table_df, records, collect_tuples

EDGE_CASE_WORKBOOK = f"""<x:Workbook xmlns:x="{SPREADSHEET_NAMESPACE}" xmlns="urn:example:other">
  <!-- <x:Row><x:Cell><x:Data>commented out</x:Data></x:Cell></x:Row> -->
  <Row><Cell><Data>foreign</Data></Cell></Row>
  <x:Row>
    <x:Cell x:Index="7"><x:Data> a &amp; <![CDATA[<b>]]><!-- gap -->&#233; </x:Data><x:Data>second</x:Data></x:Cell>
    <x:Cell><x:Comment><x:Data>a note</x:Data></x:Comment></x:Cell>
    <x:Cell><x:Data>before<B>bold</B>after</x:Data></x:Cell>
    <x:Cell><x:Data/></x:Cell>
  </x:Row>
  <Row xmlns="{SPREADSHEET_NAMESPACE}"/>
</x:Workbook>"""


def test_cell_text_ignores_comments_nested_markup_and_other_namespaces(spark, tmp_path):
    (tmp_path / "5.xml").write_text(EDGE_CASE_WORKBOOK)
    expected = [
        (1, 1, " a & <b>\u00e9 "),
        (1, 2, None),
        (1, 3, "before"),
        (1, 4, None),
        (2, 0, None),
    ]
    assert_rows_equal(
        workbook_cells(read_workbooks(spark, str(tmp_path))),
        [(5, *cell) for cell in expected],
    )


def test_read_workbooks_supports_arbitrary_file_names_and_declared_encodings(
    spark, tmp_path
):
    document = workbook([[["caf\u00e9"]]])
    (tmp_path / "march sales.xml").write_bytes(
        document.replace("UTF-8", "ISO-8859-1").encode("latin-1")
    )
    (tmp_path / "april.xml").write_bytes(
        document.replace("UTF-8", "UTF-16").encode("utf-16")
    )
    (tmp_path / "9.xml").write_text(document.replace("UTF-8", "no-such-encoding"))
    workbooks_df = read_workbooks(spark, str(tmp_path))
    assert (
        list(
            dict(
                collect_tuples(
                    workbook_cells(workbooks_df).select("file_id", "cell_text")
                )
            ).values()
        )
        == ["caf\u00e9"] * 2
    )
    assert_rows_equal(
        malformed_workbooks(workbooks_df), [(9, f"file:{tmp_path}/9.xml")]
    )


def test_restored_workbook_preserves_text_regardless_of_declared_encoding(spark):
    document = workbook([[["caf\u00e9"]]])
    archive = [
        (key, "a.xml", START_TIME, document.replace("UTF-8", encoding))
        for key, encoding in enumerate(["UTF-16", "latin1"])
    ]
    workbooks_df = read_workbooks(
        spark, restore_workbooks(create_table_df(spark, BOOKING_WORKBOOKS, archive))
    )
    assert_rows_equal(
        workbook_cells(workbooks_df), [(key, 1, 1, "caf\u00e9") for key in (0, 1)]
    )
    assert_rows_equal(workbooks_df.select("received_at"), [(START_TIME,)] * 2)


def test_archived_workbook_cells_match_reference(spark, data_dir):
    expected = [
        (file["file_id"], row_no, cell_no, text)
        for file in records(data_dir, BOOKING_WORKBOOKS)
        for row_no, cells in enumerate(by_hand.workbook_rows(file["content"]) or [], 1)
        for cell_no, text in list(enumerate(cells, 1)) or [(0, None)]
    ]
    assert_rows_equal(intake.read_workbook_cells(spark, data_dir), expected)


def test_staged_records_match_reference(spark, data_dir):
    assert_rows_equal(
        intake.stage_workbooks(spark, data_dir),
        by_hand.staged_records(records(data_dir, BOOKING_WORKBOOKS)),
    )


def test_inferred_types_match_reference(spark, data_dir):
    assert_rows_equal(
        intake.infer_csv_types(spark, data_dir),
        by_hand.expected_csv_columns(records(data_dir, CSV_FILES)),
    )


@pytest.mark.parametrize(
    "content",
    [
        "a,,a,\n1,2.0,x\n",
        '\r\n"a""b"\r\n""\r\n5"\r\n-3,surplus',
        'n\n"' + 'x""' * 50_000 + '"\n',
        ",".join("h" * 3_000),
    ],
    ids=["unnamed columns", "stray quotes", "long field", "wide header"],
)
def test_type_inference_handles_edge_case_files(spark, tmp_path, content):
    (tmp_path / "1.csv").write_bytes(content.encode())
    assert_rows_equal(
        infer_column_types(spark, str(tmp_path)),
        by_hand.expected_csv_columns([{"file_id": 1, "content": content}]),
    )


def test_positional_csv_load_matches_reference(spark, data_dir):
    expected = [
        (spec.name, key, *map(row.get, SEAT_EXPORT.columns))
        for spec in NORMALIZED_TABLES
        for key, row in by_hand.expected_loaded_rows(
            records(data_dir, CSV_FILES), spec
        ).items()
    ]
    assert_rows_equal(normalization.load_normalized_csv(spark, data_dir), expected)


def test_read_with_header_infers_schema_and_parses_quoted_fields(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,note\n1,"a ""b""\nc"\n2,\n')
    df = read_with_header(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("note", "string")]
    assert_rows_equal(df, [(1, 'a "b"\nc'), (2, None)])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_preserves_quoted_carriage_returns_and_strips_line_endings(
    spark, tmp_path, end
):
    lines = [
        "header",
        '1,a,b,"addr\r",,,,',
        '2,a,b,c,,,,"eco\r"',
        "3,a,b,c,,,,eco",
        '4,a,b,"x\r\ny"',
    ]
    (tmp_path / "1.csv").write_bytes("".join(line + end for line in lines).encode())
    loaded_df = read_by_position(spark, str(tmp_path), PASSENGERS_NORM)
    loaded_df = loaded_df.select("passenger_id", "address", "requested_class")
    assert_rows_equal(
        loaded_df,
        [(1, "addr\r", None), (2, "c", "eco\r"), (3, "c", "eco"), (4, "x\r\ny", None)],
    )


def test_read_by_header_uses_first_matching_column(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'\r\n"b",A,a,other\r\n1," x\r",3\r\n\r\n,""\r\n5,6,7,8,9'
    )
    (tmp_path / "2.csv").write_bytes(b"a\nNA\n")
    actual_df = read_by_header(spark, str(tmp_path), {"a": ["a", "A"], "b": ["b"]})
    assert_rows_equal(
        actual_df,
        [(1, 1, " x\r", "1"), (1, 2, None, None), (1, 3, "6", "5"), (2, 1, "NA", None)],
    )


def test_read_csv_by_header_matches_reference(spark, data_dir):
    expected = []
    for file in records(data_dir, CSV_FILES):
        header, *body = by_hand.csv_records(file["content"]) or [[]]
        header_aliases = intake.CSV_HEADERS.values()
        indices = [
            next((i for i, name in enumerate(header) if name in aliases), None)
            for aliases in header_aliases
        ]
        for record_no, fields in enumerate(body, 1):
            expected.append(
                (
                    file["file_id"],
                    record_no,
                    *(dict(enumerate(fields)).get(i) or None for i in indices),
                )
            )
    assert_rows_equal(intake.read_csv_by_header(spark, data_dir), expected)
