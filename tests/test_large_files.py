"""Tests for files that span multiple input splits. All documents, including malformed ones, are synthetic."""

import gzip
import random

import hypothesis
import pytest
from hypothesis import strategies as st

from seatloom.plans.csv_loads import load_with_ledger
from seatloom.plans.intake import stage_by_position
from seatloom.schema import PASSENGERS_NORM
from seatloom.sources.csv_files import read_with_header
from seatloom.sources.csv_records import read_records
from seatloom.sources.workbooks import (
    malformed_workbooks,
    read_workbooks,
    workbook_rows,
)
from seatloom.sources.xml_cuts import split_into_sections, describe_chunk
from tests import by_hand
from tests.made_up import SPREADSHEET_NAMESPACE, workbook
from tests.support import DAY, assert_rows_equal, stored, collect_tuples

PROLOGS = [
    "",
    '<?xml version="1.0"?>\n<!-- it\'s a <Row> -->',
    '<!DOCTYPE Workbook [<!-- " --><!ENTITY row "<Row><Cell/></Row>"><!ENTITY who \'Ann\'>]>',
]
ROW_FRAGMENTS = [
    "<Row><Cell><Data>plain é</Data></Cell><Cell/></Row>",
    '<s:Row s:Index="3"><s:Cell><s:Data>a &amp; Row> b</s:Data></s:Cell></s:Row\n>',
    "<Row><Cell><Data><![CDATA[</Row><!-- <Row>]]></Data></Cell></Row>",
    "<Row><Cell><Row><Cell><Data>nested</Data></Cell></Row></Cell></Row>",
    '<Row a="Row>" b=\'"Row>/>\'><Cell/></Row>',
    '<Row a=">"/>',
    "<!-- <Row><Cell/></Row> <![CDATA[ ?> -->",
    "<?note </Row> --> ?>",
    '<Row xmlns="urn:example:other"><Cell/></Row>',
    '</Table></Worksheet><Worksheet Name="Row>"><Table>',
    '</Table></Worksheet><Worksheet><Table xmlns:s="urn:example:other">',
    "\n--> Row>",
]
MALFORMED_FRAGMENTS = [
    "<",
    "</Row>",
    "<Row>",
    "<Cell>",
    "<!--",
    "<![CDATA[",
    "&row;",
    "&who;",
    "<x:Row/>",
    '"',
    "]]>",
    "Row>",
]


def random_workbook(rng: random.Random) -> str:
    body = "".join(rng.choices(ROW_FRAGMENTS, k=rng.randrange(25)))
    root = (
        f'<Workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:s="{SPREADSHEET_NAMESPACE}">'
    )
    text = f"{rng.choice(PROLOGS)}{root}<Worksheet><Table>{body}</Table></Worksheet></Workbook>"
    text, offset = text + rng.choice(["", "\n<!-- Row> -->"]), rng.randrange(
        len(text) + 1
    )
    corrupted = [
        text[:offset],
        text + text,
        text + "Row>",
        text[:offset] + rng.choice(MALFORMED_FRAGMENTS) + text[offset:],
    ]
    return rng.choice([text] * 4 + corrupted)


def random_csv(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ['"', '""', ',"', ",", "\n", "\r\n", "\r", "a", "é\\"],
            k=rng.randrange(1, 60),
        )
    )


@hypothesis.given(st.randoms(use_true_random=True))
@hypothesis.settings(max_examples=1_500, deadline=None)
def test_parsing_sections_matches_rows_and_validity_of_whole_document(rng):
    document = random_workbook(rng)
    split_prob = rng.random()
    first, *pieces = document.encode().split(b"Row>")
    splits = [first]
    for piece in pieces:
        splits[-1:] = (
            [splits[-1] + b"Row>", piece]
            if rng.random() < split_prob
            else [splits[-1] + b"Row>" + piece]
        )
    chunks = (
        describe_chunk((index,), split, b"Row") for index, split in enumerate(splits)
    )
    sections = (
        b"".join(
            prefix + splits[index][start:end] + suffix
            for (index,), start, end, prefix, suffix in section
        )
        for section in split_into_sections(chunks, b"Row")
    )
    section_rows = [by_hand.workbook_rows(section.decode()) for section in sections]
    assert (
        None if None in section_rows else sum(section_rows, [])
    ) == by_hand.workbook_rows(document)


@pytest.mark.parametrize("split_bytes", [61, 400])
def test_workbook_rows_are_independent_of_split_size(
    spark, settings, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    documents = [random_workbook(rng) or "\n" for _ in range(40)] + [
        f'<Row xmlns="{SPREADSHEET_NAMESPACE}"><Cell/></Row>'
    ]
    documents += ["\ufeff" + workbook([[[str(number)] for number in range(40)]], "ss")]
    for file_id, document in enumerate(documents):
        (tmp_path / f"{file_id}.xml").write_text(document)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
    ):
        sections_df = read_workbooks(spark, str(tmp_path))
    expected = dict(enumerate(map(by_hand.workbook_rows, documents)))
    expected_rows = [
        (key, *row)
        for key, rows in expected.items()
        for row in enumerate(rows or [], 1)
    ]
    assert sorted(collect_tuples(workbook_rows(sections_df))) == expected_rows
    assert_rows_equal(
        malformed_workbooks(sections_df).select("file_id"),
        [(key,) for key in expected if expected[key] is None],
    )
    assert sections_df.filter(f"file_id = {len(documents) - 1}").count() > 4


def test_large_workbook_is_staged_atomically(settings, warehouse, tmp_path, caplog):
    rows = [[f"{row}.{cell}" for cell in range(9 + row % 3)] for row in range(300)]
    document = workbook([rows[:100], [[], *rows[100:]]])
    path = tmp_path / "a+b c.xml"
    with settings({"spark.sql.files.maxPartitionBytes": 20_000}):
        path.write_text(document)
        staged_df = stage_by_position(warehouse, str(path)).drop("file_id")
        assert_rows_equal(
            staged_df, by_hand.positional_records(by_hand.workbook_rows(document))
        )
        path.write_text(document[:-20])
        assert stage_by_position(warehouse, str(path), overwrite=True).isEmpty()
    assert_rows_equal(
        stored(warehouse, "malformed_workbooks").select("path"), [(f"file:{path}",)]
    )
    assert "1 malformed workbooks" in caplog.text


@pytest.mark.parametrize("split_bytes", [1, 7, 1 << 20])
def test_csv_records_match_stdlib_parser_for_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    contents = ['a,"b\r\n\r\n""c"",\n"\r\nd\r\n', 'x\n"never closed,\n', "last\r"]
    contents += [random_csv(rng) for _ in range(40)]
    contents = [
        content + "." * content.endswith("\n\r")
        for content in contents
        if content != "\r"
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(
            content.encode("utf-8-sig" if file_id % 2 else "utf-8")
        )
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
    ):
        actual_df = read_records(spark, str(tmp_path))
    expected = [
        (key, *row)
        for key, content in enumerate(contents)
        for row in by_hand.parse_csv_records(content)
    ]
    assert sorted(collect_tuples(actual_df)) == expected


def test_quote_state_carries_across_arrow_batches_of_compressed_file(
    spark, settings, tmp_path
):
    content = "".join(random_csv(random.Random(seed)) for seed in range(50)) + "\n"
    (tmp_path / "all.csv.gz").write_bytes(gzip.compress(content.encode()))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual_df = read_records(spark, str(tmp_path)).drop("file_id")
    assert sorted(collect_tuples(actual_df)) == by_hand.parse_csv_records(content)


def test_schema_inference_uses_all_splits(spark, settings, tmp_path):
    lines = [
        "n,x,x,,day,note",
        *['1,2,3,true,2025-06-01,"7"'] * 50,
        f'{2**31},,1e3,FALSE,,"7\n"',
    ]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    with settings({"spark.sql.files.maxPartitionBytes": 200}):
        df = read_with_header(spark, str(tmp_path))
    assert (
        df.schema.toDDL()
        == "n BIGINT,x_1 INT,x_2 DOUBLE,_3 BOOLEAN,day DATE,note STRING"
    )
    assert_rows_equal(
        df,
        [(1, 2, 3.0, True, DAY, "7")] * 50
        + [(2**31, None, 1000.0, False, None, "7\n")],
    )


def test_load_with_ledger_tracks_every_record_and_quarantines_rejects(
    warehouse, tmp_path
):
    content = 'id,name\n1,"Ann\nMarie"\n\n1.0,again\nx,none\n2\n'
    (tmp_path / "people.csv").write_text(content)
    ledger_df = load_with_ledger(
        warehouse,
        {PASSENGERS_NORM.name: str(tmp_path / "people.csv")},
        [PASSENGERS_NORM],
    )
    assert_rows_equal(
        ledger_df.drop("table_name"), by_hand.expected_csv_ledger(content)
    )
    assert_rows_equal(
        warehouse.read(PASSENGERS_NORM).select("passenger_id", "firstname"),
        [(1, "Ann\nMarie"), (2, None)],
    )
    rejected_df = stored(warehouse, "passengers_norm_rejected").select(
        "line_no", "status", "fields"
    )
    assert sorted(collect_tuples(rejected_df)) == [
        (5, "repeated", ["1.0", "again"]),
        (6, "bad_key", ["x", "none"]),
    ]


def test_read_records_rejects_duplicate_file_ids(spark, tmp_path):
    for name in "1.csv", "01.csv":
        (tmp_path / name).write_text("a\n")
    with pytest.raises(ValueError, match="same file id"):
        read_records(spark, str(tmp_path))
