"""Tests for the CLI. All personal data in the input files is synthetic."""

from seatloom.cli import main
from seatloom.queries.catalog import all_queries
from seatloom.schema import SEATS_NORM
from seatloom.sources.workbooks import HEADER_NAMES
from tests.made_up import workbook


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_end_to_end_from_workbook_to_sql_and_reports(
    spark, warehouse, tmp_path, capsys
):
    booking_row = [
        "Ada",
        "Vane",
        "1 Elm Way",
        "30",
        "AAA",
        "BBB",
        "2025-06-01",
        "First",
        "08:15:00",
        "3",
    ]
    (tmp_path / "sales.xml").write_text(workbook([[HEADER_NAMES, booking_row]]))
    (tmp_path / "codes.txt").write_text("AAA\nBBB\n")
    options = ["--airports", f"{tmp_path}/codes.txt", "--normalize"]
    assert main(["book", f"{tmp_path}/sales.xml", warehouse.root, *options]) == 0

    assert main(["partition", warehouse.root, "seats_norm"]) == 0
    script = tmp_path / "script.sql"
    script.write_text(
        "DELETE FROM Seats_norm WHERE NOT is_reserved; SELECT lastname FROM passengers_norm"
    )
    assert main(["sql", warehouse.root, str(script)]) == 0
    assert "Vane" in capsys.readouterr().out
    assert (
        warehouse.read(SEATS_NORM).count() == 3
        and warehouse.table(SEATS_NORM).partitioning.column == "flight_id"
    )

    assert (
        main(
            [
                "query",
                "cabin_load_factors",
                warehouse.root,
                "--output",
                f"{tmp_path}/loads",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/loads")
        .filter("seat_class = 'first'")
        .first()
        .n_sold
        == 3
    )


def test_analyze_decomposes_csv_file(spark, warehouse, tmp_path, capsys):
    (tmp_path / "staff.csv").write_text("id,team,floor\n1,a,3\n2,a,3\n3,b,3\n4,c,1\n")
    dependency_args = ["--dependencies", "id -> team; team -> floor"]
    assert (
        main(
            [
                "analyze",
                f"{tmp_path}/staff.csv",
                "--csv",
                *dependency_args,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert "CREATE TABLE `by_team`" in capsys.readouterr().out
    columns_by_table = {spec.name: spec.columns for spec in warehouse.stored_specs()}
    assert columns_by_table == {
        "remainder": ["id", "team"],
        "by_team": ["team", "floor"],
    }
