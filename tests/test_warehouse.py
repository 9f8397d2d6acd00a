from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatloom.plans.table_changes import (
    KeyViolation,
    append_missing,
    delete_rows,
    insert_rows,
    update_rows,
)
from seatloom.schema import FLIGHTS, SEATS, Field, TableSpec
from seatloom.scratch import release_scratch, scratch_path
from seatloom.session import create_small_dataframe
from seatloom.sources.folders import Folder
from seatloom.sources.warehouse import Warehouse
from tests.made_up import EDGE_CASE_TEXT
from tests.support import assert_rows_equal, create_table_df

STORED_SEATS = [
    (1, 7, "first", "1A", True),
    (2, 7, "first", "1B", None),
    (3, None, None, None, False),
]


@pytest.fixture
def seats(spark, warehouse):
    table = warehouse.table(SEATS)
    table.replace(create_table_df(spark, SEATS, STORED_SEATS))
    return table


def local(location: str) -> Path:
    return Path(unquote(location).removeprefix("file:"))


def session_stub(master: str, checkpoint_dir: str | None):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_clusters(monkeypatch):
    monkeypatch.setattr("seatloom.scratch._own_folders", set())
    assert scratch_path(session_stub("yarn", "hdfs://nn/shared/"), "step").startswith(
        "hdfs://nn/shared/seatloom-"
    )
    assert Path(scratch_path(session_stub("local[2]", None), "step")).is_absolute()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_path(session_stub(master, None), "step")


def test_csv_round_trip_preserves_all_text_except_empty_strings(spark, warehouse):
    spec = TableSpec("notes", (Field("left"), Field("id", "int"), Field("right")))
    texts = [
        *EDGE_CASE_TEXT,
        "\r",
        "end\r",
        "\r\n",
        "\ufeffmark",
        "nul\0",
        "\0",
        '"a',
        'a"',
        '" "',
        " \n ",
        "\x85",
    ]
    table = warehouse.csv_table(spec)
    table.replace(
        create_table_df(
            spark, spec, [(text, row_id, text) for row_id, text in enumerate(texts)]
        )
    )
    assert_rows_equal(
        table.read(),
        [(text or None, row_id, text or None) for row_id, text in enumerate(texts)],
    )


def test_only_committed_non_empty_table_is_reused(spark, warehouse):
    table = warehouse.table(SEATS)

    def build():
        return create_table_df(spark, SEATS, STORED_SEATS)

    table.replace(build().limit(0))
    assert [
        table.ensure(build),
        table.ensure(build),
        table.ensure(build, overwrite=True),
    ] == [False, True, False]
    assert_rows_equal(table.read(), STORED_SEATS)


def test_uncommitted_version_is_not_read(spark, seats):
    no_marker_writer = (
        seats.read()
        .limit(1)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    )
    no_marker_writer.parquet(seats.next_location())
    assert_rows_equal(seats.read(), STORED_SEATS)
    seats.replace(seats.read().filter("seat_id = 2"))
    assert_rows_equal(seats.read(), STORED_SEATS[1:2])


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, seats):
    orphaned_task_dir = (
        local(seats.location()) / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    seats.read().write.parquet(str(orphaned_task_dir))
    seats.append(create_table_df(spark, SEATS, [{"seat_id": 4}]))
    assert_rows_equal(seats.read(), [*STORED_SEATS, (4, None, None, None, None)])


def test_catalog_tables_reflect_latest_writes_and_apply_column_defaults(
    spark, warehouse
):
    flights = Warehouse(spark, warehouse.root, "airline").table(FLIGHTS)
    flights.replace(spark.range(5).toDF("flight_id"))
    flights.replace(spark.range(1).toDF("flight_id"))
    assert spark.table("airline.flights").count() == 1
    flights.append(spark.range(1, 2).toDF("flight_id"))
    spark.sql("INSERT INTO airline.flights (flight_id) VALUES (2)")
    expected = [(flight_id, None, None, None, 50, 100, 150) for flight_id in range(3)]
    assert_rows_equal(spark.table("airline.flights"), expected)
    assert_rows_equal(flights.read(), expected)


def test_replace_does_not_drop_existing_managed_table(spark, warehouse):
    seats = Warehouse(spark, warehouse.root, "shared").table(SEATS)
    spark.range(3).write.saveAsTable("shared.seats")
    with pytest.raises(ValueError, match="not an external table"):
        seats.replace(create_table_df(spark, SEATS, STORED_SEATS))
    assert_rows_equal(spark.table("shared.seats"), [(0,), (1,), (2,)])


def test_release_scratch_removes_only_temporary_data(spark, seats):
    temp_warehouse = Warehouse.temporary(spark, in_catalog=True)
    temp_warehouse.store("copy", seats.read())
    release_scratch(spark)
    assert not local(temp_warehouse.root).exists() and not spark.catalog.databaseExists(
        temp_warehouse.database
    )
    assert local(temp_warehouse.root).parents[1].exists()
    assert_rows_equal(seats.read(), STORED_SEATS)


def test_publish_partitions_by_column_and_replaces_previous_version(spark, warehouse):
    warehouse.publish(
        "lists", spark.range(6).selectExpr("string(id % 3) AS day", "id"), "day", ["id"]
    )
    df = spark.range(2).selectExpr("IF(id = 0, NULL, 'x') AS day", "id")
    published_df = warehouse.publish("lists", df, "day", ["id"])
    assert_rows_equal(published_df, [(None, 0), ("x", 1)])
    assert {local(path).parent.name for path in published_df.inputFiles()} == {
        "day=x",
        "day=__HIVE_DEFAULT_PARTITION__",
    }


def test_append_missing_skips_existing_null_and_duplicate_keys(spark, seats):
    incoming_df = create_small_dataframe(
        spark,
        [(1, "9A"), (4, "9C"), (4, "9B"), (None, "9D")],
        "seat_id bigint, seat_number string",
    )
    assert [append_missing(seats, incoming_df).count() for _ in range(2)] == [1, 0]
    assert_rows_equal(seats.read(), [*STORED_SEATS, (4, None, None, "9B", False)])


@pytest.mark.parametrize(
    "keys", [[4, 1], [4, 4], [4, None]], ids=["stored", "repeated", "null"]
)
def test_insert_with_key_violation_is_rejected_atomically(spark, seats, keys):
    with pytest.raises(KeyViolation):
        insert_rows(
            seats,
            create_small_dataframe(spark, [(key,) for key in keys], "seat_id bigint"),
        )
    assert_rows_equal(seats.read(), STORED_SEATS)


def test_update_uses_original_values_and_skips_rows_with_null_predicate(seats):
    assert_rows_equal(
        update_rows(
            seats,
            {"seat_class": "seat_number", "seat_number": "seat_class"},
            "is_reserved",
        ),
        [(1,)],
    )
    assert_rows_equal(seats.read(), [(1, 7, "1A", "first", True), *STORED_SEATS[1:]])


def test_update_rejects_unknown_columns_and_key_violations(seats):
    with pytest.raises(ValueError, match="colour"):
        update_rows(seats, {"colour": "'red'"})
    with pytest.raises(KeyViolation):
        update_rows(seats, {"seat_id": "2"}, "seat_id = 1")


def test_failed_update_and_delete_leave_table_unchanged(seats):
    failing_predicate = F.lit(1) / (F.col("seat_id") - 3) > 0
    with pytest.raises(PySparkException):
        update_rows(seats, {"is_reserved": "true"}, failing_predicate)
    with pytest.raises(PySparkException):
        delete_rows(seats, failing_predicate)
    assert_rows_equal(seats.read(), STORED_SEATS)


def test_delete_skips_referenced_rows_and_rows_with_null_predicate(spark, seats):
    references_df = create_small_dataframe(
        spark, [(1,), (1,), (None,)], "seat_id bigint"
    )
    delete_result = delete_rows(seats, "flight_id = 7", referenced_by=[references_df])
    assert_rows_equal(delete_result.deleted, [(2,)])
    assert_rows_equal(delete_result.protected, [(1,)])
    assert_rows_equal(seats.read(), [STORED_SEATS[0], STORED_SEATS[2]])


def test_only_replaced_versions_of_this_process_are_expired(spark, warehouse):
    spark.range(1).write.parquet(f"{warehouse.root}/numbers/v000001")
    warehouse.store("numbers", spark.range(2))
    current_df = warehouse.store("numbers", spark.range(3))
    assert [location[-7:] for location in warehouse.expire_replaced()] == ["v000001"]
    assert (
        Folder(spark, f"{warehouse.root}/numbers").names() == ["v000001", "v000003"]
        and current_df.count() == 3
    )
