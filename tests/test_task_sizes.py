"""Steps with row fan-out scale their task count with input size and restore the session config afterwards."""

import uuid
from itertools import permutations
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatloom import task_sizes
from seatloom.operators import decomposition, dependencies, discovery, synthesis
from seatloom.operators.dependencies import Dependency
from seatloom.plans.booking_job import book_feed
from seatloom.plans.restructuring import store_design
from seatloom.schema import BOOKING_FEED, FLIGHTS, SEATS
from seatloom.scratch import materialize
from seatloom.sources.task_files import locate
from seatloom.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_table_df

N_SPLITS = 20
DECLARED_DEPENDENCIES = [Dependency.of("a -> b"), Dependency.of("b -> c")]
DESIGN = [
    decomposition.Part("root", ("a", "b"), ("a",)),
    decomposition.Part("by_b", ("b", "c"), ("b",), "root", (("b", "b"),)),
]
STEPS = {
    "both_reports": lambda df: dependencies.validate_with_normal_forms(
        df, ["a"], DECLARED_DEPENDENCIES
    ),
    "validate": lambda df: dependencies.validate(df, DECLARED_DEPENDENCIES),
    "transitive": lambda df: dependencies.transitive_dependencies(
        df, ["a"], DECLARED_DEPENDENCIES
    ),
    "bcnf": lambda df: dependencies.find_bcnf_violations(df, DECLARED_DEPENDENCIES),
    "keys": lambda df: dependencies.verify_implied_keys(df, DECLARED_DEPENDENCIES),
    "splits": lambda df: decomposition.check_splits(
        df, {"b": DECLARED_DEPENDENCIES[1]}
    ),
    "forms": lambda df: dependencies.normal_forms(df, ["a"], DECLARED_DEPENDENCIES),
    "store": lambda df: store_design(Warehouse.temporary(df.sparkSession), df, DESIGN),
    "discover": lambda df: discovery.discover_minimal_dependencies(df, 1),
    "review": lambda df: synthesis.review_designs(
        df, DECLARED_DEPENDENCIES, {"whole": [["a", "b", "c"]]}
    ),
}


@pytest.fixture
def rows(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed DataFrame, with the per-task byte limits patched to 1/N_SPLITS of its file size."""
    path, ids = tmp_path / "rows.parquet", range(2000)
    table = pa.table({"a": ids, "b": [i % 10 for i in ids], "c": [i % 2 for i in ids]})
    pq.write_table(table, path, row_group_size=100)
    for name in "SCAN_BYTES", "INPUT_BYTES_PER_PARTITION":
        monkeypatch.setattr(task_sizes, name, path.stat().st_size // N_SPLITS)
    return spark.read.parquet(str(path))


@pytest.mark.parametrize("step", STEPS)
def test_task_count_scales_with_table_size(spark, rows, step):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        STEPS[step](rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= N_SPLITS
    )


def test_overlapping_contexts_restore_session_config(spark, rows):
    original_conf = spark.conf.getAll
    first_context = task_sizes.limit_task_size(rows)
    second_context = task_sizes.limit_task_size(rows)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        ) == str(N_SPLITS)
    assert spark.conf.getAll == original_conf


def test_materialized_data_is_splittable_regardless_of_compression_ratio(spark):
    (uri,) = materialize(
        spark.range(600_000, numPartitions=1).selectExpr("id % 2 AS bit")
    ).inputFiles()
    assert pq.read_metadata(locate(uri)[1]).num_row_groups == 3


def test_stored_table_is_splittable_regardless_of_compression_ratio(spark, warehouse):
    (uri,) = warehouse.store(
        "bits", spark.range(600_000, numPartitions=1).selectExpr("id % 2 AS bit")
    ).inputFiles()
    assert pq.read_metadata(locate(unquote(uri))[1]).num_row_groups == 3


def test_task_count_scales_with_generated_seat_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_PARTITION", 1500, raising=False)
    bookings = [
        {
            "record_id": i,
            "source": "AAA",
            "dest": f"{i:03}",
            "travel_date": "2025-06-01",
        }
        for i in range(100)
    ]
    book_feed(warehouse, create_table_df(spark, BOOKING_FEED, bookings))
    assert (warehouse.read(FLIGHTS).count(), warehouse.read(SEATS).count()) == (
        100,
        30_000,
    )
    assert len(warehouse.read(SEATS).inputFiles()) > 15


def test_task_count_scales_with_dependency_count(spark, rows):
    declared_dependencies = [
        Dependency(lhs, ("c",))
        for size in (1, 2, 3)
        for lhs in permutations("abc", size)
    ]
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_rows_equal(
            dependencies.find_bcnf_violations(rows, declared_dependencies),
            [("b", "c", 10, 200, 1990)],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 3 * N_SPLITS
    )


def test_table_with_few_files_is_not_limited_to_one_task_per_core(rows):
    stacked_df = dependencies.stack_dependencies(
        dependencies.as_relation(rows), DECLARED_DEPENDENCIES
    )
    assert stacked_df.selectExpr("spark_partition_id()").distinct().count() >= N_SPLITS
