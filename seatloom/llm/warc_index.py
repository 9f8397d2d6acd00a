"""Build a globally sorted index of the captures in a set of WARC archives using an external merge sort.

Each task sorts the captures from its archives into runs, which are materialized. Sampled keys define range partitions
of bounded size, and every run is split at those boundaries. One task per range then merges the run slices with a
loser tree. The sort key ends with the record's location, so even the captures of a single URL can span several tasks.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seatloom.llm.batches import to_list_array
from seatloom.llm.loser_tree import merge_runs
from seatloom.llm.warc import PAGE_ID_FIELD, list_archives, read_archive_records
from seatloom.llm.warc_records import Record, compute_digest
from seatloom.operators.relational import lookup
from seatloom.scratch import materialize
from seatloom.session import shuffle_partitions

CAPTURES_PER_RUN = 16_384
CAPTURES_PER_RANGE = 131_072
SAMPLES_PER_RANGE = 16
# Limits the key sample collected to the driver. Beyond eight billion captures, the ranges get larger instead.
MAX_RANGES = 65_536
_MIN_CAPTURES_PER_TASK = 4_096
_TIMESTAMP_DIGITS = 20

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(?=[/?#]|$))?([^?#]*)\??([^#]*)",
    re.I,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "sort_key",
            "url_key",
            "timestamp",
            "url",
            "record_type",
            "record_id",
            "target_id",
        ],
        pa.string(),
    )
    | {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_MERGED_SCHEMA = pa.schema(
    [("range_no", pa.int32()), ("place", pa.int64()), *_CAPTURE_SCHEMA.remove(0)]
)
_RUN_SCHEMA = f"captures array<{from_arrow_schema(_CAPTURE_SCHEMA).simpleString()}>"


def url_key(url: str) -> str:
    """Canonicalize `url` to a SURT-style key, such as `org,example)/a?x=1&y=2`, so a page's captures sort together.

    The host is lowercased and reversed, and query parameters are sorted. The scheme, user info, `www` prefix, default
    port and fragment are removed.
    """
    scheme, host, port, path, query = _URL.match(
        re.sub(r"[\x00-\x20]", "%20", url)
    ).groups()
    query = query and "?" + "&".join(sorted(query.split("&")))
    if scheme is None:
        return path + query
    labels = host.lower().rstrip(".").removeprefix("www.").split(".")
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme.lower()) else ""
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query}"


def index_warc(
    spark: SparkSession,
    path: str,
    captures_per_run: int = CAPTURES_PER_RUN,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Index the archives under `path`, returning one row per response or revisit record.

    `position` is the zero-based row number ordered by `url_key` and `timestamp` (20 digits, year to microseconds).
    Ties are broken by `file` and `offset`, which together with `length` locate the record. `payload_bytes` and
    `payload_digest` are computed from the stored payload, so they are null for revisits, whose `target_id` references
    a `record_id`. `page_id` is null if the record has none.

    Duplicate records are all listed, the result is empty if there are no archives, and a corrupt archive fails the
    job. `captures_per_run` and `captures_per_range` affect only performance.
    """
    return _merge_sorted_runs(
        _build_sorted_runs(
            list_archives(spark, path), _read_captures, captures_per_run
        ),
        captures_per_range,
    )


def extend_index(
    index: DataFrame,
    path: str,
    captures_per_run: int = CAPTURES_PER_RUN,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Incrementally add new archives under `path` to `index`, matching a full rebuild with `index_warc`.

    Indexed archives are assumed to be unchanged and are not reopened, so the operation is idempotent. Positions are
    recomputed. `index` may be unsorted or empty, and its extra columns are ignored.
    """
    spark = index.sparkSession
    new_archives = list_archives(spark, path).join(
        index.select("file").distinct(), "file", "left_anti"
    )
    new_runs = _build_sorted_runs(
        new_archives.repartition(shuffle_partitions(spark), "file"),
        _read_captures,
        captures_per_run,
    )
    existing_runs = _build_sorted_runs(
        index.select(_CAPTURE_SCHEMA.names[1:]),
        _iter_indexed_captures,
        captures_per_run,
    )
    return _merge_sorted_runs(existing_runs.union(new_runs), captures_per_range)


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Populate the size, digest and location (`stored_at`) of the full payload for each row from `index_warc`.

    Revisits inherit these from the referenced response, along with its `page_id` as `refers_to`. They are null if
    that response is missing.
    """
    stored_at = F.struct("file", "offset", "length").alias("stored_at")
    is_response = F.expr("record_type = 'response'")
    responses = index.where(is_response)
    revisits = index.where(~is_response)
    referenced = responses.join(
        revisits.select(F.col("target_id").alias("record_id")).distinct(), "record_id"
    )
    target = F.min(
        F.struct(
            stored_at,
            "payload_bytes",
            "payload_digest",
            F.col("page_id").alias("refers_to"),
        )
    )
    targets = referenced.groupBy(F.col("record_id").alias("target_id")).agg(
        target.alias("target")
    )
    targets = materialize(targets.select("target_id", "target.*"))
    resolved = lookup(
        revisits.drop("payload_bytes", "payload_digest"), targets, ["target_id"], "left"
    )
    return responses.select("*", stored_at).unionByName(
        resolved, allowMissingColumns=True
    )


def add_capture_numbers(index: DataFrame) -> DataFrame:
    """Add a one-based `capture_no` and the total `n_captures` per `url_key` to the output of `index_warc`."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_no = (F.col("position") - F.col("first") + 1).alias("capture_no")
    return lookup(index, url_stats, ["url_key"]).select(
        *index.columns, capture_no, "n_captures"
    )


def _build_sorted_runs(
    df: DataFrame,
    get_captures: Callable[[pa.RecordBatch], Iterable[tuple]],
    run_size: int,
) -> DataFrame:
    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batched(
            (capture for batch in batches for capture in get_captures(batch)), run_size
        ):
            yield pa.record_batch(
                {
                    "captures": pa.array(
                        [sorted(run)], pa.list_(pa.struct(_CAPTURE_SCHEMA))
                    )
                }
            )

    return df.mapInArrow(sort_runs, _RUN_SCHEMA)


def _merge_sorted_runs(runs: DataFrame, captures_per_range: int) -> DataFrame:
    runs = materialize(runs)
    range_bounds = runs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(runs, captures_per_range)
    )
    n_ranges = len(range_bounds.value) + 1

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (scalar.values for batch in batches for scalar in batch["captures"]):
            ranges = groupby(
                bisect_right(range_bounds.value, key)
                for key in run.field("sort_key").to_pylist()
            )
            range_nos, sizes = zip(
                *((range_no, len(list(group))) for range_no, group in ranges)
            )
            yield pa.record_batch(
                {
                    "range_no": pa.array(range_nos, pa.int32()),
                    "captures": to_list_array(run, sizes),
                }
            )

    run_slices = runs.mapInArrow(
        split_runs, f"range_no int, {_RUN_SCHEMA}"
    ).repartitionById(n_ranges, "range_no")
    merged = materialize(
        run_slices.mapInArrow(_merge_range, from_arrow_schema(_MERGED_SCHEMA))
    )
    sizes = dict(merged.groupBy("range_no").count().collect())
    range_offsets = ",".join(
        map(
            str,
            accumulate(
                (sizes.get(range_no, 0) for range_no in range(n_ranges)), initial=0
            ),
        )
    )
    position = F.get(
        F.split(F.lit(range_offsets), ",").cast("array<long>"), "range_no"
    ) + F.col("place")
    return merged.select(position.alias("position"), *_CAPTURE_SCHEMA.names[1:])


def _read_captures(archives: pa.RecordBatch) -> Iterator[tuple]:
    return (
        capture
        for file in archives["file"].to_pylist()
        for capture in _extract_captures(file, read_archive_records(file))
    )


def _iter_indexed_captures(index: pa.RecordBatch) -> Iterator[tuple]:
    for row in index.to_pylist():
        yield _sort_key(
            row["url_key"], row["timestamp"], row["file"], row["offset"]
        ), *row.values()


def _sort_key(key: str, timestamp: str, file: str, offset: int) -> str:
    return f"{key} {timestamp} {file}\0{offset:016x}"


def _extract_captures(file: str, records: Iterable[Record]) -> Iterator[tuple]:
    for offset, length, fields, payload in records:
        if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
            continue
        url = fields.get("warc-target-uri", "").strip("<>")
        page_id = fields.get(PAGE_ID_FIELD.lower())
        timestamp = re.sub("[^0-9]", "", fields.get("warc-date", "")).ljust(
            _TIMESTAMP_DIGITS, "0"
        )[:_TIMESTAMP_DIGITS]
        key = url_key(url)
        ids = (
            fields.get("warc-record-id"),
            fields.get("warc-refers-to"),
            page_id and int(page_id),
        )
        payload_info = (
            (len(payload), compute_digest(payload))
            if record_type == "response"
            else (None, None)
        )
        yield _sort_key(
            key, timestamp, file, offset
        ), key, timestamp, url, record_type, *ids, *payload_info, file, offset, length


def _compute_range_bounds(runs: DataFrame, captures_per_range: int) -> list[str]:
    """Sample the sort keys to find boundaries that split the captures into ranges of roughly equal size."""
    keys = runs.select(F.explode("captures.sort_key").alias("key"))
    n_captures = keys.count()
    n_cores = runs.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        math.ceil(n_captures / captures_per_range),
        min(n_cores, n_captures // _MIN_CAPTURES_PER_TASK),
    )
    n_ranges = min(n_ranges, MAX_RANGES)
    if n_ranges < 2:
        return []
    stride = max(n_captures // (n_ranges * SAMPLES_PER_RANGE), 1)
    sample = sorted(
        keys.where(F.pmod(F.xxhash64("key"), F.lit(stride)) == 0)
        .toArrow()["key"]
        .to_pylist()
    )
    return [
        sample[len(sample) * range_no // n_ranges]
        for range_no in range(1, n_ranges)
        if sample
    ]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (nonempty_batches := [batch for batch in batches if batch.num_rows]):
        return
    run_slices = pa.concat_arrays([batch["captures"] for batch in nonempty_batches])
    captures = pa.RecordBatch.from_struct_array(run_slices.values)
    keys = captures["sort_key"].to_pylist()
    runs = (
        zip(keys[start:end], range(start, end))
        for start, end in pairwise(run_slices.offsets.to_pylist())
    )
    sorted_captures = captures.drop_columns("sort_key").take(
        [row_index for _, row_index in merge_runs(runs)]
    )
    position_columns = pa.repeat(
        nonempty_batches[0]["range_no"][0], len(keys)
    ), pa.array(range(len(keys)), pa.int64())
    yield pa.record_batch(
        [*position_columns, *sorted_captures.columns], schema=_MERGED_SCHEMA
    )
