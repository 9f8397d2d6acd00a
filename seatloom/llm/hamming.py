"""Finds all pairs of 64-bit fingerprints within a given Hamming distance, using multi-index hashing.

The method follows Norouzi, Punjani and Fleet (2012). Fingerprints are split into segments, each indexed by its
values. Two close fingerprints are very close in at least one segment, so each fingerprint probes a small
Hamming ball per segment, fetches the matching buckets and verifies the full distance.

Buckets that are skewed by near-duplicates are not scanned. Instead, the probe enumerates the remaining bits and looks
up full fingerprints, so the work per fingerprint is bounded by the size of its Hamming ball regardless of the data.
"""

from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.operators.relational import lookup, skew_join, union_all
from seatloom.scratch import materialize

N_BITS = 64


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Return each pair of distinct `fingerprints` within `max_distance` bits once, as `fingerprint` and `other`.

    `n_segments` only affects performance. Aim for about log2(number of fingerprints) bits per segment.
    """
    if max_distance < 0 or not 1 <= n_segments <= N_BITS:
        raise ValueError(
            f"max_distance must not be negative, and n_segments must be from 1 to {N_BITS}"
        )
    bounds = [N_BITS * index // n_segments for index in range(n_segments + 1)]
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    radii = [
        (max_distance - index) // n_segments
        for index in range(min(n_segments, max_distance + 1))
    ]
    segments = [range(start, stop) for start, stop in pairwise(bounds)][: len(radii)]
    masks = _long_array_literal([_bitmask(segment) for segment in segments])
    fingerprint = F.col("fingerprint")
    bucket_key = ["segment", "bucket"]

    def get_bucket(value: Column) -> Column:
        return value.bitwiseAND(masks[F.col("segment")])

    table = fingerprints.select(
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.lit(len(radii) - 1))).alias("segment"),
    )
    table = table.withColumn("bucket", get_bucket(fingerprint))
    ball_masks = F.array(
        *(
            _long_array_literal(_hamming_ball_masks(segment, radius))
            for segment, radius in zip(segments, radii)
        )
    )
    probe_bucket = get_bucket(fingerprint.bitwiseXOR(F.col("flip")))
    probes = (
        table.withColumn("flip", F.explode(ball_masks[F.col("segment")]))
        .filter(
            probe_bucket <= F.col("bucket")
        )  # By symmetry, the remaining probes would find the same pairs
        .withColumn("bucket", probe_bucket)
    )
    bucket_sizes = materialize(
        table.groupBy(bucket_key).agg(F.count("*").alias("size"))
    )
    hits = materialize(
        lookup(probes, bucket_sizes, bucket_key, keys_from=table).filter(
            "flip <> 0 OR size > 1"
        )
    )

    pairs, is_skewed = [], F.lit(False)
    for index, n_flipped, max_size in (
        hits.groupBy("segment", F.bit_count("flip")).agg(F.max("size")).collect()
    ):
        other_bits = [bit for bit in range(N_BITS) if bit not in segments[index]]
        n_completions = sum(
            comb(len(other_bits), count)
            for count in range(max_distance - n_flipped + 1)
        )
        if max_size > n_completions:
            should_expand = (
                (F.col("segment") == index)
                & (F.bit_count("flip") == n_flipped)
                & (F.col("size") > n_completions)
            )
            pairs.append(
                _expand_candidates(
                    hits.filter(should_expand),
                    _hamming_ball_masks(other_bits, max_distance - n_flipped),
                )
            )
            is_skewed |= should_expand
    if pairs:
        pairs = [
            union_all(pairs).join(
                fingerprints.select(fingerprint.alias("other")), "other", "left_semi"
            )
        ]

    members = table.withColumnRenamed("fingerprint", "other")
    pairs.append(
        skew_join(hits.filter(~is_skewed), members, bucket_key).select(
            "fingerprint", "other"
        )
    )
    verified = union_all(pairs).filter(
        F.bit_count(fingerprint.bitwiseXOR(F.col("other"))).between(1, max_distance)
    )
    pair_columns = ["fingerprint", "other"]
    return (
        verified.select(F.greatest(*pair_columns), F.least(*pair_columns))
        .toDF(*pair_columns)
        .distinct()
    )


def _expand_candidates(hits: DataFrame, flip_masks: list[int]) -> DataFrame:
    """Enumerate every value that a neighbour in the probed bucket could have."""
    expanded = hits.withColumn("more", F.explode(_long_array_literal(flip_masks)))
    return expanded.selectExpr("fingerprint", "fingerprint ^ flip ^ more AS other")


def _hamming_ball_masks(bits: range | list[int], radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the given `bits`."""
    return [
        _bitmask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _bitmask(bits) -> int:
    """Return the signed 64-bit integer with the given `bits` set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
