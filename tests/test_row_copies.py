"""Functional dependency checks replicate each row as few times as possible."""

import pytest

from seatloom.operators import dependencies
from seatloom.operators.dependencies import Dependency
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark):
    return spark.range(60).selectExpr(
        "id AS a", "id % 6 AS b", "id % 3 AS c", "nullif(id % 2, 0) AS d", "id % 4 AS e"
    )


@pytest.fixture
def copies(monkeypatch) -> list[int]:
    """Record the number of projections (copies of each row) in each `stack_projections` call."""
    projection_counts = []
    original = dependencies.stack_projections

    def record_projection_count(df, projections):
        projection_counts.append(len(projections))
        return original(df, projections)

    monkeypatch.setattr(dependencies, "stack_projections", record_projection_count)
    return projection_counts


def test_dependencies_with_same_determinant_share_projection_but_are_validated_separately(
    rows, copies
):
    declared = [
        Dependency.of(text) for text in ("b -> c", "a -> b", "b -> e, c", "b -> d")
    ]
    expected = [
        (1, 6, 0, 0, True),
        (2, 60, 0, 0, True),
        (3, 6, 6, 60, False),
        (4, 6, 0, 0, True),
    ]
    assert_rows_equal(dependencies.validate(rows, declared), expected)
    assert max(copies) == 2


def test_only_violated_dependencies_get_separate_projections(rows, copies):
    result_df = dependencies.transitive_dependencies(
        rows, ["a"], [Dependency.of("b -> c, d, e")]
    )
    assert_rows_equal(
        result_df, [("b", "c", True, 54), ("b", "d", True, 54), ("b", "e", False, 48)]
    )
    assert max(copies) == 1
