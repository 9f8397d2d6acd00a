"""Check physical plans for scalability problems that results on small tables would not reveal."""

import re

import pytest

from seatloom.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, delivered, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, delivered(0.001)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["free_seat_queue"])
def test_ordered_queries_avoid_single_partitions_cross_joins_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|InArrow", plan_of(name)
    )
