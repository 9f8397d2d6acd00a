"""Compare each query with its DuckDB reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from seatloom.queries.catalog import all_queries
from seatloom.session import changed_settings
from tests.made_up import write_tables
from tests.support import assert_matches_sql


def get_query_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(
    scope="module", params=["delivered", "empty", "awkward with salted joins"]
)
def comparisons(
    request, spark, delivered, awkward_dir, tmp_path_factory
) -> dict[str, Future]:
    """Return a completed future per selected query. Comparisons run concurrently because each uses few cores."""
    if request.param == "delivered":
        data_dir, settings = delivered(0.001), {}
    elif request.param == "empty":
        data_dir, settings = (
            write_tables(tmp_path_factory.mktemp("empty"), empty=True),
            {},
        )
    else:
        data_dir, settings = awkward_dir, {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    def compare(query) -> None:
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with changed_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, QUERIES_WITH_SQL[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
