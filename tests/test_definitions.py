"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from halfstar import queries
from halfstar.session import temporary_settings
from tests.support import (
    NO_BROADCAST,
    assert_same_table,
    data_folder,
    get_executed_plan,
    run_sql,
)

MAX_CONCURRENT_QUERIES = 4


def collect_query_definitions() -> dict[str, tuple]:
    definitions = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                definitions[name] = (getattr(module, name), sql)
    return definitions


QUERY_DEFINITIONS = collect_query_definitions()

# These queries tune a penalty, which raises an error when there are no ratings to score.
QUERIES_REQUIRING_RATINGS = {
    "best_worst_films_regularised",
    "best_worst_site_films_regularised",
}
CASES = [
    (site, name)
    for site in ("sample", "odd", "empty")
    for name in QUERY_DEFINITIONS
    if site != "empty" or name not in QUERIES_REQUIRING_RATINGS
]


@pytest.fixture(scope="module")
def folders(odd_site, empty_site):
    return {"sample": data_folder("sf0.001"), "odd": odd_site, "empty": empty_site}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future of (rows, plans) per selected case. Small jobs mostly wait, so run concurrently.

    The plans include those of every intermediate write. The edge-case ("odd") site is queried with
    broadcast joins disabled to exercise the code path for large tables.
    """
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans[df.sparkSession].append(get_executed_plan(df))
        original_init(writer, df)

    def run_query(site: str, name: str) -> tuple:
        session = spark.newSession()
        with temporary_settings(session, NO_BROADCAST if site == "odd" else {}):
            result_df = QUERY_DEFINITIONS[name][0](session, folders[site])
            return result_df.toArrow(), get_executed_plan(result_df) + "".join(
                plans.pop(session, [])
            )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    with mock.patch.object(DataFrameWriter, "__init__", record_plan_and_init):
        yield {
            (case["site"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("site", "name"), CASES)
def test_query_matches_reference_sql(results, folders, site, name):
    actual, plan = results[site, name].result()
    assert_same_table(actual, run_sql(QUERY_DEFINITIONS[name][1], folders[site]))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
