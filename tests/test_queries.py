"""Compare each query with its DuckDB reference SQL on sample, messy and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import (
    QUERIES,
    STATEMENTS,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
)
from tests.messy import write_messy_market
from tests.samples import write_tables

QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in STATEMENTS]

FORBIDDEN_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow"
)
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))"
)
LIMIT_PATTERN = re.compile("TakeOrderedAndProject|GlobalLimit")


def assert_scalable_plan(df):
    """Reject cross/nested-loop joins, Python UDFs and unpartitioned windows with no input limit."""
    plan = get_physical_plan(df)
    assert not FORBIDDEN_OPERATOR_PATTERN.search(plan)
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for index, (depth, line) in enumerate(nodes):
        if UNPARTITIONED_WINDOW_PATTERN.search(line) and "EmptyRelation" not in line:
            descendants = takewhile(
                lambda node, depth=depth: node[0] > depth, nodes[index + 1 :]
            )
            assert any(LIMIT_PATTERN.search(text) for _, text in descendants), line


@pytest.fixture(scope="module", autouse=True)
def check_written_plans():
    """Apply the same plan checks to scratch table and store writes as to query results."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "messy": write_messy_market(tmp_path_factory.mktemp("messy"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def query_runs(request, spark, folders):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(dataset, name):
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df, result_df.toArrow()

    tests = (
        test for test in request.session.items if "query_runs" in test.fixturenames
    )
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_query_matches_reference_sql(query_runs, folders, tables, name):
    expected = run_sql(folders[tables], STATEMENTS[name])
    assert expected.num_rows > 0 or tables == "empty"

    result_df, actual = query_runs[tables, name].result()

    assert_tables_equal(actual, expected)
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_same_schema_on_messy_and_empty_input(
    spark, folders, name
):
    messy_df, empty_df = (
        QUERIES[name](spark, folders[dataset]) for dataset in ("messy", "empty")
    )
    assert messy_df.dtypes == empty_df.dtypes
    assert len(messy_df.collect()) > len(empty_df.collect())
    assert_scalable_plan(messy_df)


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", page, re.MULTILINE) == list(QUERIES)
