"""Compare every query with its DuckDB reference SQL on realistic, edge-case and empty datasets.

Queries with no SQL equivalent must still run on all three datasets; their results are verified in
their own test modules. No plan, including those of intermediate writes and checkpoints, may contain
a cross join or a row-at-a-time Python UDF.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, load_reference_sql
from tests.rows import write_data_dir
from tickloom.catalog import QUERIES


def guarded(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return df


def run_and_compare(spark, name: str, folder: str) -> None:
    result = guarded(QUERIES[name](spark.newSession(), folder))
    if sql := load_reference_sql(name):
        assert_matches_sql(result, folder, sql)
    else:
        result.write.save(format="noop", mode="overwrite")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates small jobs."""
    empty_dir = write_data_dir(tmp_path_factory.mktemp("empty"))
    dataset_dirs = {"realistic": data_dir, "awkward": awkward_dir, "empty": empty_dir}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    dataframe_cls = type(spark.range(0))
    write = dataframe_cls.write.fget
    checkpoint = dataframe_cls.checkpoint
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(dataframe_cls, "write", property(lambda df: write(guarded(df))))
        patch.setattr(dataframe_cls, "checkpoint", lambda df: checkpoint(guarded(df)))
        yield {
            (name, dataset): pool.submit(
                run_and_compare, spark, name, dataset_dirs[dataset]
            )
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(comparisons, name, tables):
    comparisons[name, tables].result()
