"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import inspect

import pytest

from cabmeter.queries.by_name import QUERIES
from tests.comparison import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, each_dir, name):
    expected = run_sql(each_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, each_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "spark_ml_fare_model"]
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    assert result.num_columns > 0
    if name in SQL_STATEMENTS:
        assert_same_rows(result, run_sql(empty_dir, SQL_STATEMENTS[name]))


def test_spark_ml_fare_model_raises_on_empty_tables(spark, empty_dir):
    with pytest.raises(ValueError, match="has no rows"):
        QUERIES["spark_ml_fare_model"](spark, empty_dir)
