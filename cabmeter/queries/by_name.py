"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabmeter.queries import (
    fare_lines,
    fare_models,
    features,
    feed,
    live_prices,
    loading,
    places,
    profiling,
    quality,
    usage,
)
from cabmeter.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
_MODULES = (
    usage,
    places,
    profiling,
    quality,
    loading,
    features,
    fare_lines,
    fare_models,
    feed,
    live_prices,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a data directory, writing the result as Parquet if ``output`` is given."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name}. The queries are: {', '.join(QUERIES)}"
        )
    result = QUERIES[name](spark, data_dir)
    return write_table(result, output) if output else result
