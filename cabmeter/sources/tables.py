"""Parquet tables with declared schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabmeter.schemas import to_ddl, quoted
from cabmeter.sources.files import check_safe_to_overwrite
from cabmeter.sources.routed import OUTCOME, accepted

# For each declared type, the stored types that the Parquet reader converts natively on a per-file basis.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class MissingColumnsError(ValueError):
    """Raised when input files are missing required columns."""

    def __init__(self, path: str, columns: Iterable[str]):
        super().__init__(f"{path} lacks the needed columns: {', '.join(columns)}")


def read_stored_schema(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return the column names and types of the first file under a path, or None if there are no files."""
    try:
        return dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def scan_declared_columns(
    spark: SparkSession,
    path: str,
    stored_schema: Mapping[str, str],
    declared_schema: Mapping[str, str],
) -> DataFrame:
    """Scan the stored columns that match a declared column, ignoring case. Routed tables yield only accepted rows."""
    read_schema = {
        name: (
            declared_type
            if stored_type in _COMPATIBLE_TYPES.get(declared_type, ())
            else stored_type
        )
        for name, stored_type in stored_schema.items()
        if (declared_type := declared_schema.get(name.lower()))
    }
    df = spark.read.schema(to_ddl(read_schema or stored_schema)).parquet(path)
    return accepted(df) if OUTCOME in df.columns else df


def cast_declared_columns(
    df: DataFrame, declared_schema: Mapping[str, str]
) -> dict[str, Column]:
    """Return a cast expression for each declared column present in the DataFrame."""
    source_names = {name.lower(): name for name in df.columns}
    return {
        name: expr(f"CAST(`{source_names[name]}` AS {dtype})")
        for name, dtype in declared_schema.items()
        if name in source_names
    }


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the declared columns from a Parquet file, folder or glob. All files must share a schema.

    Raises ``MissingColumnsError`` if a declared column is missing.
    """
    df = scan_declared_columns(
        spark, path, read_stored_schema(spark, path) or columns, columns
    )
    column_exprs = cast_declared_columns(df, columns)
    if missing := [name for name in columns if name not in column_exprs]:
        raise MissingColumnsError(path, missing)
    return df.select(*column_exprs.values()).toDF(*column_exprs)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), overwrite: bool = True
) -> DataFrame:
    """Write rows to a Parquet folder and return a DataFrame that reads them back.

    There is no shuffle: each task writes its own share of a partition, so a large month or dataset split
    is written by as many tasks as read it.
    """
    return _write_parquet(
        rows,
        path,
        partition_by,
        "overwrite" if overwrite else "errorifexists",
        replaces="static",
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Dynamically overwrite only the partitions present in ``rows`` and return the full table.

    Spark stages the new files and commits them only after every task has succeeded.
    """
    return _write_parquet(rows, path, partition_by, "overwrite", replaces="dynamic")


def _write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, replaces: str
) -> DataFrame:
    if mode == "overwrite":
        check_safe_to_overwrite(path, rows)
    rows.write.mode(mode).option("partitionOverwriteMode", replaces).partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of weights or scores, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
