"""Read Parquet tables with schema drift: column names, types and presence may vary between files."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, raise_error, regexp_replace

from cabmeter.sources.files import normalize_uri
from cabmeter.sources.tables import (
    MissingColumnsError,
    cast_declared_columns,
    create_local_dataframe,
    scan_declared_columns,
    read_stored_schema,
)

_FOOTERS_PER_TASK = 64


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share a schema. The ``selects`` predicate matches their rows and prunes other files from the scan."""

    columns: Mapping[str, str]
    files: Sequence[str]
    selects: Column


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file of a table to its size in bytes, without opening the files."""
    files_df = spark.read.format("binaryFile").load(path)
    return dict(files_df.select("_metadata.file_path", "_metadata.file_size").collect())


def group_files_by_schema(
    spark: SparkSession, path: str, include_files: Collection[str] | None = None
) -> list[SchemaGroup]:
    """Group the files under a path by schema, restricted to ``include_files`` if given."""
    files = sorted(
        spark.read.schema("any int").parquet(path).inputFiles()
        if include_files is None
        else include_files
    )
    files_by_schema = defaultdict(list)
    for group in (
        _group_by_footer_schema(spark, files)
        if len(files) > 1
        else filter(None, [files])
    ):
        escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", normalize_uri(group[0]))
        files_by_schema[tuple(read_stored_schema(spark, escaped_path).items())] += group
    return [
        SchemaGroup(
            dict(columns),
            group,
            (
                lit(True)
                if include_files is None and len(files_by_schema) == 1
                else _file_path_filter(group)
            ),
        )
        for columns, group in files_by_schema.items()
    ]


def _file_path_filter(files: Sequence[str]) -> Column:
    return regexp_replace("_metadata.file_path", ":/+", ":/").isin(
        [re.sub(":/+", ":/", file) for file in files]
    )


def _group_by_footer_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[list[str]]:
    """Group files by footer schema on the executors. A file Arrow can't open gets its own group for Spark to read."""

    def read_footer_schema(file: str) -> str:
        try:
            return pq.read_schema(file).to_string(
                show_field_metadata=False, show_schema_metadata=False
            )
        except (OSError, pa.ArrowException):
            return file

    def add_footer_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "footer", pa.array(map(read_footer_schema, batch["file"].to_pylist()))
            )

    files_df = create_local_dataframe(
        spark, ([file] for file in files), "file string"
    ).coalesce(len(files) // _FOOTERS_PER_TASK + 1)
    groups_df = (
        files_df.mapInArrow(add_footer_column, "file string, footer string")
        .groupBy("footer")
        .agg(collect_list("file"))
    )
    return sorted(sorted(group) for _, group in groups_df.collect())


def read_with_schema_alignment(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required_columns: Collection[str] = (),
    fallbacks: Mapping[str, Column] | None = None,
    include_files: Collection[str] | None = None,
) -> DataFrame:
    """Read files into one DataFrame, aligning each file's column casing and types with the declared schema.

    A column missing from a file is never filled with nulls. Its fallback expression is used if there is one.
    Otherwise, ``MissingColumnsError`` is raised if the column is in ``required_columns`` or absent from every file.
    Any other missing column fails only the queries that use it.
    """
    schema_groups = group_files_by_schema(spark, path, include_files) or [
        SchemaGroup(columns, [path], lit(False))
    ]
    available_columns = {
        name.lower() for group in schema_groups for name in group.columns
    }
    aligned_dfs = []
    for group in schema_groups:
        df = scan_declared_columns(spark, path, group.columns, columns).filter(
            group.selects
        )
        column_exprs = {**(fallbacks or {}), **cast_declared_columns(df, columns)}
        missing = [name for name in columns if name not in column_exprs]
        if fatal_missing := [
            name
            for name in missing
            if name in required_columns or name not in available_columns
        ]:
            raise MissingColumnsError(group.files[0], fatal_missing)
        for name in missing:
            column_exprs[name] = raise_error(
                str(MissingColumnsError(group.files[0], [name]))
            ).cast(columns[name])
        aligned_dfs.append(
            df.select(*(column_exprs[name] for name in columns)).toDF(*columns)
        )
    return reduce(DataFrame.union, aligned_dfs)
