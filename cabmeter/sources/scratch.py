"""Scratch space on shared storage, so intermediate data survives executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from cabmeter.sources.files import ManagedFolder, child
from cabmeter.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        shared_folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return shared_folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is removed when the application exits.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    folder = create_temp_folder(spark, purpose)
    folder.remove_at_exit()
    return folder.path


def create_temp_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Like ``create_scratch_folder``, but return a context manager that removes the folder on exit."""
    return ManagedFolder(spark, _get_scratch_root(spark), f"cabmeter-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to avoid recomputing it on each use."""
    return write_table(
        rows,
        child(create_scratch_folder(rows.sparkSession, purpose), "rows"),
        overwrite=False,
    )
