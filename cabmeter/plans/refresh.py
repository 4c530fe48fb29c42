"""Daily retraining job for the fare model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.fares import FARE_SPEC
from cabmeter.models.store import load_model, read_penalty
from cabmeter.operators.cleaning import MODEL_PROFILE, CleaningProfile
from cabmeter.operators.sampling import TEST, TRAIN
from cabmeter.plans import fare_model
from cabmeter.sources.files import child, read_json, write_json
from cabmeter.sources.reports import REPORT_FILE
from cabmeter.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshPaths:
    """Output paths for the refresh stages."""

    root: str

    @property
    def sets(self) -> str:
        return child(self.root, "sets")

    @property
    def record(self) -> str:
        return child(self.root, "parameters.csv")

    @property
    def model(self) -> str:
        return child(self.root, "model")

    @property
    def progress(self) -> str:
        return child(self.root, "progress.json")


def refresh(
    spark: SparkSession,
    trips_path: str,
    output: str,
    run_id: str,
    profile: CleaningProfile = MODEL_PROFILE,
) -> DataFrame:
    """Run prepare, tune and train in order, and return a one-row summary of row counts, hyperparameters and metrics.

    A stage failure aborts the run. Rerunning with the same ``run_id`` (e.g. the run date) resumes from the failed
    stage. A different ID, input path or profile starts a new run, which overwrites all previous outputs.
    """
    paths = RefreshPaths(output)
    stages = {
        "prepare": lambda: fare_model.prepare(spark, trips_path, paths.sets, profile),
        "tune": lambda: fare_model.tune(spark, paths.sets, paths.record),
        "train": lambda: fare_model.train(spark, paths.sets, paths.model, paths.record),
    }
    run_config = {"id": run_id, "trips": trips_path, "rules": profile.describe()}
    progress = read_json(spark, paths.progress)
    if progress is None or progress["run"] != run_config:
        progress = {"run": run_config, "finished": []}
        write_json(spark, paths.progress, progress)
    for name, run_stage in stages.items():
        if name in progress["finished"]:
            log.info("Run %s has already finished its stage %s", run_id, name)
            continue
        run_stage()
        progress["finished"].append(name)
        write_json(spark, paths.progress, progress)
    return _build_refresh_summary(spark, paths)


def _build_refresh_summary(spark: SparkSession, paths: RefreshPaths) -> DataFrame:
    penalty = load_model(
        spark, paths.model, FARE_SPEC, read_penalty(spark, paths.record)
    ).penalty
    report = read_json(spark, child(paths.model, REPORT_FILE))
    train_metrics = report[TRAIN]
    test_metrics = report[TEST]
    columns = {
        "model_rows bigint": train_metrics["rows"] + test_metrics["rows"],
        "train_rows bigint": train_metrics["rows"],
        "test_rows bigint": test_metrics["rows"],
        "alpha double": penalty.alpha,
        "reg_param double": penalty.reg_param,
        "train_rmse double": train_metrics["rmse"],
        "train_r2 double": train_metrics["r2"],
        "test_rmse double": test_metrics["rmse"],
        "test_r2 double": test_metrics["r2"],
    }
    return create_local_dataframe(spark, [list(columns.values())], ", ".join(columns))
