"""Job metrics reports, written alongside the output tables."""

import json
import logging

from pyspark.sql import SparkSession

from cabmeter.sources.files import child, write_json

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"
TEST_PREDICTIONS = "test_predictions"


def write_report(spark: SparkSession, folder: str, report: dict) -> None:
    """Write a job's metrics to its output folder as JSON and log them."""
    write_json(spark, child(folder, REPORT_FILE), report)
    log.info("Report for %s: %s", folder, json.dumps(report))
