"""Train the model that prices streaming trips from their hour and distance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, isnull, trunc

from cabmeter.functions.draws import value_key
from cabmeter.models.fares import PRICE_SPEC, evaluate
from cabmeter.models.store import list_versions, save_model, save_version
from cabmeter.models.training import build_trainer
from cabmeter.operators.cleaning import STREAM_PROFILE, clean
from cabmeter.operators.features import PRICE_FIELDS, price_rows
from cabmeter.operators.parsing import route_trip_csv
from cabmeter.operators.sampling import SPLIT_COLUMN, TRAIN_FRACTION, with_split
from cabmeter.schemas import PICKUP
from cabmeter.sources.csv_files import read_csv_lines
from cabmeter.sources.files import child
from cabmeter.sources.reports import write_report
from cabmeter.sources.routed import OUTCOME, accepted
from cabmeter.sources.tables import write_table
from cabmeter.sources.trips import read_trips

PRICE_MODEL_SEED = 24
PARSED_LINES = "parsed_lines"

_LINE_KEYS = ("file_name", "line_no")


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = PRICE_MODEL_SEED,
    strict: bool = False,
) -> DataFrame:
    """Fit the price model on trip CSV files, save it, and return the valid rows with predictions.

    The CSV is parsed once and saved with the model as a table partitioned by outcome, including malformed lines.
    Trips with an unparseable pickup time are dropped, or fail the job if ``strict`` is set.
    """
    parsed_df = route_trip_csv(read_csv_lines(spark, csv_path), PRICE_FIELDS)
    trips = accepted(write_table(parsed_df, child(model_path, PARSED_LINES), [OUTCOME]))
    if strict and (
        invalid_row := clean(trips, STREAM_PROFILE).filter(isnull(PICKUP)).first()
    ):
        raise ValueError(
            f"Unreadable pickup time in {invalid_row.file_name}, line {invalid_row.line_no}"
        )
    df = with_split(price_rows(trips), value_key(_LINE_KEYS), train_share, seed)
    evaluation = evaluate(df, PRICE_SPEC)
    save_model(spark, evaluation.model, model_path, overwrite=True)
    write_report(spark, model_path, evaluation.report())
    return evaluation.model.transform(
        df.select(*_LINE_KEYS, *PRICE_SPEC.numbers, PRICE_SPEC.target, SPLIT_COLUMN)
    )


def publish_monthly_versions(
    spark: SparkSession, trips_path: str, versions_path: str
) -> list[date]:
    """Publish a model version for each monthly file that lacks one and return the new versions' effective months.

    Each version is trained on its own file and all earlier ones, and takes effect the following month.
    All versions share a single scan.
    """
    features_df = price_rows(read_trips(spark, trips_path, PRICE_FIELDS))
    trainer = build_trainer(
        features_df, PRICE_SPEC, part=add_months(trunc("file_month", "month"), 1)
    )
    published_months = list_versions(spark, versions_path)
    new_months = [month for month in trainer.parts if month not in published_months]
    for month in new_months:
        save_version(
            spark,
            trainer.fit([part for part in trainer.parts if part <= month]),
            versions_path,
            month,
        )
    return new_months
