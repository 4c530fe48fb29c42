"""Streaming surge pricing based on demand and supply.

The preceding weeks provide an hourly baseline of pickups (demand) and dropoffs (supply) for each zone. The forecast
scales that baseline by the last hour's ratio of observed to expected traffic, both citywide and in the zone. The
model's price rises when forecast demand exceeds supply and falls in the opposite case, within fixed bounds.

The job maintains two tables. Trips are append-only and carry their base price. The small ``market`` table holds the
multiplier for each zone and hour, including upcoming hours, and each micro-batch recomputes the dates it affects.
A trip's price is its base price times the multiplier, so it doesn't depend on how messages were split into batches.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when, zeroifnull

from cabmeter.functions.numbers import clamp
from cabmeter.functions.times import slot_start
from cabmeter.models.demand import MARKET_KEYS, hourly_traffic
from cabmeter.models.fares import PRICE_SPEC
from cabmeter.models.linear import LinearModel
from cabmeter.operators.features import with_trip_hour
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.routes import ROUTE_KEYS
from cabmeter.operators.zones import PICKUP_ZONE, join_zone_attribute
from cabmeter.plans.demand_pattern import compute_baseline_traffic
from cabmeter.schemas import MESSAGES_SCHEMA, PICKUP
from cabmeter.sources.files import child
from cabmeter.sources.routed import accepted, route_rows
from cabmeter.sources.snapshots import get_partition_names, read_snapshot
from cabmeter.sources.trips import read_zones
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.pricing import validate_messages, make_model_transform
from cabmeter.streaming.sinks import BatchSink, merge_batch_idempotently
from cabmeter.streaming.zone_demand import FRESH, timeliness

MARKET_TABLE = "market"

_REPORTED_COLUMNS = ("reported_pickups", "reported_dropoffs")
_MARKET_DEFAULTS = {"forecast_demand": 0.0, "forecast_supply": 0.0, "multiplier": 1.0}


@dataclass(frozen=True)
class SurgePolicy:
    """Parameters that control how strongly prices respond to demand and supply.

    The multiplier is the demand-to-supply ratio raised to ``sensitivity``. ``inertia`` is a smoothing count added to
    both sides so that a few trips in a low-volume zone barely affect the price. ``evidence`` is the prior strength:
    the number of reported trips at which the last hour has the same weight as the baseline.
    """

    sensitivity: float = 0.5
    inertia: float = 5.0
    lowest: float = 0.8
    highest: float = 2.0
    evidence: float = 100.0

    def __post_init__(self) -> None:
        if not (
            self.inertia > 0
            and self.evidence > 0
            and 0 < self.lowest <= 1 <= self.highest
        ):
            raise ValueError(
                f"inertia and evidence must be positive, and the limits lie on both sides of 1: {self}"
            )

    def forecast(self, metric: str) -> Column:
        """Forecast ``pickups`` or ``dropoffs`` for each zone and market hour."""
        baseline, expected, reported = map(
            zeroifnull,
            (f"usual_{metric}", f"usual_reported_{metric}", f"reported_{metric}"),
        )
        hour_window = Window.partitionBy("market_hour")
        city_factor = (F.sum(reported).over(hour_window) + self.evidence) / (
            F.sum(expected).over(hour_window) + self.evidence
        )
        return (
            baseline
            * city_factor
            * (reported + self.evidence)
            / (expected * city_factor + self.evidence)
        )

    def multiplier(self, demand: Column, supply: Column) -> Column:
        """Return the surge multiplier for the base price, clamped to the policy's bounds."""
        demand_supply_ratio = (demand + self.inertia) / (supply + self.inertia)
        return clamp(demand_supply_ratio**self.sensitivity, self.lowest, self.highest)


def base_prices(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``base_price`` and route the messages. Fresh messages, even unpriceable ones, also populate ``traffic``."""
    priced = model.transform(
        with_trip_hour(validate_messages(messages, ROUTE_KEYS)), "base_price"
    )
    traffic = when(timeliness() == FRESH, struct(PICKUP, *ROUTE_KEYS, "sent_at")).alias(
        "traffic"
    )
    return route_rows(
        priced,
        ["message_id", "pickup_ts", "pulocationid", "trip_distance", "base_price"],
        MESSAGES_SCHEMA,
        traffic,
    )


def _compute_surge_multipliers(
    reports: DataFrame, history_path: str, policy: SurgePolicy
) -> DataFrame:
    """Compute full-day forecasts and multipliers for every date in ``reports``."""
    days = map(
        date.fromisoformat,
        get_partition_names(
            reports.filter("year(market_hour) < 10000"), to_date("market_hour")
        ),
    )
    return (
        reports.groupBy(*MARKET_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _REPORTED_COLUMNS))
        .join(
            compute_baseline_traffic(reports.sparkSession, history_path, days),
            MARKET_KEYS,
            "full",
        )
        .withColumns(
            {
                "forecast_demand": policy.forecast("pickups"),
                "forecast_supply": policy.forecast("dropoffs"),
            }
        )
        .withColumn(
            "multiplier",
            policy.multiplier(col("forecast_demand"), col("forecast_supply")),
        )
        .fillna(0)
    )


def surge_job(
    folder: str, model_path: str, history_path: str, policy: SurgePolicy | None = None
) -> StreamJob:
    """Build a job that computes base prices and updates surge multipliers from historical and live traffic."""
    compute_multipliers = partial(
        _compute_surge_multipliers,
        history_path=history_path,
        policy=policy or SurgePolicy(),
    )

    def update_market(written_rows: DataFrame, batch_id: int) -> None:
        reports = hourly_traffic(
            written_rows.select("traffic.*"), ended_at="sent_at"
        ).select(*MARKET_KEYS, *_REPORTED_COLUMNS)
        merge_batch_idempotently(
            reports,
            batch_id,
            to_date("market_hour"),
            compute_multipliers,
            child(folder, MARKET_TABLE),
        )

    return StreamJob(
        make_model_transform(base_prices, model_path, PRICE_SPEC),
        BatchSink(folder, then=update_market),
    )


def adjusted_prices(spark: SparkSession, folder: str, zones_path: str) -> DataFrame:
    """Return the trips processed by a surge job, with their forecasts, multiplier and ``adjusted_price``.

    Trips that are stale, future-dated or in a zone without history keep their base price.
    """
    trips = accepted(BatchSink(folder).read(spark)).withColumns(
        {
            "market_hour": slot_start(col("pickup_ts"), 60),
            "locationid": col("traffic.pulocationid"),
        }
    )
    market = read_snapshot(spark, child(folder, MARKET_TABLE)).rows.select(
        *MARKET_KEYS, *_MARKET_DEFAULTS
    )
    trips_with_zone = join_zone_attribute(
        trips, read_zones(spark, zones_path), "zone", PICKUP_ZONE
    )
    return (
        trips_with_zone.join(broadcast_if_small(market), MARKET_KEYS, "left")
        .fillna(_MARKET_DEFAULTS)
        .select(
            *(
                "message_id",
                "pickup_ts",
                "pulocationid",
                "pickup_zone",
                "trip_distance",
                "base_price",
                *_MARKET_DEFAULTS,
            ),
            (col("base_price") * col("multiplier")).alias("adjusted_price"),
        )
    )
