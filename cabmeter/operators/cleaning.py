"""Cleaning profiles: validation rules that filter trips for reports and models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cabmeter.functions.times import midnight
from cabmeter.schemas import PICKUP

DEFAULT_YEAR = 2021


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def year_span(year: int) -> tuple[date, date]:
    """Return a year's start date (inclusive) and end date (exclusive)."""
    return date(year, 1, 1), date(year + 1, 1, 1)


@dataclass(frozen=True)
class Bounds:
    """Exclusive bounds for a numeric value. The lower bound, ``above``, is optional."""

    below: float
    above: float | None = None

    def __str__(self) -> str:
        return (
            f"below {self.below:g}"
            if self.above is None
            else f"between {self.above:g} and {self.below:g}"
        )

    def hold_for(self, column: str) -> Column:
        value = col(column)
        return (
            value < self.below
            if self.above is None
            else (value > self.above) & (value < self.below)
        )


@dataclass(frozen=True)
class CleaningRule:
    """A named validation condition on a single column."""

    name: str
    column: str
    condition: Column

    @property
    def passed(self) -> Column:
        """The null-safe condition: a null value fails the rule."""
        return self.condition.eqNullSafe(True)


@dataclass(frozen=True)
class CleaningProfile:
    """Bounds for valid trips. Create variants with ``dataclasses.replace``, for example for another year."""

    name: str
    amount: Bounds
    distance: Bounds
    passengers: Bounds | None = None
    year: int | None = None

    def describe(self) -> str:
        """Return a readable description of the bounds. Equal bounds produce the same string."""
        return f"amount {self.amount}, distance {self.distance}, passengers {self.passengers}, year {self.year}"

    def rules(self) -> list[CleaningRule]:
        rule_specs = [
            ("amount", "total_amount", self.amount),
            ("distance", "trip_distance", self.distance),
            ("passengers", "passenger_count", self.passengers),
        ]
        rules = [
            CleaningRule(name, column, bounds.hold_for(column))
            for name, column, bounds in rule_specs
            if bounds
        ]
        if self.year is not None:
            start, end = map(midnight, year_span(self.year))
            rules.append(
                CleaningRule(
                    "year", PICKUP, (col(PICKUP) >= start) & (col(PICKUP) < end)
                )
            )
        return rules

    def condition(self) -> Column:
        """Combine all rules into one filter, using plain comparisons to allow predicate pushdown."""
        return all_of(rule.condition for rule in self.rules())


# Profiles for the usage analysis, the distance-only model, the full fare model and the streaming price model.
# Their bounds differ intentionally, so they are defined separately.
ANALYSIS_PROFILE = CleaningProfile(
    "analysis", Bounds(1000, above=0), Bounds(100), Bounds(5), DEFAULT_YEAR
)
DISTANCE_PROFILE = CleaningProfile(
    "distance", Bounds(5000, above=0), Bounds(500), Bounds(5), DEFAULT_YEAR
)
MODEL_PROFILE = CleaningProfile(
    "model", Bounds(5000, above=0), Bounds(500, above=0), Bounds(4), DEFAULT_YEAR
)
STREAM_PROFILE = CleaningProfile("stream", Bounds(20), Bounds(100))
PROFILES = (ANALYSIS_PROFILE, DISTANCE_PROFILE, MODEL_PROFILE, STREAM_PROFILE)


def clean(trips: DataFrame, profile: CleaningProfile = ANALYSIS_PROFILE) -> DataFrame:
    """Return the trips that pass every rule of a profile. Also supports streaming DataFrames."""
    return trips.filter(profile.condition())


def failed_rules(profile: CleaningProfile) -> Column:
    """Return the comma-separated names of the rules a trip fails, or an empty string for a valid trip."""
    return concat_ws(",", *(when(~rule.passed, rule.name) for rule in profile.rules()))


def audit_rules(
    trips: DataFrame, profiles: Sequence[CleaningProfile] = PROFILES
) -> DataFrame:
    """Count failures per profile and rule in one scan: in total, due to nulls, and where no other rule fails."""
    entries = []
    for profile in profiles:
        rules = profile.rules()
        for rule in rules:
            others_passed = all_of(
                other.condition for other in rules if other is not rule
            )
            entries.append(
                struct(
                    lit(profile.name).alias("profile"),
                    lit(rule.name).alias("rule_name"),
                    count_if(~rule.passed).alias("failed"),
                    count_if(isnull(rule.column)).alias("failed_null"),
                    count_if(~rule.passed & others_passed).alias("failed_alone"),
                    count_if(
                        all_of(profile_rule.condition for profile_rule in rules)
                    ).alias("kept"),
                )
            )
    return trips.agg(array(*entries).alias("entries")).select(inline("entries"))
