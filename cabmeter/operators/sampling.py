"""Seeded train/test splits, sampling and fold assignment. All are row-wise, with no shuffle, sort or second scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cabmeter.functions.draws import uniform, value_key
from cabmeter.schemas import RECORD_KEY, RIDE_KEY_COLUMNS

SPLIT_COLUMN = "split"
TRAIN = "train"
TEST = "test"

SEED = 1
TRAIN_FRACTION = 0.8
SAMPLE_FRACTION = 0.1


def record_key() -> Column:
    """Return the per-record key of trips read using ``with_row_key``, so duplicates are sampled independently."""
    return col(RECORD_KEY)


def ride_key() -> Column:
    """Return a per-ride key, so a ride's duplicates and reversals are sampled together, even across files."""
    return value_key(RIDE_KEY_COLUMNS)


def with_split(
    df: DataFrame, key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning each key to ``train`` with probability ``train_fraction`` and otherwise to ``test``."""
    return df.withColumn(
        SPLIT_COLUMN,
        when(uniform(key, seed, SPLIT_COLUMN) < train_fraction, TRAIN).otherwise(TEST),
    )


def sample(
    df: DataFrame, key: Column, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample by key, keeping all of a key's rows with probability ``fraction``."""
    return df.filter(uniform(key, seed, "sample") < fraction)


def fold_number(key: Column, num_folds: int, seed: int = SEED) -> Column:
    """Assign each key a random fold from 0 to ``num_folds`` - 1."""
    return (uniform(key, seed, "fold") * num_folds).cast("int")
