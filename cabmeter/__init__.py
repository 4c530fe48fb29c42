"""Taxi trip analytics, fare models and live pricing on Apache Spark.

Each layer depends only on the layers listed before it:

- ``functions``: column expressions.
- ``sources``: readers and writers.
- ``operators``: DataFrame transformations.
- ``models``: training, tuning, persistence and scoring of linear models.
- ``plans``: batch jobs that read from and write to storage.
- ``streaming``: streaming jobs on the live feed.
- ``queries``: named queries over a directory of tables.
- ``cli``: the command-line interface.

The optional subpackage ``llm`` prepares text corpora. No other layer depends on it.
"""

__version__ = "0.1.0"
