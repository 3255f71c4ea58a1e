"""Small tables with a checked size bound.

Statistics tables (cells, providers, channels, thresholds) have a size fixed by
the configuration, not by the data: at most routes x 8 windows cells, and so on.
They are aggregated on the executors (partial aggregation, a tiny shuffle),
collected with a checked bound, and handed back as local relations that Spark
broadcasts into the next scan of the facts. Collecting them also cuts their
lineage, so the facts are not rescanned to rebuild them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession


class TooLarge(ValueError):
    """A table expected to be small exceeds its bound."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect at most ``max_rows`` rows; raise when the table is larger."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what}: more than {max_rows} rows")
    return rows


def local_table(spark: SparkSession, df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """The rows of a small table as a local relation (size checked)."""
    return spark.createDataFrame(collect_bounded(df, max_rows, what), df.schema)
