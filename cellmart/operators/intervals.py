"""Date intervals with inclusive ``start_date`` and ``end_date``. A null end means open-ended."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions.dates import not_ended


def covers(day: date | Column) -> Column:
    """Return a predicate that is true when the row's interval contains ``day``."""
    return (F.col("start_date") <= day) & not_ended(F.col("end_date"), day)


def is_valid_interval() -> Column:
    """Return a predicate that is true unless the interval ends before it starts."""
    return not_ended(F.col("end_date"), F.col("start_date"))


def expand_to_days(
    intervals: DataFrame, days: Sequence[date], date_col: str
) -> DataFrame:
    """Explode each interval into one row per date it covers in ``days``, stored in ``date_col``."""
    date_array = F.array(*(F.lit(day) for day in days)).cast("array<date>")
    return intervals.withColumn(date_col, F.explode(date_array)).filter(
        covers(F.col(date_col))
    )


def compute_coverage(intervals: DataFrame, *keys: str) -> DataFrame:
    """Split each key's timeline into date ranges with a constant number of active intervals.

    Returns the keys, ``start_date``, ``end_date`` and the active count as ``level``. A sweep line
    avoids a self-join: each interval emits +1 on its start date and -1 the day after its end date.
    Deltas are aggregated by day first, so each window partition has at most one row per day.
    """
    deltas = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step")),
    )
    daily_deltas = (
        intervals.filter(is_valid_interval())
        .select(*keys, F.inline(deltas))
        .filter(F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        *keys,
        F.col("day").alias("start_date"),
        F.date_sub(F.lead("day").over(day_window), 1).alias("end_date"),
        F.sum("step").over(cumulative_window).alias("level"),
    )
