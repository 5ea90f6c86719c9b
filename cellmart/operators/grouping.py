"""Helpers for grouping, selecting the latest rows per key and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation means each task shuffles only one row per key.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def get_latest_two_per_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key containing its two latest records by ``order_by``.

    The records are the structs ``latest`` and ``previous`` (null if there is only one). Spark also
    applies the row number limit before the shuffle, so each task shuffles at most two rows per key.
    """
    window = Window.partitionBy(key).orderBy(*(F.desc(column) for column in order_by))
    record = F.struct(*(column for column in df.columns if column != key))
    row_num = F.col("_place")
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter(row_num <= 2)
        .select(
            key,
            row_num,
            record.alias("latest"),
            F.lead(record).over(window).alias("previous"),
        )
        .filter(row_num == 1)
        .drop("_place")
    )


def explode_dimensions(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per ``dimension``, with the corresponding ``segment``.

    Grouping by both columns computes multiple breakdowns in one pass and one output table.
    """
    structs = [
        F.struct(F.lit(name).alias("dimension"), segment.alias("segment"))
        for name, segment in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))
