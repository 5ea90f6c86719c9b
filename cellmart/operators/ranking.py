"""Distributed rank statistics for data too large to sort in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions.measures import safe_divide

# Pair counts grow quadratically with the row count and would overflow a bigint.
_PAIR_COUNT_TYPE = "decimal(38,0)"


def area_under_curve(
    df: DataFrame, group_col: str, score_col: str, label_col: str
) -> DataFrame:
    """Compute the exact area under the ROC curve per group, without materializing pairs.

    Returns the counts of ``positives``, ``negatives`` and positive-negative ``pairs``. A pair adds
    two to ``half_wins`` if its positive scores higher and one for a tie. Rows with a null score
    are excluded, and ``auc`` is null when there are no pairs.

    Scores are range-partitioned. Pairs are counted first within and then across partitions, so no
    task sorts a whole group.
    """
    score_counts_df = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn(
            "half_wins", F.col("positives").cast(_PAIR_COUNT_TYPE) * F.col("negatives")
        )
    )
    partitioned_df = score_counts_df.repartitionByRange(
        group_col, score_col
    ).withColumn("_range", F.spark_partition_id())
    totals_df = _merge_partial_rankings(
        _merge_partial_rankings(partitioned_df, [group_col, "_range"], score_col),
        [group_col],
        "_range",
    )
    pair_count = F.col("positives").cast(_PAIR_COUNT_TYPE) * F.col("negatives")
    return totals_df.withColumns(
        {"pairs": pair_count, "auc": safe_divide(F.col("half_wins"), pair_count * 2)}
    )


def _merge_partial_rankings(
    partials_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge disjoint partial rankings. Positives outrank all negatives in lower score ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.zeroifnull(F.sum("negatives").over(preceding_window)).cast(
        _PAIR_COUNT_TYPE
    )
    return (
        partials_df.withColumn(
            "half_wins", F.col("half_wins") + negatives_below * F.col("positives") * 2
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("positives", "negatives", "half_wins")
            )
        )
    )
