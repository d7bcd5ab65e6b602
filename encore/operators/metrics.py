"""Binary classification metrics per group: ROC AUC and log loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.cleaning import ColumnOrName, as_column

MIN_PROBABILITY = 1e-15

# Each class is summarised by this many quantiles, with a relative rank error of 1 / SKETCH_ACCURACY.
# This bounds the AUC error at 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY = 0.0014.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 5_000


def sigmoid(logit: ColumnOrName) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + F.exp(-as_column(logit)))


def logit_loss(logit: Column) -> Column:
    """Compute the log loss of a logit for a positive label, in a form that is numerically stable for large logits."""
    return F.greatest(-logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))


def log_loss(
    df: DataFrame, group_cols: Sequence[str], label: str, score: str, is_logit: Column
) -> DataFrame:
    """Compute n_scored and logloss, the mean cross-entropy of probabilities or logits, per group."""
    is_positive = F.col(label) == 1
    score_col = F.col(score)
    probability = F.when(is_positive, score_col).otherwise(1 - score_col)
    clipped = F.least(F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1.0))
    loss = F.when(
        is_logit, logit_loss(F.when(is_positive, score_col).otherwise(-score_col))
    ).otherwise(-F.log(clipped))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_scored"), F.avg(loss).alias("logloss")
    )


def roc_auc(
    df: DataFrame, group_cols: Sequence[str], label: str, score: str
) -> DataFrame:
    """Compute n_positive, n_negative and exact auc per group. Ties count as half; auc is null for a single class."""
    return _count_concordant_pairs(df, group_cols, label, score).drop("loss")


def evaluate_logits(
    df: DataFrame, group_cols: Sequence[str], label: str, logit: str
) -> DataFrame:
    """Compute n_plays, logloss and exact auc per group in a single pass over a model's logits."""
    metrics = _count_concordant_pairs(df, group_cols, label, logit).withColumn(
        "n_plays", F.expr("n_positive + n_negative")
    )
    return metrics.selectExpr(
        *group_cols, "n_plays", "loss / n_plays AS logloss", "auc"
    )


def _count_concordant_pairs(
    df: DataFrame, group_cols: Sequence[str], label: str, score: str
) -> DataFrame:
    """Compute AUC by counting (positive, negative) pairs where the positive scores higher, without a cross join.

    Distinct scores are range-partitioned, so even a single large group is distributed across the cluster. A
    positive outranks the lower-scored negatives in its partition and all negatives in earlier partitions.
    """
    score_counts = df.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        F.sum(label).alias("_pos"), (F.count("*") - F.sum(label)).alias("_neg")
    )
    partitioned = score_counts.repartitionByRange(*group_cols, "_score").withColumn(
        "_range", F.spark_partition_id()
    )
    cumulative_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy("_score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    score_col = F.col("_score")
    partition_totals = (
        partitioned.withColumn("_up_to", F.sum("_neg").over(cumulative_window))
        .groupBy("_range", *group_cols)
        .agg(
            F.expr("sum(_pos * (_up_to - _neg / 2)) AS _wins"),
            F.sum(
                F.col("_pos") * logit_loss(score_col)
                + F.col("_neg") * logit_loss(-score_col)
            ).alias("_loss"),
            F.expr("sum(_pos) AS _pos"),
            F.expr("sum(_neg) AS _neg"),
        )
    )
    return (
        partition_totals.withColumn(
            "_up_to",
            F.sum("_neg").over(Window.partitionBy(*group_cols).orderBy("_range")),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(_pos) AS n_positive"),
            F.expr("sum(_neg) AS n_negative"),
            F.expr(
                "try_divide(sum(_wins + double(_pos) * (_up_to - _neg)), double(sum(_pos)) * sum(_neg)) AS auc"
            ),
            F.expr("sum(_loss) AS loss"),
        )
    )


def approx_roc_auc(
    df: DataFrame, group_cols: Sequence[str], label: str, score: str
) -> DataFrame:
    """Compute n_scored and approx_auc per group from a quantile sketch of each class.

    Only the sketches are shuffled. Quantiles adapt to the distribution, so the estimate is robust to outliers and ties.
    """
    quantile_levels = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}d" for i in range(SKETCH_POINTS)
    )
    sketches = df.groupBy(*group_cols, F.col(label).alias("_label")).agg(
        F.count("*").alias("_rows"),
        F.percentile_approx(
            score, F.expr(f"array({quantile_levels})"), SKETCH_ACCURACY
        ).alias("_points"),
    )
    quantiles = sketches.selectExpr(
        *group_cols, "_label", "_rows", "explode(_points) AS _score"
    )
    negative_count = F.sum(1 - F.col("_label"))
    cumulative_negatives = negative_count.over(
        Window.partitionBy(*group_cols).orderBy("_score")
    )
    tied_negatives = negative_count.over(Window.partitionBy(*group_cols, "_score"))
    return (
        quantiles.withColumn(
            "_wins", F.col("_label") * (cumulative_negatives - tied_negatives / 2)
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(_rows) div {SKETCH_POINTS} AS n_scored"),
            F.expr(
                "try_divide(sum(_wins), sum(_label) * sum(1 - _label)) AS approx_auc"
            ),
        )
    )
