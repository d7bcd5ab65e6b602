"""Model evaluation metrics and prediction export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import LABEL
from encore.operators import metrics
from encore.operators.ordering import with_row_index
from encore.sources.csv import write_predictions
from encore.sources.tables import Tables
from encore.workspace import resolve_output_dir

# Fallback prediction for plays without a score.
DEFAULT_PROBABILITY = 0.5


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC on its holdout scores."""
    return metrics.roc_auc(
        _load_labelled_scores(spark, data_dir), ["model_name"], LABEL, "score"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting the scores, for monitoring large holdouts."""
    return metrics.approx_roc_auc(
        _load_labelled_scores(spark, data_dir), ["model_name"], LABEL, "score"
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean cross-entropy over its finite holdout probabilities or logits."""
    finite_scores = _load_labelled_scores(spark, data_dir).filter(
        F.abs("score") < float("inf")
    )
    return metrics.log_loss(
        finite_scores, ["model_name"], LABEL, "score", F.col("is_logit")
    )


def align_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file from unordered, incomplete scores, with one row per test id, sorted by id."""
    tables = Tables(spark, data_dir)
    scores = (
        tables["test_plays"]
        .select("id")
        .join(tables["test_scores"].distinct(), "id", "left")
    )
    predictions = with_row_index(scores, ["id"], "line_no").selectExpr(
        "id",
        "line_no",
        f"coalesce(target, {DEFAULT_PROBABILITY}d) AS target",
        "target IS NOT NULL AS scored",
    )
    write_predictions(
        predictions,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/predictions",
        score="target",
    )
    return predictions


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, non-null holdout scores and join their labels, dropping scores with no matching play."""
    tables = Tables(spark, data_dir)
    scores = tables["holdout_scores"].filter("score IS NOT NULL").distinct()
    return scores.join(tables["train_plays"].select("row_no", LABEL), "row_no")
