"""Output folder handling and score writers for training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import LABEL, PLAY_KEY
from encore.sources.csv import write_predictions
from encore.sources.parquet import write_parquet
from encore.sources.tables import Tables
from encore.workspace import resolve_output_dir, require_path_absent

SCORED_PLAY_COLUMNS = (*PLAY_KEY, LABEL, "is_val")


def resolve_training_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Resolve a training job's output folder, failing fast before training if it holds another run's output."""
    training_dir = resolve_output_dir(spark, data_dir, output_dir)
    for name in ("model", "scores"):
        require_path_absent(spark, f"{training_dir}/{name}")
    if output_dir:
        Tables(spark, data_dir).claim(training_dir)
    return training_dir


def publish_scores(
    scored_df: DataFrame, output_dir: str, score_col: str = "score"
) -> DataFrame:
    """Write the scores of all plays and the prediction file for the test plays, and return the scores."""
    scores = write_parquet(scored_df, f"{output_dir}/scores")
    write_predictions(
        scores.filter("is_train = 0"), f"{output_dir}/predictions", "row_id", score_col
    )
    return scores


def publish_test_scores(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Write scores keyed by test id and their prediction file, and return the scores."""
    scores = write_parquet(scored_df, f"{output_dir}/scores")
    write_predictions(scores, f"{output_dir}/predictions")
    return scores
