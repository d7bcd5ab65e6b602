"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which contains
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Null text is treated as empty, and empty input produces empty output.

Usage: python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import BytePairTokenizer
from encore.llm.corpus import read_table
from encore.llm.decontamination import drop_contaminated
from encore.llm.queries import training_labels
from encore.llm.simhash import drop_near_duplicates
from encore.llm.substring_dedup import drop_repeated_passages
from encore.llm.toxicity import ToxicityModel
from encore.session import get_session
from encore.workspace import (
    resolve_output_dir,
    publishing,
    eager_shuffle_cleanup,
    scratch_scope,
)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop rows predicted toxic. Predictions use only the text."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir, "toxic")).drop_toxic(
        docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents left empty by the removal are dropped, and ``n_chars`` is recomputed if present.
    """
    deduped = drop_repeated_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with the benchmark, regardless of id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with checksums of the ids and of the decoded text."""
    encoded = BytePairTokenizer(spark).round_trip(docs)
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order and return the final stage's output.

    Each stage's output is written as Parquet to ``output_dir/<stage name>`` and read back from there.
    ``output_dir`` defaults to a new directory on shared storage. Scratch tables are deleted after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_dir(spark, sf_dir, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark), eager_shuffle_cleanup(spark), publishing(
            spark, f"{output_root}/{name}"
        ) as staging_path:
            stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    run(get_session(), *sys.argv[1:])
