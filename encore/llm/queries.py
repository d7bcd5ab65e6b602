"""Audit reports that run each operator on a directory's full ``documents`` table, with text replaced by checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import quality, toxicity
from encore.llm.bpe import BytePairTokenizer
from encore.llm.corpus import select_id_and_text, read_table
from encore.llm.decontamination import find_contamination
from encore.llm.katz import score_corpus
from encore.llm.language_id import LanguageIdentifier
from encore.llm.simhash import find_near_duplicate_groups
from encore.llm.substring_dedup import remove_repeated_passages
from encore.llm.suffix_dedup import remove_repeated_bytes


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold, based on the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``label``, excluding the 20% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5, 0))
    return labels.select("doc_id", F.col(column).alias("label"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained on 6/7 of the corpus."""
    held_out = is_held_out(7, 2)
    scores = score_corpus(
        read_table(spark, data_dir, "documents"), ~held_out
    ).withColumn("held_out", held_out)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using class-conditional Kneser-Ney models."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.fit(docs, training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(docs), toxicity.TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a k-nearest-neighbours vote over the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.QualityModel.fit(docs, training_labels(spark, data_dir, "quality"))
    return _to_predictions(model.score(docs), quality.QUALITY_THRESHOLD)


def language_predictions(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` column of 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    labels = docs.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    predictions = LanguageIdentifier.fit(docs, labels, ranks_path=ranks_path).predict(
        docs
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group's smallest id (Hamming distance <= 3 per edge)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_checksum = _sha256(F.array_join("item_ids", ",")).alias("items_sha256")
    return report.select(
        "doc_id", "n_words", "n_hit", n_items, items_checksum, "contaminated"
    )


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that also occur in a document with a smaller id."""
    deduplicated = remove_repeated_passages(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    deduplicated = remove_repeated_bytes(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded text."""
    tokenized = BytePairTokenizer(spark, ranks_path).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "score", predicted
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)
