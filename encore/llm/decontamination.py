"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import (
    select_id_and_text,
    lower_ascii,
    stored,
    unique_column_name,
    text_or_empty,
)
from encore.llm.spans import merge_spans

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words fall within benchmark matches.
WORDS_PER_HIT = 20

# Maximum size of the benchmark windows in one broadcast. Larger benchmarks require multiple corpus scans.
BROADCAST_THRESHOLD_BYTES = 128 << 20

# All non-alphanumeric ASCII characters are word separators.
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_DOCUMENT_KEY = ("doc_id", "text_hash", "n_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Matching ignores ASCII case and punctuation. Each item is split into sliding windows of ``window`` words;
    a shorter item forms a single window. The window hashes are broadcast, every position of every document
    is probed, and each hash match is verified against the actual words. Only matches are shuffled.

    Returns one row per distinct id (possibly null) and text, with ``doc_id``, ``text_hash``, ``n_words``,
    ``spans`` (merged word ranges), ``n_hit`` (words in those spans), ``item_ids`` (sorted strings) and
    ``contaminated``. Null or empty text has no words and is never contaminated. Items with a null id
    still match but are omitted from ``item_ids``.
    """
    windows = stored(_build_benchmark_windows(benchmark, window)).rows
    row_bytes = (
        F.octet_length("phrase")
        + F.octet_length(F.concat_ws(" ", "item_ids"))
        + 16 * F.size("item_ids")
        + 96
    )
    num_shards = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // broadcast_bytes + 1
    shards = (
        windows.filter(F.pmod("hash", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    matches = reduce(
        DataFrame.union,
        [stored(_find_window_matches(docs, shard)).rows for shard in shards],
    )

    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    report = merge_spans(matches, _DOCUMENT_KEY, item_ids).withColumn("n_hit", n_hit)
    return report.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {WORDS_PER_HIT} * n_hit >= n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    flagged = stored(
        find_contamination(docs, benchmark, window)
        .filter("contaminated")
        .select("doc_id", "text_hash")
    ).rows
    return docs.join(
        flagged,
        _document_join_condition(docs, flagged["doc_id"], flagged["text_hash"]),
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove words that match the benchmark, and their trailing separators, from ``text``. All rows are kept."""
    temp_col = unique_column_name()
    report = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    matches = stored(
        report.select(F.struct("doc_id", "text_hash", "spans").alias(temp_col))
    ).rows
    spans = matches[temp_col].spans

    def is_outside_spans(_: Column, position: Column) -> Column:
        return ~F.exists(
            spans, lambda span: (span.start <= position) & (position < span.end)
        )

    words = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*"), 0
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATOR_RANGES}]*", 0),
        F.array_join(F.filter(words, is_outside_spans), ""),
    )
    joined = docs.join(
        matches,
        _document_join_condition(
            docs, matches[temp_col].doc_id, matches[temp_col].text_hash
        ),
        "left",
    )
    return joined.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(clean_text)
    ).drop(temp_col)


def _document_join_condition(
    docs: DataFrame, doc_id: Column, text_hash: Column
) -> Column:
    return docs["doc_id"].eqNullSafe(doc_id) & (
        F.xxhash64(text_or_empty()) == text_hash
    )


def _normalized_words() -> Column:
    return F.array_remove(
        F.split(lower_ascii(text_or_empty()), f"[{_SEPARATOR_RANGES}]+"), ""
    ).alias("words")


def _window_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window, with its phrase, hash, first word, word count and item ids."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _normalized_words()
    )
    length = F.least(F.size("words"), F.lit(window)).alias("length")
    positions = items.select("*", length, F.posexplode("words").alias("start", "word"))
    windows = positions.filter(
        F.col("start") + F.col("length") <= F.size("words")
    ).withColumn("phrase", _window_text())
    distinct_windows = windows.groupBy("phrase", "word", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return distinct_windows.withColumn("hash", F.xxhash64("phrase"))


def _find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the verified window matches. Every document gets at least one row, possibly with a null span."""
    tokenized = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _normalized_words()
    )
    n_words = F.size("words").cast("long").alias("n_words")
    positions = tokenized.select(
        "*", n_words, F.posexplode_outer("words").alias("start", "word")
    )
    # Prefilter on the first word: only hash n-grams whose length matches a window starting with that word.
    probes = positions.join(
        F.broadcast(windows.select("word", "length").distinct()), "word", "left"
    )
    probes = probes.filter(F.isnotnull("length") | (F.coalesce("start", F.lit(0)) == 0))
    probes = probes.select(
        *_DOCUMENT_KEY, "start", "length", _window_text().alias("seen")
    )
    window_hashes = F.broadcast(windows.select("hash", "phrase", "item_ids"))
    is_match = F.coalesce(F.col("phrase") == F.col("seen"), F.lit(False))
    match_columns = {
        "start": F.col("start"),
        "end": F.col("start") + F.col("length"),
        "item_ids": F.col("item_ids"),
    }
    return (
        probes.join(window_hashes, F.xxhash64("seen") == F.col("hash"), "left")
        .filter(is_match | (F.coalesce("start", F.lit(0)) == 0))
        .select(
            *_DOCUMENT_KEY,
            *[
                F.when(is_match, value).alias(name)
                for name, value in match_columns.items()
            ],
        )
    )
