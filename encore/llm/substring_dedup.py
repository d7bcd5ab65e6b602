"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import (
    select_docs_with_id,
    stored,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from encore.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Shards,
    deduplicate_records,
    read_shuffle_blocks,
)
from encore.llm.spans import (
    SPAN_SCHEMA,
    flatten_spans,
    merge_adjacent_ranges,
    merge_spans,
    with_spans,
)
from encore.llm.texts import (
    MEGABYTE,
    Texts,
    sizes_to_offsets,
    iter_chunks,
    group_indices,
    apply_per_group,
    mix64,
    make_text_udf,
)

WINDOW_WORDS = 50
TEXT_BYTES_PER_SHARD = 4 * MEGABYTE

# Base of the polynomial hash. It must be odd to be invertible modulo 2^64.
_HASH_BASE = 0xD1342543DE82EF95


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from ``text``.

    Adds ``n_words`` (the count before removal) and ``n_removed``. Each passage is removed along with its
    trailing whitespace; all other whitespace is preserved. Returns one row per input row. Null texts stay
    null, and rows with a null id are left unchanged.
    """
    result_col = unique_column_name()
    return with_struct_fields(
        _with_dedup_result(docs, window, result_col), F.col(result_col)
    ).drop(result_col)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but add no columns and drop rows whose words are all removed."""
    result_col = unique_column_name()
    filtered = _with_dedup_result(docs, window, result_col).filter(
        f"{result_col}.n_removed < greatest({result_col}.n_words, 1)"
    )
    return filtered.withColumn("text", F.col(result_col)["text"]).drop(result_col)


def find_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the maximal word ranges covered by windows that also occur under a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Documents with no such window
    are omitted, including empty or short ones, those with a null id, and those with only internal repeats.
    Rows that share an id are treated as one document.

    Each task deduplicates locally and shuffles a window's hash only for the smallest id that contains it,
    so even a passage in a third of the corpus does not skew a shard. One hash selects the shard and a second
    is compared within it, giving a false positive rate of about 1e-13 per window at any corpus size.
    """
    texts = select_docs_with_id(docs)
    shards = Shards.holding(text_bytes(texts), text_per_shard)
    hash_blocks = texts.mapInArrow(
        partial(_emit_window_hashes, shards, window, text_per_shard),
        SHUFFLE_BLOCK_SCHEMA,
    )
    range_blocks = apply_per_group(
        shards.deliver(hash_blocks),
        partial(_find_repeated_windows, shards, window),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return stored(
        merge_spans(
            apply_per_group(shards.deliver(range_blocks), _merge_ranges, SPAN_SCHEMA)
        )
    ).rows


def rolling_hashes(values: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of the ``window`` values at each start, in O(1) per window."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return (
        (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _with_dedup_result(docs: DataFrame, window: int, output_col: str) -> DataFrame:
    annotated = with_spans(docs, find_repeated_passages(docs, window), output_col)
    # Marked nondeterministic so that a downstream filter on the counts does not make Spark evaluate the UDF twice.
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return annotated.withColumn(
        output_col, remove_spans_udf(annotated["text"].cast("string"), output_col)
    )


def _emit_window_hashes(
    shards: Shards, window: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle blocks of (hash, doc_id, start, end) records. ``end`` is 0 unless the range is a known duplicate."""
    for batch in iter_chunks(batches, size):
        texts = Texts.of(batch["text"])
        words = texts.words()
        row, start = group_indices(np.maximum(words.counts - window + 1, 0))
        first_word = sizes_to_offsets(words.counts)[row] + start
        doc_ids = batch["doc_id"].to_numpy()[row]
        word_hashes = texts.hashes(words.starts, words.ends)
        hashes = rolling_hashes(word_hashes, first_word, window)

        is_duplicate = _occurs_in_earlier_doc(hashes, doc_ids)
        duplicate_ranges = np.vstack(
            merge_adjacent_ranges(
                doc_ids[is_duplicate], start[is_duplicate], start[is_duplicate] + window
            )
        )
        yield shards.parcels(
            shards.of(duplicate_ranges),
            np.vstack([np.zeros_like(duplicate_ranges[0]), duplicate_ranges]),
        )

        shard_keys = rolling_hashes(
            mix64(word_hashes), first_word[~is_duplicate], window
        )
        yield shards.parcels(
            shards.of(shard_keys[None]),
            np.vstack([hashes, doc_ids, start, np.zeros_like(doc_ids)])[
                :, ~is_duplicate
            ],
        )


def _find_repeated_windows(shards: Shards, window: int, parcels: pa.Table) -> pa.Table:
    """Find a shard's duplicate ranges and return them as shuffle blocks partitioned by document id."""
    hashes, doc_ids, start, end = read_shuffle_blocks(parcels, 4)
    is_duplicate, is_unresolved = end > 0, end == 0
    is_duplicate[is_unresolved] = _occurs_in_earlier_doc(
        hashes[is_unresolved], doc_ids[is_unresolved]
    )
    end = np.where(is_unresolved, start + window, end)
    ranges = np.vstack(
        merge_adjacent_ranges(
            doc_ids[is_duplicate], start[is_duplicate], end[is_duplicate]
        )
    )
    return pa.table(shards.parcels(shards.of(ranges[:1]), ranges))


def _merge_ranges(parcels: pa.Table) -> pa.Table:
    """Merge a shard's ranges into roughly one row per passage instead of one per window."""
    ranges, _ = deduplicate_records(read_shuffle_blocks(parcels, 3))
    return pa.table(list(merge_adjacent_ranges(*ranges)), ["doc_id", "start", "end"])


def _occurs_in_earlier_doc(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return doc_ids > min_doc_ids[inverse]


def _remove_spans(column: pa.Array, spans: pa.Array) -> dict:
    texts = Texts.of(column)
    words = texts.words()
    row, start, end = flatten_spans(spans, words.counts)
    first_word = sizes_to_offsets(words.counts)[row]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[first_word + end],
        texts.bounds[row + 1],
    )
    remaining = (
        texts.without(words.starts[first_word + start], byte_ends)
        .to_arrow()
        .view(pa.string())
    )
    return {
        "text": pc.if_else(column.is_valid(), remaining, None),
        "n_words": words.counts,
        "n_removed": np.bincount(row, end - start, len(column)).astype(np.int64),
    }
