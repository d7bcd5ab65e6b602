"""Remove long byte substrings that occur more than once, using a distributed merge sort of suffixes.

Sorting all suffixes would shuffle hundreds of bytes per byte of text, so the suffix array is sparse. Each
window of the required length has an *anchor* (its minimizer): the position with the smallest hash among
its first ``width`` positions. The anchor depends only on the window's bytes, so it is the same for every
occurrence. Windows that share an anchor form a *segment*, made up of the suffix starting at the anchor and
the *left context* before it (``leads``). A window is a duplicate if and only if another segment matches
enough of both the suffix and the left context.

Suffixes can only match if they have the same *core*, the bytes common to all windows of an anchor. Counting
core hashes first excludes suffixes with a unique core from the sort and identifies skewed cores that are too
frequent for one task. Segments with a skewed core are re-anchored more densely, which lengthens their cores.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import (
    select_docs_with_id,
    stored,
    materialize_result,
    unique_column_name,
    with_struct_fields,
)
from encore.llm.parcels import Shards
from encore.llm.spans import (
    SPAN_SCHEMA,
    flatten_spans,
    merge_adjacent_ranges,
    merge_spans,
    with_spans,
)
from encore.llm.string_merge import (
    front_decode,
    front_encode,
    merge_runs,
    common_prefix_lengths,
)
from encore.llm.texts import (
    MEGABYTE,
    Texts,
    iter_chunks,
    group_indices,
    apply_per_group,
    make_text_udf,
)
from encore.operators.joins import Lookup, join_lookups

MIN_REPEAT_BYTES = 400
BYTES_PER_BUCKET = 16 * MEGABYTE

_WIDEST, _NARROWING = 256, 16
_HASH_MULTIPLIER = 0xD1342543DE82EF95

# A null core marks a range that is already known to be a duplicate.
_ANCHOR_SCHEMA = (
    "doc_id long, offset long, start long, end long, anchor long, core long"
)
_SEGMENT_SCHEMA = (
    "doc_id long, offset long, text binary, anchor long, core long, crowded boolean"
)
_RUN_SCHEMA = """
    address int, shared array<long>, tails array<binary>, leads array<binary>, docs array<long>, anchors array<long>
"""


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add ``kept`` (UTF-8 bytes outside :func:`find_repeated_byte_spans`), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is binary because a span may end in the middle of a character. Returns one row per input row.
    Null texts are treated as empty, and nothing is removed from rows with a null id.
    """
    spans_col = unique_column_name()
    annotated = with_spans(docs, find_repeated_byte_spans(docs, length), spans_col)
    remove_spans_udf = make_text_udf(
        _remove_spans, "kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return with_struct_fields(
        annotated, remove_spans_udf(annotated["text"].cast("string"), spans_col)
    ).drop(spans_col)


def find_repeated_byte_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the maximal ranges covered by repeated substrings of ``length`` bytes.

    Every occurrence is included: the first, overlapping ones, and repeats within one document. Matches never
    cross document boundaries and are verified byte for byte. Documents with no match, such as empty or short
    ones, are omitted. Duplicate rows count as repeats, rows that share an id share their spans, and rows with
    a null id are ignored.
    """
    fragments = select_docs_with_id(docs).select(
        "doc_id", F.lit(0).cast("long").alias("offset"), F.col("text").cast("binary")
    )
    return materialize_result(
        docs.sparkSession,
        lambda: merge_spans(_find_repeated_ranges(fragments, length, bytes_per_bucket)),
    )


def _find_repeated_ranges(
    fragments: DataFrame, length: int, bytes_per_bucket: int
) -> DataFrame:
    """Return ranges covering all repeats in ``fragments``, which holds full texts or slices starting at ``offset``."""
    # The eight bytes hashed at an anchor must lie inside the window.
    width = max(1, min(_WIDEST, 2 * length // 3, length - 7))
    range_dfs = []
    while True:
        anchors = stored(
            fragments.mapInArrow(partial(_find_anchors, length, width), _ANCHOR_SCHEMA)
        ).rows
        skew_threshold = max(2, bytes_per_bucket // (4 * length)) if width > 1 else None
        segments = stored(
            _find_candidate_segments(
                fragments, anchors.filter("core IS NOT NULL"), skew_threshold
            )
        ).rows
        bytes_by_skew_flag = dict(
            segments.groupBy("crowded").agg(F.sum(F.octet_length("text"))).collect()
        )
        buckets = Shards.holding(bytes_by_skew_flag.get(False, 0), bytes_per_bucket)
        runs = segments.filter("NOT crowded").mapInArrow(
            partial(_build_sorted_runs, buckets.count, bytes_per_bucket), _RUN_SCHEMA
        )
        range_dfs.append(
            apply_per_group(
                buckets.grouped(runs),
                partial(_merge_bucket, length, width),
                SPAN_SCHEMA,
            )
        )
        range_dfs.append(
            anchors.filter("core IS NULL").select("doc_id", "start", "end")
        )
        if True not in bytes_by_skew_flag:
            return reduce(DataFrame.union, range_dfs)
        fragments = segments.filter("crowded").select("doc_id", "offset", "text")
        width = max(1, width // _NARROWING)


def _find_anchors(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each text fragment.

    Identical segments within a chunk are emitted as known duplicates, and only one copy remains a candidate.
    """
    for batch in iter_chunks(batches, MEGABYTE):
        texts = Texts.of(batch["text"])
        row, start, end, anchor = _split_by_anchor(texts, length, width)
        core_hashes = texts.hashes(anchor, anchor + length - width + 1).view(np.int64)
        is_repeated, is_first = _deduplicate_segments(
            texts, start, end, np.flatnonzero(_is_duplicate(core_hashes))
        )

        doc_ids, offset = (
            batch["doc_id"].to_numpy()[row],
            batch["offset"].to_numpy()[row],
        )
        start, end, anchor = (
            position + offset - texts.bounds[row] for position in (start, end, anchor)
        )
        columns = {
            "doc_id": doc_ids,
            "offset": offset,
            "start": start,
            "end": end,
            "anchor": anchor,
            "core": core_hashes,
        }
        yield pa.record_batch(columns).filter(is_first)
        duplicate_ranges = dict(
            zip(
                ("doc_id", "start", "end"),
                merge_adjacent_ranges(
                    doc_ids[is_repeated], start[is_repeated], end[is_repeated]
                ),
            )
        )
        yield pa.record_batch(
            dict.fromkeys(columns, pa.nulls(len(duplicate_ranges["end"]), pa.int64()))
            | duplicate_ranges
        )


def _split_by_anchor(texts: Texts, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and anchor of each run of consecutive windows that share an anchor."""
    row, position = group_indices(np.maximum(texts.sizes - length + 1, 0))
    window_starts = texts.bounds[row] + position
    anchor = _sliding_argmin(texts.octets() * np.uint64(_HASH_MULTIPLIER), width)[
        window_starts
    ]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.flatnonzero(np.diff(anchor, append=-1))
    return row[first], window_starts[first], window_starts[last] + length, anchor[first]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.pad(keys, (0, -len(keys) % width + width), "edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (
        np.minimum(suffix_min[: len(keys)], prefix_min[width - 1 :][: len(keys)])
        & index_mask
    ).view(np.int64)


def _deduplicate_segments(
    texts: Texts, start: np.ndarray, end: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return two masks: segments that have an exact duplicate, and the first occurrence of each distinct segment."""
    data = texts.data.tobytes()
    first_seen: dict[bytes, int] = {}
    ranges = zip(
        candidates.tolist(), start[candidates].tolist(), end[candidates].tolist()
    )
    canonical_ids = np.arange(len(start))
    canonical_ids[candidates] = [
        first_seen.setdefault(data[lo:hi], segment_id) for segment_id, lo, hi in ranges
    ]
    return np.bincount(canonical_ids)[canonical_ids] > 1, canonical_ids == np.arange(
        len(canonical_ids)
    )


def _find_candidate_segments(
    fragments: DataFrame, anchors: DataFrame, skew_threshold: int | None
) -> DataFrame:
    """Extract segments whose core occurs more than once, setting ``crowded`` if its count exceeds ``skew_threshold``."""
    repeated_cores = anchors.groupBy("core").count().filter("count > 1")
    is_skewed = F.col("count") > skew_threshold if skew_threshold else F.lit(False)
    flagged = join_lookups(
        anchors,
        Lookup(
            stored(repeated_cores.select("core", is_skewed.alias("crowded"))).rows,
            "core",
        ),
    )
    segment_ranges = F.collect_set(
        F.struct("start", "end", "anchor", "core", "crowded")
    ).alias("cuts")
    candidates = stored(
        flagged.filter(F.isnotnull("crowded"))
        .groupBy("doc_id", "offset")
        .agg(segment_ranges)
    ).rows
    return fragments.join(
        candidates.hint("shuffle_hash"), ["doc_id", "offset"]
    ).mapInArrow(_extract_segments, _SEGMENT_SCHEMA)


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, MEGABYTE):
        texts, row = (
            batch["text"].to_pylist(),
            batch["cuts"].value_parent_indices().to_numpy(),
        )
        start, end, *other_fields = batch["cuts"].flatten().flatten()
        offset = batch["offset"].to_numpy()[row]
        ranges = zip(
            row.tolist(),
            (start.to_numpy() - offset).tolist(),
            (end.to_numpy() - offset).tolist(),
        )
        segments = pa.array([texts[i][lo:hi] for i, lo, hi in ranges], pa.binary())
        column_names = ["doc_id", "offset", "text", "anchor", "core", "crowded"]
        yield pa.record_batch(
            [batch["doc_id"].take(row), start, segments, *other_fields], column_names
        )


def _build_sorted_runs(
    buckets: int, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's suffixes by core hash and sort them into one front-coded run per bucket."""
    for batch in iter_chunks(batches, run_bytes):
        segments = zip(
            *(
                batch[name].to_pylist()
                for name in ("doc_id", "offset", "text", "anchor", "core")
            )
        )
        entries = sorted(
            (
                core_hash % buckets,
                text[anchor - offset :],
                text[: anchor - offset],
                doc_id,
                anchor,
            )
            for doc_id, offset, text, anchor, core_hash in segments
        )
        runs = []
        for bucket, run in groupby(entries, itemgetter(0)):
            _, suffixes, left_contexts, doc_ids, anchors = zip(*run)
            runs.append(
                (bucket, *front_encode(suffixes), left_contexts, doc_ids, anchors)
            )
        bucket_ids, *columns = map(list, zip(*runs))
        column_names = ["address", "shared", "tails", "leads", "docs", "anchors"]
        yield pa.record_batch(
            [pa.array(bucket_ids, pa.int32()), *columns], column_names
        )


def _merge_bucket(length: int, width: int, runs: pa.Table) -> pa.Table:
    """Merge a bucket's sorted runs into its partition of the suffix array and return the repeated ranges."""
    decoded_runs = [
        front_decode(
            run["shared"], run["tails"], zip(run["leads"], run["docs"], run["anchors"])
        )
        for run in runs.to_pylist()
    ]
    lcps, left_contexts, doc_ids, anchors = zip(
        *((lcp, *payload) for lcp, _, payload in merge_runs(decoded_runs))
    )
    min_lookback, max_lookback = _repeated_window_bounds(
        np.array(lcps), left_contexts, length, width
    )
    has_match = max_lookback >= 0
    anchor = np.array(anchors)[has_match]
    return pa.table(
        {
            "doc_id": np.array(doc_ids)[has_match],
            "start": anchor - max_lookback[has_match],
            "end": anchor - min_lookback[has_match] + length,
        }
    )


def _repeated_window_bounds(
    lcps: np.ndarray, left_contexts: tuple[bytes, ...], length: int, width: int
) -> tuple[np.ndarray, ...]:
    """For each sorted suffix, return the min and max number of bytes before its anchor at which a repeated window starts.

    Splitting the suffix array wherever the longest common prefix (LCP) of adjacent entries is too short gives
    a group id for the part of a window from the anchor onward. Sorting the reversed left contexts does the
    same for the part before the anchor. Two windows are equal when both group ids match.
    """
    reversed_contexts, order = zip(
        *sorted((context[::-1], i) for i, context in enumerate(left_contexts))
    )
    context_lcps = np.array(common_prefix_lengths(reversed_contexts))
    context_ranks = np.argsort(order)
    min_lookback = np.full(len(left_contexts), width)
    max_lookback = np.full(len(left_contexts), -1)
    longest_match = np.maximum(lcps, np.append(lcps[1:], 0))
    context_sizes = np.array(list(map(len, left_contexts)))
    for lookback in range(width):
        rows = np.flatnonzero(
            (longest_match >= length - lookback) & (context_sizes >= lookback)
        )
        window_keys = (
            np.cumsum(lcps < length - lookback)[rows] << 32
            | np.cumsum(context_lcps < lookback)[context_ranks[rows]]
        )
        rows = rows[_is_duplicate(window_keys)]
        min_lookback[rows], max_lookback[rows] = (
            np.minimum(min_lookback[rows], lookback),
            lookback,
        )
    return min_lookback, max_lookback


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _remove_spans(column: pa.Array, spans: pa.Array) -> dict:
    texts = Texts.of(column)
    row, start, end = flatten_spans(spans, texts.sizes)
    remaining = texts.without(texts.bounds[row] + start, texts.bounds[row] + end)
    return {
        "kept": remaining.to_arrow(),
        "n_bytes": texts.sizes,
        "n_removed": texts.sizes - remaining.sizes,
        "n_spans": np.bincount(row, minlength=len(column)),
    }
