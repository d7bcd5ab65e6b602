"""Near-duplicate detection using SimHash fingerprints and hierarchical Gray-order indexes."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from encore.llm.corpus import (
    select_docs_with_id,
    stored,
    materialize_result,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from encore.llm.gray_index import GrayIndex
from encore.llm.texts import (
    MEGABYTE,
    Texts,
    sizes_to_offsets,
    group_sums,
    group_indices,
    apply_per_group,
    make_text_udf,
)
from encore.operators.joins import Lookup, join_lookups
from encore.operators.skew import row_hash

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64

# Target number of fingerprints per index. Buckets more than four times this size are split again.
MAX_INDEX_SIZE = 16_384

_SHINGLES_PER_CHUNK = 1 << 16


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the bits that are set in over half of a text's XXH64 shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces; duplicates are counted. A text
    with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return with_struct_fields(
        docs, make_text_udf(kernel, "fingerprint long", MEGABYTE // 4)(text_or_empty())
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Texts with no words are grouped like any others. Rows with a null id are excluded,
    and duplicate rows are preserved.
    """
    fingerprints = with_simhash(select_docs_with_id(docs), shingle_words).select(
        "doc_id", "fingerprint"
    )
    return group_fingerprints(stored(fingerprints).rows, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_docs = docs.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    row_num_col = unique_column_name()
    id_window = Window.partitionBy("doc_id").orderBy("text", row_hash(docs))
    deduplicated = (
        canonical_docs.withColumn(row_num_col, F.row_number().over(id_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return docs.filter(F.isnull("doc_id")).unionByName(deduplicated)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, index_size: int = MAX_INDEX_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are indexed once, and each index returns a spanning forest instead of all matching pairs.
    """

    def compute_components() -> DataFrame:
        nodes = stored(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        ).rows
        buckets = _assign_lsh_buckets(nodes, max_distance, index_size).groupBy("cell")
        parents = connected_components(
            apply_per_group(
                buckets, partial(_link_near_duplicates, max_distance), EDGE_SCHEMA
            )
        )
        return nodes.join(parents, "node", "left").selectExpr(
            "fingerprint", "coalesce(parent, node) AS component_id"
        )

    grouped = join_lookups(
        fingerprints,
        Lookup(
            materialize_result(fingerprints.sparkSession, compute_components),
            "fingerprint",
        ),
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def _assign_lsh_buckets(
    nodes: DataFrame, max_distance: int, index_size: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets (``cell``) so that every near-duplicate pair shares a bucket.

    Near-duplicates match exactly on at least one of ``max_distance`` + 1 bands of bits, so each fingerprint
    is hashed to one bucket per band. Oversized buckets are split again on the remaining bits.
    """
    num_splits = F.lit(nodes.count() // index_size + 1).alias("ways")
    pending = nodes.select(
        "*",
        F.lit(0).cast("long").alias("cell"),
        F.col("fingerprint").alias("unused"),
        num_splits,
    )
    completed, unused_bits = [], BITS
    while band_width := min(unused_bits // (max_distance + 1), BITS // 2):
        bucketed = stored(_split_buckets(pending, band_width, max_distance + 1)).rows
        split_counts = bucketed.groupBy("cell").agg(
            F.ceil(F.count("*") / index_size).alias("ways")
        )
        oversized = stored(split_counts.filter("ways > 4")).rows
        if oversized.isEmpty():
            pending = bucketed
            break
        bucketed = join_lookups(bucketed, Lookup(oversized, "cell"))
        completed.append(bucketed.filter(F.isnull("ways")))
        pending, unused_bits = (
            bucketed.filter(F.isnotnull("ways")),
            unused_bits - band_width,
        )
    return reduce(
        DataFrame.union,
        [df.select("cell", "node", "fingerprint") for df in (*completed, pending)],
    )


def _split_buckets(buckets: DataFrame, band_width: int, num_bands: int) -> DataFrame:
    """Emit one row per band of the ``unused`` bits, hashed to one of ``ways`` sub-buckets and with that band removed."""
    unused, assignments = F.col("unused"), []
    for start in range(0, band_width * num_bands, band_width):
        shifted = F.shiftrightunsigned(unused, start)
        sub_bucket = F.pmod(
            F.xxhash64(shifted.bitwiseAND((1 << band_width) - 1)), "ways"
        )
        high_bits = F.shiftrightunsigned(shifted, band_width)
        low_bits = unused.bitwiseAND((1 << start) - 1)
        remaining_bits = F.shiftleft(high_bits, start).bitwiseOR(low_bits)
        assignments.append(
            F.struct(
                F.xxhash64("cell", F.lit(start), sub_bucket).alias("cell"),
                remaining_bits.alias("unused"),
            )
        )
    return buckets.select("node", "fingerprint", F.inline(F.array(*assignments)))


def _link_near_duplicates(max_distance: int, cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("node")
    union_find = UnionFind(cell["node"].to_numpy())
    for src, dst in GrayIndex(cell["fingerprint"].to_numpy()).links(max_distance):
        union_find.unite(src, dst)
    return union_find.links()


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> dict:
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row, position = group_indices(shingle_counts)
    first_word = sizes_to_offsets(words.counts)[row] + position
    normalized = texts.spaced(words)
    starts = normalized.bounds[first_word] + 1
    ends = normalized.bounds[first_word + np.minimum(words.counts, shingle_words)[row]]
    data = normalized.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(column), BITS), np.int32)
    for chunk in np.array_split(
        np.stack([row, starts, ends]), len(row) // _SHINGLES_PER_CHUNK + 1, axis=1
    ):
        hashes = np.array(
            [
                hash_fn(data[start:end], HASH_SEED)
                for start, end in zip(*chunk[1:].tolist())
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += group_sums(
            bits, np.bincount(chunk[0], minlength=len(column)), np.int32
        )
    return {
        "fingerprint": np.packbits(bit_counts > shingle_counts[:, None] // 2).view(
            "<i8"
        )
    }
