"""An n-gram language model with Good-Turing discounting and Katz backoff, trained on a full corpus.

The vocabulary and n-grams are stored in sharded tables and are never pruned, collected or broadcast.
Discounted counts are fixed-point multiples of 1/65536, so sums are exact and independent of task order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import select_id_and_text, stored
from encore.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Shards,
    deduplicate_records,
    pack_records,
)
from encore.llm.sharded_tables import (
    BlockTable,
    ShardedTable,
    unpack_field,
    partial_sums,
)
from encore.llm.texts import (
    MEGABYTE,
    Texts,
    sizes_to_offsets,
    group_sums,
    iter_chunks,
    chunk_slices,
)
from encore.operators.ordering import PART, global_position, with_partition_offsets

NGRAM_ORDER = 2
BLOCK_BYTES = 4 * MEGABYTE

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
FIXED_POINT_SCALE = 1 << 16

# Id 0 is for out-of-vocabulary words. The boundary token ends each text and is also its initial context.
_BOUNDARY, _FIRST_WORD = 1, 2

# Tokenise texts in chunks small enough to fit in the CPU cache.
_CACHED_BYTES = MEGABYTE // 4

_BLOCK_SCHEMA = "doc_ids array<long>, sizes binary, tokens binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts for one n-gram order, estimated from its counts of counts."""

    small_counts: np.ndarray
    distinct: int
    total: int
    reserved: int

    @classmethod
    def of(cls, counts_of_counts: list[tuple[int, int, int]]) -> "Discounts":
        """Estimate discounts, using count - 0.5 if an estimate is outside (0, count), as in tiny corpora."""
        ngrams_by_count = [0] * (MAX_DISCOUNTED_COUNT + 3)
        total = 0
        for count, num_ngrams, num_tokens in counts_of_counts:
            ngrams_by_count[count], total = num_ngrams, total + num_tokens
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * ngrams_by_count[MAX_DISCOUNTED_COUNT + 1]
            / ngrams_by_count[1]
            if ngrams_by_count[1]
            else 1
        )
        small_counts = [0]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            estimate = (
                (count + 1)
                * ngrams_by_count[count + 1]
                / max(ngrams_by_count[count], 1)
            )
            discounted = (
                round(
                    FIXED_POINT_SCALE
                    * (estimate - count * correction)
                    / (1 - correction)
                )
                if correction < 1
                else 0
            )
            small_counts.append(
                discounted
                if 0 < discounted < count * FIXED_POINT_SCALE
                else count * FIXED_POINT_SCALE - FIXED_POINT_SCALE // 2
            )
        reserved = sum(
            ngrams_by_count[count] * (count * FIXED_POINT_SCALE - discounted)
            for count, discounted in enumerate(small_counts)
        )
        return cls(np.array(small_counts), sum(ngrams_by_count), total, reserved)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts in units of 1 / ``FIXED_POINT_SCALE``."""
        return np.where(
            counts > MAX_DISCOUNTED_COUNT,
            counts * FIXED_POINT_SCALE,
            self.small_counts.take(counts, mode="clip"),
        )


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary, plus an n-gram table and discounts for each order starting from 1.

    Each n-gram stores its count and three sums over the tokens observed after it: ``total`` (their count),
    ``reserved`` (the mass removed by discounting) and ``covered`` (their discounted count in the
    next-shorter context). The backoff weight is therefore stored as an exact fraction:
    (reserved / total) / (1 - covered / total of the shorter context). A context with no reserved mass gets
    a pseudocount of 1 to reserve. Unknown words map to one token, which gets the reserved unigram mass.
    """

    vocabulary: ShardedTable
    tables: tuple[ShardedTable, ...]
    discounts: tuple[Discounts, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = NGRAM_ORDER, block_bytes: int = BLOCK_BYTES
    ) -> "KatzModel":
        """Fit the model on the n-grams of all rows, regardless of id. Duplicate rows are counted each time.

        Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
        A model fitted on empty input assigns probability 1 to every text.
        """
        model, blocks = _fit(docs, F.lit(True), order, block_bytes)
        blocks.storage.discard()
        return model

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.discounts[0].total

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the text's log10 probability; ``base_score`` is the same under an add-one unigram model.
        A null or empty text is scored as a single end token. Ids may be null or duplicated.
        """
        return _score(
            self,
            _build_token_blocks(
                _build_word_blocks(docs, F.lit(False), block_bytes), self.vocabulary
            ),
        )


def score_corpus(
    docs: DataFrame,
    is_train: Column,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit a model on the rows where ``is_train`` is true and score all rows, scanning the texts only once.

    Returns the columns of :meth:`KatzModel.score` plus ``train_tokens``.
    """
    model, blocks = _fit(docs, is_train, order, block_bytes)
    return _score(model, blocks).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )


def _fit(
    docs: DataFrame, is_train: Column, order: int, block_bytes: int
) -> tuple[KatzModel, BlockTable]:
    word_blocks = _build_word_blocks(docs, is_train, block_bytes)
    shards = word_blocks.shards

    def partition_word_counts(block: pa.RecordBatch) -> pa.RecordBatch:
        records = unpack_field(block, "words")
        train_records = records.compress(records[1] > 0, axis=1)
        return shards.parcels(shards.of(train_records[:1]), train_records)

    assign_ids = partial(_assign_word_ids, shards.count)
    vocabulary = ShardedTable.of_sums(
        word_blocks.map(partition_word_counts, SHUFFLE_BLOCK_SCHEMA),
        shards,
        1,
        1,
        finish=assign_ids,
    )
    blocks = _build_token_blocks(word_blocks, vocabulary)
    counts = [
        ShardedTable.of_sums(
            blocks.map(partial(_count_ngrams, shards, n), SHUFFLE_BLOCK_SCHEMA),
            shards,
            n,
            1,
        )
        for n in range(1, order + 1)
    ]
    discounts = tuple(Discounts.of(_counts_of_counts(table)) for table in counts)
    tables = (
        *map(_with_backoff_sums, counts, counts[1:], discounts, discounts[1:]),
        counts[-1],
    )
    return KatzModel(vocabulary, tables, discounts), blocks


def _score(model: KatzModel, blocks: BlockTable) -> DataFrame:
    lookups = [
        (table, partial(_extract_ngrams, table.key_fields)) for table in model.tables
    ]
    scores = stored(
        blocks.map_with(lookups, partial(_score_block, model.discounts), _SCORE_SCHEMA)
    ).rows
    blocks.storage.discard()
    return scores


def _build_word_blocks(
    docs: DataFrame, is_train: Column, block_bytes: int
) -> BlockTable:
    """Tokenise documents into numbered blocks, never splitting a document across blocks.

    Each block has ``words`` (distinct word hashes and their counts in the training texts), ``tokens``
    (indices into ``words``) and ``sizes`` (each text's word count and a flag that is 1 for training texts).
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, block_bytes):
            chunks = [
                _hash_words(batch["text"][rows])
                for rows in chunk_slices(batch["text"], _CACHED_BYTES)
            ]
            hashes, lengths = map(np.concatenate, zip(*chunks))
            words, tokens = deduplicate_records(hashes[None])
            train_mask = batch["learn"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                tokens[train_mask.repeat(lengths)], minlength=words.size
            )
            packed = [
                [pack_records(np.vstack(fields))]
                for fields in ([lengths, train_mask], [tokens], [words, counts])
            ]
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield pa.record_batch(
                [doc_ids, *packed], ["doc_ids", "sizes", "tokens", "words"]
            )

    texts = select_id_and_text(docs, F.coalesce(is_train, F.lit(False)).alias("learn"))
    storage = stored(
        with_partition_offsets(
            texts.mapInArrow(tokenise, f"{_BLOCK_SCHEMA}, words binary")
        ),
        packed=True,
    )
    partition_counts = dict(storage.rows.groupBy(PART).count().collect())
    storage.rows = storage.rows.withColumn(
        "address", global_position(partition_counts).cast("int")
    )
    return BlockTable(storage, Shards.holding(sum(partition_counts.values()), 1))


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words()
    return texts.hashes(words.starts, words.ends).view(np.int64), words.counts


def _assign_word_ids(shards: int, counts: np.ndarray, shard: int) -> np.ndarray:
    """Replace counts with ids unique across shards. Frequent words get small ids, which compress well."""
    ranks = np.argsort(np.argsort(-counts[1], kind="stable"))
    return np.vstack([counts[0], _FIRST_WORD + ranks * shards + shard])


def _build_token_blocks(
    word_blocks: BlockTable, vocabulary: ShardedTable
) -> BlockTable:
    """Encode blocks as token ids, with a boundary token at each end and a single one between adjacent texts."""

    def encode(block: pa.RecordBatch, ids: np.ndarray) -> pa.RecordBatch:
        tokens = np.insert(
            ids[0][unpack_field(block, "tokens")[0]],
            sizes_to_offsets(unpack_field(block, "sizes")[0]),
            _BOUNDARY,
        )
        return block.select(["address", "doc_ids", "sizes"]).append_column(
            "tokens", [pack_records(tokens[None])]
        )

    lookups = [(vocabulary, lambda block: unpack_field(block, "words")[:1])]
    blocks = BlockTable(
        stored(
            word_blocks.map_with(lookups, encode, f"address int, {_BLOCK_SCHEMA}"),
            packed=True,
        ),
        word_blocks.shards,
    )
    word_blocks.storage.discard()
    return blocks


def _extract_ngrams(order: int, block: pa.RecordBatch) -> np.ndarray:
    """Return the n-gram ending at each position, left-padding each text with boundary tokens."""
    fields = [unpack_field(block, "tokens")[0]]
    for lag in range(1, order):
        shifted = np.append(_BOUNDARY, fields[0][:-1])
        fields.insert(
            0,
            (
                np.where(fields[0] == _BOUNDARY, _BOUNDARY, shifted)
                if lag > 1
                else shifted
            ),
        )
    return np.vstack(fields)


def _count_ngrams(shards: Shards, order: int, block: pa.RecordBatch) -> pa.RecordBatch:
    lengths, train_flags = unpack_field(block, "sizes")
    ngrams = _extract_ngrams(order, block).compress(
        np.append(False, (train_flags > 0).repeat(lengths + 1)), axis=1
    )
    return partial_sums(shards, ngrams, np.ones_like(ngrams[0]))


def _counts_of_counts(table: ShardedTable) -> list[tuple[int, int, int]]:
    """Return (count, distinct n-grams, total occurrences) per small count. Larger counts share the last bucket."""

    def build_histogram(shard: pa.RecordBatch) -> pa.RecordBatch:
        counts, num_ngrams = np.unique(
            unpack_field(shard, "records")[-1], return_counts=True
        )
        buckets = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2)
        return pa.record_batch(
            {"count": buckets, "grams": num_ngrams, "total": counts * num_ngrams}
        )

    return (
        table.map(build_histogram, "count long, grams long, total long")
        .groupBy("count")
        .sum("grams", "total")
        .collect()
    )


def _with_backoff_sums(
    shorter: ShardedTable, longer: ShardedTable, lower: Discounts, higher: Discounts
) -> ShardedTable:
    """Add backoff sums to each ``shorter`` n-gram, aggregated over the ``longer`` n-grams it is the context of."""
    shards, order = shorter.shards, shorter.key_fields

    def pad_counts(shard: pa.RecordBatch) -> pa.RecordBatch:
        records = np.pad(unpack_field(shard, "records"), ((0, 3), (0, 0)))
        return shards.parcels(shards.of(records[:order]), records)

    def sum_by_context(
        shard: pa.RecordBatch, suffix_counts: np.ndarray
    ) -> pa.RecordBatch:
        records = unpack_field(shard, "records")
        counts = records[-1]
        sums = (
            counts,
            counts * FIXED_POINT_SCALE - higher.kept(counts),
            lower.kept(suffix_counts[0]),
        )
        return partial_sums(shards, records[:order], np.zeros_like(counts), *sums)

    context_sums = longer.map_with(
        [(shorter, lambda shard: unpack_field(shard, "records")[1:-1])],
        sum_by_context,
        SHUFFLE_BLOCK_SCHEMA,
    )
    table = ShardedTable.of_sums(
        shorter.map(pad_counts, SHUFFLE_BLOCK_SCHEMA).union(context_sums),
        shards,
        order,
        4,
    )
    shorter.storage.discard()
    return table


def _score_block(
    discounts: tuple[Discounts, ...], block: pa.RecordBatch, *values: np.ndarray
) -> pa.RecordBatch:
    """Score a block's texts. ``values[k]`` holds the table values of the (k + 1)-gram ending at each position."""
    tokens = unpack_field(block, "tokens")[0]
    unigrams = discounts[0]

    def get_context_sums(
        context_len: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if context_len:
            # Position 0 holds the all-boundary n-gram, which is the context of every text's first word.
            context_positions = np.where(
                tokens[positions - 1] == _BOUNDARY, 0, positions - 1
            )
            total, reserved, covered = values[context_len - 1][1:].take(
                context_positions, axis=1
            )
        else:
            total, reserved, covered = (
                np.full(len(positions), value)
                for value in (unigrams.total, unigrams.reserved, 0)
            )
        return (
            (total + (reserved == 0)) * FIXED_POINT_SCALE,
            np.where(reserved == 0, FIXED_POINT_SCALE, reserved),
            covered,
        )

    def compute_probs(context_len: int, positions: np.ndarray) -> np.ndarray:
        counts, (total, reserved, covered) = values[context_len][
            0, positions
        ], get_context_sums(context_len, positions)
        unseen = counts == 0
        probs = np.where(unseen, reserved, discounts[context_len].kept(counts)) / total
        if context_len:
            shorter_total, _, _ = get_context_sums(context_len - 1, positions[unseen])
            probs[unseen] *= (
                shorter_total
                / (shorter_total - covered[unseen])
                * compute_probs(context_len - 1, positions[unseen])
            )
        return probs

    lengths = unpack_field(block, "sizes")[0] + 1
    counts = values[0][0, 1:]
    per_token = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1) / (unigrams.total + unigrams.distinct + 1)),
        "score": np.log10(compute_probs(len(values) - 1, np.arange(1, len(tokens)))),
    }
    sums = {
        name: group_sums(token_values, lengths)
        for name, token_values in per_token.items()
    }
    return pa.record_batch(
        {"doc_id": block["doc_ids"].flatten(), "n_tokens": lengths, **sums}
    )
