"""NumPy views over the texts in an Arrow batch: bytes, word spans and hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

MEGABYTE = 1 << 20

# Byte lookup table: True for anything but a space, tab, line feed, vertical tab, form feed or carriage return.
NON_SPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Byte lookup table: True for ASCII letters and for any byte of a non-ASCII character.
LETTER_MASK = np.array([value >= 128 or chr(value).isalpha() for value in range(256)])

_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def group_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum consecutive groups of rows. An empty group sums to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), dtype or values.dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=sums.dtype
    )
    return sums


@dataclass(frozen=True)
class WordSpans:
    """The ordered byte ranges of the words in a batch of texts, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes and their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def words(self, word_mask: np.ndarray = NON_SPACE_MASK) -> WordSpans:
        """Find the maximal runs of bytes accepted by ``word_mask``. Runs never cross text boundaries."""
        in_word = word_mask[self.data]
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(in_word & ~continues[1:]) + 1,
            np.diff(np.searchsorted(starts, self.bounds)),
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes at every offset, including the end, as a zero-padded little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        blocks, lengths = self.octets(), ends - starts
        acc = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        range_idx, block_idx = group_indices(tail_counts)
        offset = 8 * block_idx + 8
        tail_blocks = (
            blocks[starts[long_idx][range_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[long_idx][range_idx] - offset, 8)]
        )
        acc[long_idx] += group_sums(mix64(tail_blocks ^ mix64(offset)), tail_counts)
        return mix64(acc + lengths.view(np.uint64))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with byte ranges removed. Ranges must be sorted, disjoint and each within one text."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(ends, self.bounds, "right")
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_before)

    def spaced(self, words: WordSpans) -> "Texts":
        """Return each word as a separate text with one leading space."""
        lengths = words.ends - words.starts + 1
        bounds = sizes_to_offsets(lengths)
        data = self.data[
            np.arange(bounds[-1]) + np.repeat(words.starts - 1 - bounds[:-1], lengths)
        ]
        data[bounds[:-1]] = ord(" ")
        return Texts(data, bounds)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Split a batch into slices of about ``chunk_bytes`` to bound task memory. Texts are never split."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    splits = np.unique(
        np.searchsorted(
            offsets, np.linspace(0, offsets[-1], -(-offsets[-1] // chunk_bytes) + 1)
        )
    ).tolist()
    return [slice(start, end) for start, end in zip(splits, splits[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches in chunks of about ``chunk_bytes``, measured on the ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


def make_text_udf(
    kernel: Callable[..., dict], fields: str, chunk_bytes: int = MEGABYTE
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, plus any extra columns, to a struct of ``fields``.

    ``kernel`` receives Arrow arrays holding about ``chunk_bytes`` of text and returns one array per field.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[rows] for column in columns))
            for rows in chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply, f"struct<{fields}>")


def apply_per_group(
    groups: GroupedData, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group, wrapped because Spark requires a plain type-hinted function, not a partial."""

    def apply(group: pa.Table) -> pa.Table:
        return kernel(group)

    return groups.applyInArrow(apply, schema)
