"""Byte-level byte-pair encoding (BPE) of documents and decoding of token ids. Neither requires a shuffle."""

import codecs
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import broadcast, text_or_empty, with_struct_fields
from encore.llm.texts import Texts, make_text_udf
from encore.llm.transducer import ID_BYTES, Transducer
from encore.llm.vocabulary import read_ranks

# Pre-tokenization regex used by the public rank files. It splits text into pieces; tokens never span two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECE_CACHE_SIZE = 300_000
IDS_PER_CHUNK = 4096

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


class StreamDecoder:
    """Incremental decoder from token ids to text. Out-of-vocabulary ids decode to U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(token_by_rank) + 1
        self._tokens = np.array(
            [
                token_by_rank.get(rank, "�".encode())
                for rank in range(self._unknown + 1)
            ],
            object,
        )

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush the decoder at the end of the input.

        A token may end partway through a multi-byte character. The incremental UTF-8 decoder buffers
        those bytes until the character is complete, and emits U+FFFD for invalid sequences.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in id_chunks:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            yield utf8_decoder.decode(b"".join(self._tokens[lookup_ids].tolist()))
        yield utf8_decoder.decode(b"", final=True)

    def text(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids to a string."""
        return "".join(
            self.stream(
                ids[offset : offset + IDS_PER_CHUNK]
                for offset in range(0, len(ids), IDS_PER_CHUNK)
            )
        )


class BytePairTokenizer:
    """BPE tokenizer backed by a broadcast rank file and split pattern. Special tokens are encoded as plain text.

    Rows are processed independently, regardless of id. Null or empty text produces no tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        self._codec = broadcast(spark, _Codec(read_ranks(ranks_path), pattern))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding ``token_ids`` and ``n_tokens`` columns."""
        codec = self._codec
        return with_struct_fields(
            docs,
            make_text_udf(lambda texts: codec.value.encode(texts), _ENCODED_SCHEMA)(
                text_or_empty()
            ),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. A null array decodes to an empty string."""
        codec = self._codec
        return encoded.withColumn(
            "decoded",
            F.arrow_udf(lambda ids: codec.value.decode(ids), "string")("token_ids"),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        The checksums are computed over the ids as little-endian uint32 and over the decoded text as UTF-8.
        """
        codec = self._codec
        schema = f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded_sha256 string"
        return with_struct_fields(
            docs,
            make_text_udf(lambda texts: codec.value.round_trip(texts), schema)(
                text_or_empty()
            ),
        )


class _PieceCache(dict):
    """Cache of the transducer's output for recently seen pieces, cleared when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        ids = self[piece] = self._transducer.encode(piece.encode())
        return ids


class _Codec:
    """Executor-side codec. Python workers cache broadcast values, so the transducer is reused across tasks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._pattern = regex.compile(pattern)
        self._ids = _PieceCache(ranks)
        self._decoder = StreamDecoder(ranks)

    def encode(self, texts: pa.Array) -> dict:
        strings = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        # concurrent=False avoids releasing and reacquiring the GIL on every match.
        pieces_per_doc = (
            self._pattern.findall(text, concurrent=False) for text in strings
        )
        ids = Texts.of(
            pa.array(
                [
                    b"".join(map(self._ids.__getitem__, pieces))
                    for pieces in pieces_per_doc
                ]
            )
        )
        return {
            "token_ids": pa.ListArray.from_arrays(
                ids.bounds // ID_BYTES, ids.data.view("<i4")
            ),
            "n_tokens": ids.sizes // ID_BYTES,
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [self._decoder.text(ids) for ids in _to_numpy_sequences(id_lists)],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        sequences = _to_numpy_sequences(encoded["token_ids"])
        return {
            **encoded,
            "ids_sha256": [
                hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in sequences
            ],
            "decoded_sha256": [
                hashlib.sha256(self._decoder.text(ids).encode()).hexdigest()
                for ids in sequences
            ],
        }


def _to_numpy_sequences(id_lists: pa.Array) -> list[np.ndarray]:
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
