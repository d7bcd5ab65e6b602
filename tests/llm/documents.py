"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "address",
        "block",
        "bytes",
        "count",
        "end",
        "fingerprint",
        "hash",
        "label",
        "length",
        "n_words",
    ),
    *(
        "node",
        "payload",
        "score",
        "spans",
        "start",
        "term",
        "text_hash",
        "token_ids",
        "word",
        "words",
    ),
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words. Texts from different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(n_words))


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, very short, non-Latin, repetitive and very long texts, plus a duplicate pair."""
    return [
        *(
            None,
            "",
            " \t\n\v\f\r ",
            "a",
            "Two WORDS",
            "two words",
            "1234 !!! 5678",
            "nul\0byte and no-break",
        ),
        *(
            "ÀÉÎ İstanbul Straße ΣΑΣ",
            "汉字没有空格" * 90,
            "😀 👩‍👩‍👧 é",
            "<|endoftext|> it's  done\n\n",
        ),
        *(
            "ha " * 700,
            "z" * 3000,
            random_text(900, 20_000),
            random_text(901, 80),
            random_text(901, 80),
        ),
    ]


def with_ids(
    texts: Sequence[str | None], first: int = 0, step: int = 1
) -> list[tuple[int, str | None]]:
    """Pair each text with an ascending id."""
    return [(first + step * index, text) for index, text in enumerate(texts)]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text) rows, with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def read_sample_documents(data_dir: str) -> list[tuple[int, str]]:
    """Read the documents of a sample dataset as (id, text) pairs."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
