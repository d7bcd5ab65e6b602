"""I-Match document fingerprinting using only built-in Spark functions.

Very common and very rare terms are poor identifiers of a document, so the lexicon contains only
mid-IDF terms. A signature is the hash of a document's sorted, distinct lexicon terms. Additional
signatures use random subsets of the lexicon: sparser subsets tolerate larger edits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import stored, text_or_empty

# Bounds on IDF, ln(document count / document frequency): terms in about 0.03% to 14% of documents.
IDF_BAND = (2.0, 8.0)

# One divisor per signature: a divisor of N samples 1 in N lexicon terms.
SUBSET_SAMPLING_DIVISORS = (1, 2, 2, 4, 4, 8, 8, 16, 16, 32, 32, 64, 64, 128, 128, 256)

# Lexicons with more terms than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_TERMS = 2_000_000

_NO_SIGNATURE = "-"


@dataclass(frozen=True)
class Lexicon:
    """A materialised table of 64-bit hashes of the terms within the IDF band, and its row count."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
    ) -> "Lexicon":
        """Build the lexicon from document frequencies. Terms are lowercased runs of letters and digits.

        Every row is counted, regardless of its id. The band is relative to the row count, so the lexicon
        size is at most exp(upper bound) times the mean distinct terms per document, for any corpus size.
        """
        doc_freqs = (
            docs.select(F.explode(_distinct_terms()).alias("term"))
            .groupBy(F.xxhash64("term").alias("term"))
            .count()
        )
        terms = stored(
            doc_freqs.filter(
                F.ln(docs.count() / F.col("count")).between(*idf_band)
            ).select("term")
        ).rows
        return cls(terms, terms.count())

    def fingerprints(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> DataFrame:
        """Return ``keys`` and ``fingerprint``: one hex signature per subset, or a dash if no term is in it.

        Identical texts have identical fingerprints. A text with no lexicon terms, such as a null or empty
        one, falls back to a hash of all its terms, so it matches only texts with the same terms. Rows with
        the same keys and text are deduplicated. Keys may be null.
        """
        key_cols = [f"key_{i}" for i in range(len(keys))]
        hashes = F.sort_array(
            F.transform(_distinct_terms(), lambda term: F.xxhash64(term))
        )
        hashed = (
            docs.select(*keys, hashes)
            .toDF(*key_cols, "terms")
            .withColumn("all_terms", F.xxhash64("terms"))
        )
        exploded = hashed.select(
            *key_cols, "all_terms", F.explode_outer("terms").alias("term")
        )
        lexicon = self.terms.withColumn("kept", F.col("term"))
        joined = exploded.join(
            F.broadcast(lexicon) if self.size <= broadcast_terms else lexicon,
            "term",
            "left",
        )
        doc_terms = joined.groupBy(*key_cols, "all_terms").agg(
            F.sort_array(F.collect_set("kept")).alias("terms")
        )

        primary, *secondary = (
            _subset_signature(seed, divisor)
            for seed, divisor in enumerate(SUBSET_SAMPLING_DIVISORS)
        )
        signatures = [
            F.lower(F.lpad(F.hex(value), 16, "0"))
            for value in (F.coalesce(primary, "all_terms"), *secondary)
        ]
        return doc_terms.select(
            *key_cols, F.array_join(F.array(*signatures), ":", _NO_SIGNATURE)
        ).toDF(*keys, "fingerprint")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where neither fingerprint has one."""
    matches = F.zip_with(
        F.split(a, ":"),
        F.split(b, ":"),
        lambda x, y: F.when((x != _NO_SIGNATURE) | (y != _NO_SIGNATURE), x == y),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _subset_signature(seed: int, divisor: int) -> Column:
    terms = F.filter("terms", lambda term: F.xxhash64(F.lit(seed), term) % divisor == 0)
    # An empty array leaves the hash unchanged, so comparing with the seed's hash detects an empty subset.
    return F.nullif(F.xxhash64(F.lit(seed), terms), F.xxhash64(F.lit(seed)))
