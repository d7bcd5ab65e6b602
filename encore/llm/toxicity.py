"""Toxicity scoring based on the log-likelihood ratio of a toxic and a non-toxic language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import broadcast, stored, text_or_empty
from encore.llm.kneser_ney import ClassLanguageModels, iter_ngram_hashes, hash_tokens
from encore.llm.samples import SampleLimit, sample_labelled_docs
from encore.llm.texts import MEGABYTE, iter_chunks, make_text_udf

NGRAM_ORDER = 2
TOXICITY_THRESHOLD = 0.5
SAMPLE_LIMIT = SampleLimit(rows=5_000, text_bytes=6 * MEGABYTE)
NUM_FOLDS = 4

# Added to the token count when normalising, so that a single word cannot flag a very short text as toxic.
LENGTH_OFFSET = 20

_NO_FOLD = NUM_FOLDS
_NEWTON_ITERATIONS = 50
_L2_PENALTY = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast per-class language models, with Platt scaling to convert their margin to a probability."""

    models: Broadcast
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        order: int = NGRAM_ORDER,
    ) -> "ToxicityModel":
        """Fit on a sample of the documents in ``labels`` (``doc_id``, ``label``; 1 is toxic).

        ``sample_limit`` caps the sample per class, which bounds the data collected and broadcast: at most
        one entry per n-gram order and sampled token. Platt scaling is fitted on out-of-fold margins.
        If there are no toxic examples, every score is 0.
        """
        spark = docs.sparkSession
        sample = sample_labelled_docs(
            docs,
            labels.withColumn("label", (F.col("label").cast("int") == 1).cast("int")),
            sample_limit,
        )
        sample = sample.withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(NUM_FOLDS)))
        counts = stored(_continuation_counts(sample, order))
        held_out = []
        for fold in range(NUM_FOLDS):
            models = broadcast(spark, _fit_class_models(counts.rows, order, fold))
            held_out.append(
                sample.filter(F.col("fold") == fold)
                .select(_log_likelihood_margin(models), "label", "weight")
                .toArrow()
            )
            models.destroy()
        models = broadcast(spark, _fit_class_models(counts.rows, order, _NO_FOLD))
        counts.discard()
        return cls(
            models,
            *_fit_platt_scaling(
                *(column.to_numpy() for column in pa.concat_tables(held_out).columns)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1. Null texts and texts without letters have a margin of 0."""
        return docs.withColumn("score", self._probability())

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._probability() < threshold)

    def _probability(self) -> Column:
        return 1 / (
            1
            + F.exp(
                -(self.slope * _log_likelihood_margin(self.models) + self.intercept)
            )
        )


def _log_likelihood_margin(models: Broadcast) -> Column:
    """Compute the per-token toxic vs. non-toxic log-likelihood ratio, relative to a text of unknown tokens.

    A signed square root is applied because the ratio varies far more for toxic texts than for non-toxic ones.
    """

    def compute_margin(texts: pa.Array) -> dict:
        log_likelihoods, lengths = models.value.log_likelihoods(texts)
        log_ratio = (
            log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
            - lengths * models.value.neutral_log_ratio()
        )
        return {
            "margin": np.sign(log_ratio)
            * np.sqrt(np.abs(log_ratio) / (lengths + LENGTH_OFFSET))
        }

    return make_text_udf(compute_margin, "margin double")(text_or_empty())[
        "margin"
    ].alias("margin")


def _continuation_counts(sample: DataFrame, order: int) -> DataFrame:
    """Count the distinct tokens preceding each n-gram, with one column per class and held-out fold."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, MEGABYTE):
            tokens, lengths = hash_tokens(batch["text"])
            label, fold = (
                np.repeat(batch[name].to_numpy(), lengths) for name in ("label", "fold")
            )
            for level, ((context, ngram), (_, extended_ngram)) in enumerate(
                islice(pairwise(iter_ngram_hashes(tokens, lengths)), order)
            ):
                columns = [
                    np.full(len(tokens), level),
                    context,
                    ngram,
                    label,
                    extended_ngram,
                    1 << fold,
                ]
                yield pa.record_batch(columns, [*keys, "label", "longer", "folds"])

    keys = ["level", "context", "gram"]
    ngrams = sample.mapInArrow(
        extract_ngrams,
        "level long, context long, gram long, label int, longer long, folds long",
    )
    count_exprs = [
        F.expr(
            f"int(count_if(label = {label} AND folds != {1 << fold})) AS count_{label}_without_{fold}"
        )
        for label in (0, 1)
        for fold in (*range(NUM_FOLDS), _NO_FOLD)
    ]
    distinct_ngrams = ngrams.groupBy(*keys, "label", "longer").agg(
        F.bit_or("folds").alias("folds")
    )
    return distinct_ngrams.groupBy(*keys).agg(*count_exprs)


def _fit_class_models(
    counts: DataFrame, order: int, held_out_fold: int
) -> ClassLanguageModels:
    non_toxic, toxic = (
        F.col(f"count_{label}_without_{held_out_fold}") for label in (0, 1)
    )
    levels = (
        counts.filter((F.col("level") == level) & (non_toxic + toxic > 0))
        for level in range(order)
    )
    return ClassLanguageModels(
        level.select("context", "gram", non_toxic, toxic).toArrow() for level in levels
    )


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A small L2 penalty keeps the slope finite for separable classes."""
    if not labels.any():
        return 0.0, -np.inf
    features, coef = np.column_stack([margins, np.ones_like(margins)]), np.zeros(2)
    penalty = np.diag([_L2_PENALTY * weights.mean() * margins.var(), 0])

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + candidate @ penalty @ candidate / 2
        )

    for _ in range(_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        hessian = (
            features.T @ (features * (weights * probs * (1 - probs))[:, None]) + penalty
        )
        step = np.linalg.pinv(hessian) @ (
            features.T @ (weights * (labels - probs)) - penalty @ coef
        )
        coef = min((coef + step / 4**backtracks for backtracks in range(8)), key=loss)
    return float(coef[0]), float(coef[1])
