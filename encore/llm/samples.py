"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import select_docs_with_id, stored
from encore.operators.skew import repartition_by_block
from encore.session import create_small_df

MAX_LABELS = 1000
SAMPLE_PARTITIONS = 8


@dataclass(frozen=True)
class SampleLimit:
    """At most so many texts and bytes of text, in all or for each label."""

    rows: int
    text_bytes: int
    per_label: bool = True


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit
) -> DataFrame:
    """A stored table of whole ``text``, its hash ``key``, ``label`` and ``weight``: for how many texts a row stands.

    ``labels`` holds ``doc_id`` and ``label``; rows in which either is null are ignored. Copies of a text
    count once per label. Texts are taken in the order of their hashes until the bound is reached, so the
    sample does not depend on partitioning. One that would fill a quarter of the bound is passed over.
    """
    texts = select_docs_with_id(docs).withColumn("key", F.xxhash64("text"))
    sizes = texts.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    labelled = sizes.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    stratum = F.xxhash64("label") if bound.per_label else F.lit(0)
    eligible = labelled.where(F.col("bytes") <= bound.text_bytes // 4)
    candidates = stored(
        eligible.select(stratum.alias("stratum"), "label", "key", "bytes").distinct()
    ).rows

    populations = candidates.groupBy("stratum").count().take(MAX_LABELS + 1)
    if len(populations) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    # The spare entry gives the map its type when nothing is labelled.
    population = F.create_map(
        *[F.lit(value) for row in populations or [(0, 0)] for value in row]
    )[F.col("stratum")]
    # Only the smallest hashes can be within the bound, so only twice the bound of keys and sizes is collected.
    likely = candidates.where(
        (F.col("key") / 2.0**64 + 0.5) * population <= 2 * bound.rows + 100
    )
    ranked = (
        likely.withColumn("population", population)
        .toArrow()
        .to_pandas()
        .sort_values(["key", "label"])
    )
    so_far = ranked.groupby("stratum")
    fitting = ranked[
        (so_far.cumcount() < bound.rows)
        & (so_far["bytes"].cumsum() <= bound.text_bytes)
    ]
    weight = fitting.population / fitting.groupby("stratum").key.transform("size")
    layout = f"key long, label {dict(labels.dtypes)['label']}, weight double"
    chosen = create_small_df(
        docs.sparkSession, list(zip(fitting.key, fitting.label, weight)), layout
    )

    sample = (
        texts.join(F.broadcast(chosen), "key")
        .select("key", "text", "label", "weight")
        .distinct()
    )
    spread = sample.withColumn(
        "part", F.pmod("key", F.lit(SAMPLE_PARTITIONS)).cast("int")
    )
    return stored(
        repartition_by_block(spread, "part", SAMPLE_PARTITIONS).sortWithinPartitions(
            "key", "label"
        )
    ).rows
