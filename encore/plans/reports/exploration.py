"""Exploratory data analysis of replay behaviour in the labelled plays."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import LABEL, SONG, USER
from encore.operators.cleaning import filter_range
from encore.operators.exploration import (
    approx_top_values,
    kernel_density,
    histogram,
    label_counts,
    rollup_label_counts,
    top_values,
)
from encore.operators.ordering import with_row_index
from encore.operators.sampling import DEFAULT_SEED, sample_rows
from encore.session import run_in_parallel
from encore.sources.parquet import write_parquet
from encore.sources.tables import Tables
from encore.workspace import materialize, resolve_output_dir

TOP_K = 10
MILLISECONDS_PER_MINUTE = 60_000

# Valid ranges for song length in milliseconds and for age. Both bounds are exclusive.
VALID_LENGTH_RANGE_MS = (30_000, 900_000)
VALID_AGE_RANGE = (10, 80)

LENGTH_BINS, AGE_BINS = 50, 30
DENSITY_POINTS = 200
MIN_DENSITY = 1e-12


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the labelled plays."""
    counts = label_counts(Tables(spark, data_dir)["train_plays"])
    labels = counts.selectExpr(
        f"stack(2, 0, n_no_replay, 1, n_replay) AS ({LABEL}, n_plays)",
        "n_replay",
        "n_replay + n_no_replay AS n_total",
    )
    ratio_exprs = ("n_plays / n_total AS share", "n_replay / n_total AS replay_ratio")
    return labels.filter("n_plays > 0").selectExpr(
        LABEL, "n_plays", "n_total", *ratio_exprs
    )


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replays and non-replays for the ten most frequent tabs and for each gender."""
    tables = Tables(spark, data_dir)
    plays = tables["train_plays"]
    tab_counts = _build_report_section(
        label_counts(plays, "source_system_tab"), "dimension"
    )
    gender_counts = _build_report_section(
        _count_labels_by_attribute(plays, tables["members"], USER, "gender"),
        "dimension",
    )
    return (
        tab_counts.orderBy(F.desc(F.expr("n_replay + n_no_replay")), "category")
        .limit(TOP_K)
        .union(gender_counts)
    )


def replay_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source types by replay rate, including the overall rate for comparison."""
    counts = label_counts(Tables(spark, data_dir)["train_plays"], "source_type")
    rates = counts.selectExpr(
        "*", "n_replay + n_no_replay AS n_plays", "n_replay / n_plays AS replay_rate"
    )
    ranked = with_row_index(
        rates,
        [F.isnull("source_type"), F.desc("replay_rate"), "source_type"],
        "position",
    )
    overall_rate = ranked.selectExpr("sum(n_replay) / sum(n_plays)").scalar()
    return ranked.filter("source_type IS NOT NULL").select(
        "source_type",
        "n_plays",
        "replay_rate",
        overall_rate.alias("overall_rate"),
        F.expr("int(position + 1) AS rank_no"),
    )


def top_songs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most played songs in the labelled plays."""
    return top_values(
        Tables(spark, data_dir)["train_plays"], SONG, k
    ).withColumnRenamed("count", "n_plays")


def approx_top_songs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Estimate the ``k`` most played songs across all plays, without an exact count per song."""
    return approx_top_values(Tables(spark, data_dir).plays, SONG, k).withColumnRenamed(
        "count", "approx_plays"
    )


def label_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of song length in minutes and listener age by label, excluding out-of-range values."""
    tables = Tables(spark, data_dir)
    return _build_histograms(tables["train_plays"], tables)


def song_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of song length in minutes, for replays and non-replays."""
    tables = Tables(spark, data_dir)
    length_counts = _count_labels_by_valid_length(tables["train_plays"], tables)
    with_minutes = length_counts.withColumn(
        "minutes", F.col("song_length") / MILLISECONDS_PER_MINUTE
    )
    densities = kernel_density(with_minutes, "minutes", DENSITY_POINTS)
    return densities.withColumn(
        "density", F.expr(f"if(density < {MIN_DENSITY}, 0, density)")
    )


def sampled_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute replay rates overall and by tab, source type and gender from a single sample.

    Also writes the top songs and histograms of the same sample to ``output_dir``.
    """
    output_dir = resolve_output_dir(spark, data_dir, output_dir)
    tables = Tables(spark, data_dir)
    sample = materialize(sample_rows(tables["train_plays"], "row_no", fraction, seed))
    top_songs_df = top_values(sample, SONG, TOP_K).withColumnRenamed("count", "n_plays")
    run_in_parallel(
        spark,
        lambda: write_parquet(top_songs_df, f"{output_dir}/top_songs"),
        lambda: write_parquet(
            _build_histograms(sample, tables), f"{output_dir}/histograms"
        ),
    )
    sections = [
        label_counts(sample.withColumn("all", F.lit("all")), "all"),
        label_counts(sample, "source_system_tab"),
        label_counts(sample, "source_type"),
        _count_labels_by_attribute(sample, tables["members"], USER, "gender"),
    ]
    counts = reduce(
        DataFrame.union,
        [_build_report_section(section, "section") for section in sections],
    )
    counts = counts.withColumn("n_sampled", F.expr("n_replay + n_no_replay"))
    return counts.selectExpr(
        "section",
        "category",
        "n_sampled",
        "n_replay",
        "n_replay / n_sampled AS replay_rate",
    )


def _count_labels_by_attribute(
    plays: DataFrame, dimension: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Count labels by a dimension attribute, pre-aggregating the plays by join key before the join."""
    return rollup_label_counts(label_counts(plays, key).join(dimension, key), attribute)


def _build_report_section(counts: DataFrame, name: str) -> DataFrame:
    """Reshape one column's label counts to (``name``, category, counts), dropping the null category."""
    group_column = counts.columns[0]
    categories = counts.withColumnRenamed(group_column, "category").filter(
        "category IS NOT NULL"
    )
    return categories.select(F.lit(group_column).alias(name), "*")


def _count_labels_by_valid_length(plays: DataFrame, tables: Tables) -> DataFrame:
    songs = filter_range(tables["songs"], "song_length", *VALID_LENGTH_RANGE_MS)
    return materialize(_count_labels_by_attribute(plays, songs, SONG, "song_length"))


def _build_histograms(plays: DataFrame, tables: Tables) -> DataFrame:
    members = filter_range(tables["members"], "bd", *VALID_AGE_RANGE)
    # Bin lengths in whole milliseconds to keep the bin edges exact, then convert the edges to minutes.
    length_hist, age_hist = run_in_parallel(
        tables.spark,
        lambda: histogram(
            _count_labels_by_valid_length(plays, tables), "song_length", LENGTH_BINS
        ),
        lambda: histogram(
            materialize(_count_labels_by_attribute(plays, members, USER, "bd")),
            "bd",
            AGE_BINS,
        ),
    )
    minutes_hist = length_hist.withColumns(
        {
            edge: F.col(edge) / MILLISECONDS_PER_MINUTE
            for edge in ("bin_low", "bin_high")
        }
    )
    return minutes_hist.selectExpr("'minutes' AS variable", "*").union(
        age_hist.selectExpr("'age'", "*")
    )
