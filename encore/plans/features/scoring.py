"""Test tables for scoring with an externally trained model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from encore.columns import ARTIST, LABEL, NAN_TEXT, SEQ, SONG, SOURCES, USER
from encore.functions.cleaning import as_category, log_scale
from encore.operators.aggregates import count_by_key, frequency_encode
from encore.operators.cleaning import align_schema, downcast, fill_text
from encore.operators.encoding import Dictionary
from encore.operators.joins import join_vectors, join_dimensions
from encore.operators.log import add_event_index, split_train_test
from encore.operators.windows import with_previous_item
from encore.plans.factors.taste import fit_song_factors
from encore.plans.preprocessing.counts import SONG_RANK
from encore.plans.preprocessing.ids import UNKNOWN_CATEGORY
from encore.session import run_in_parallel
from encore.sources.parquet import write_parquet
from encore.sources.tables import Tables
from encore.workspace import cleans_up, materialize, resolve_output_dir

logger = logging.getLogger(__name__)

PLAY_COLUMNS = ("id", USER, SONG, *SOURCES, "before_song_id")
DIMENSION_COLUMNS = ("bd", "user_cnt", "song_length", ARTIST, "song_cnt", "artist_cnt")


@cleans_up
def scoring_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test plays with previous song, popularity counts and latent factors, downcast to 32-bit types.

    The encoding also covers members and songs with no plays, and missing values are filled with 0.
    Returns the table without its factor columns.
    """
    path = f"{resolve_output_dir(spark, data_dir, output_dir)}/scoring_table"
    tables = Tables(spark, data_dir)
    plays = fill_text(tables.plays.drop(LABEL), SOURCES, NAN_TEXT)
    members = tables["members"].select(USER, "bd")
    songs = fill_text(
        tables["songs"].select(SONG, "song_length", ARTIST), [ARTIST], UNKNOWN_CATEGORY
    )
    dictionary = Dictionary.fit(
        *[plays.select(*columns).distinct() for columns in ([USER], [SONG], SOURCES)],
        members.select(USER),
        songs.select(SONG, ARTIST),
    )
    encoded_plays = add_event_index(
        dictionary.encode(plays, [*SOURCES, USER, SONG], all_known=True)
    )
    user_vectors, song_vectors = fit_song_factors(encoded_plays, SONG_RANK).tables(
        SONG_RANK
    )

    songs = frequency_encode(songs, [ARTIST]).select(
        *songs.columns, log_scale(f"{ARTIST}_count").alias("artist_cnt")
    )
    members, songs = dictionary.encode(members, [USER]), dictionary.encode(
        songs, [ARTIST, SONG]
    )
    user_features, song_features = run_in_parallel(
        spark,
        lambda: _build_dimension_features(
            encoded_plays, members, USER, "user_cnt", user_vectors, "member_component"
        ),
        lambda: _build_dimension_features(
            encoded_plays, songs, SONG, "song_cnt", song_vectors, "song_component"
        ),
    )
    _, test_df = split_train_test(with_previous_item(encoded_plays, USER, SONG))
    scoring_df = join_dimensions(
        test_df.drop(SEQ),
        {USER: user_features, SONG: song_features},
        source=encoded_plays,
        together=USER,
    )
    base_columns = [*PLAY_COLUMNS, *DIMENSION_COLUMNS]
    scoring_df = scoring_df.selectExpr(
        *base_columns, *scoring_df.drop(*base_columns).columns
    )
    return write_parquet(downcast(scoring_df, keep=["id"]), path).select(*base_columns)


def _build_dimension_features(
    plays: DataFrame,
    dimension: DataFrame,
    key: str,
    count: str,
    vectors: DataFrame,
    prefix: str,
) -> DataFrame:
    """Return the dimension attributes, log-scaled play count and latent factors for each key in ``plays``.

    The count is 0 for keys missing from ``dimension``.
    """
    features = count_by_key(plays, key, count).join(
        dimension.withColumn("_listed", F.lit(True)), key, "left"
    )
    features = features.withColumn(
        count, F.when(F.col("_listed"), log_scale(count))
    ).drop("_listed")
    features = join_vectors(features, vectors, key, prefix, SONG_RANK)
    return materialize(downcast(features.fillna(0), keep=[key]))


def align_test_schema(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    numbers: tuple[str, ...] = ("bd", "song_length"),
) -> DataFrame:
    """Align a stored test table with the train table's schema so that the trained model can score it.

    The result has ``id`` followed by the train features in their original order. Features missing from test are
    filled with -1 and logged. All features except those in ``numbers`` are cast to categorical strings.
    """
    test_df = spark.read.parquet(test_path)
    feature_fields = [
        field for field in spark.read.parquet(train_path).schema if field.name != LABEL
    ]
    aligned_df, missing_columns = align_schema(
        test_df, StructType([test_df.schema["id"], *feature_fields])
    )
    if missing_columns:
        logger.warning(
            "%s lacks the columns %s: filled with -1",
            test_path,
            ", ".join(missing_columns),
        )
    categorical_columns = {
        field.name: as_category(field.name, isinstance(field.dataType, NumericType))
        for field in feature_fields
        if field.name not in numbers
    }
    return aligned_df.replace(float("nan"), None).withColumns(categorical_columns)
