"""Interaction features computed from stored field embeddings, without running model inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import (
    MEMBER_CATEGORIES,
    PLAY_KEY,
    SONG,
    SOURCES,
    UNKNOWN_TEXT,
    USER,
)
from encore.functions import vectors
from encore.models.architectures import DeepFM, Field
from encore.models.networks import Network
from encore.operators.cleaning import fill_text
from encore.operators.joins import Lookup, join_lookups, join_lookups_by_short_keys
from encore.plans.features.neural import with_tokens
from encore.sources.tables import Tables
from encore.workspace import materialize


def fm_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each play's FM pairwise interaction term over all nine DeepFM fields and over the seven side fields.

    The side fields are all fields except user and song.
    """
    tables = Tables(spark, data_dir)
    fields = DeepFM().fields
    plays = materialize(with_tokens(tables.plays, tables["members"], tables["songs"]))
    embedded = with_field_vectors(
        plays, tables["model_embeddings"].filter("model_name = 'deepfm'"), fields
    )
    side_fields = [field for field in fields if field.column not in (USER, SONG)]
    return embedded.select(
        *PLAY_KEY,
        vectors.fm_interaction(*[f"{field.name}_vec" for field in fields]).alias(
            "fm_term"
        ),
        vectors.fm_interaction(*[f"{field.name}_vec" for field in side_fields]).alias(
            "side_term"
        ),
    )


def combine_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the NeuMF input vectors for each test play.

    These are the element-wise product of the user and song embeddings, the user embedding plus the
    member's offset, and the concatenation of the three source embeddings.
    """
    tables = Tables(spark, data_dir)
    network = Network.from_tables(tables, "neumf")
    plays = fill_text(tables["test_plays"], SOURCES, UNKNOWN_TEXT)
    users = materialize(with_tokens(plays.select(USER).distinct(), tables["members"]))

    def join_embeddings(
        df: DataFrame,
        field_names: Sequence[str],
        *others: Lookup,
        together: str | None = None,
    ) -> DataFrame:
        fields = [
            field for field in network.architecture.fields if field.name in field_names
        ]
        return with_field_vectors(
            df, network.embeddings, fields, *others, together=together
        )

    # The offset depends on three low-cardinality columns, so compute it once per distinct combination.
    layer_inputs = vectors.combine_vectors(
        "concat", *[f"{name}_vec" for name in MEMBER_CATEGORIES], F.array(F.lit(1.0))
    )
    combinations = join_embeddings(
        users.select(*MEMBER_CATEGORIES).distinct(), MEMBER_CATEGORIES
    ).withColumn("inputs", layer_inputs)
    weights = F.from_json(
        F.lit(str(network.layers["meta"].T.tolist())), "array<array<double>>"
    )
    offset = F.expr(
        "transform(units, unit -> aggregate(zip_with(unit, inputs, (w, x) -> w * x), 0d, (a, b) -> a + b))"
    )
    offsets = materialize(
        combinations.withColumn("units", weights).select(
            *MEMBER_CATEGORIES, offset.alias("offset")
        )
    )

    # Join the member categories with the user embeddings, so the plays are shuffled once and never materialized.
    joined = join_embeddings(
        plays,
        ["gmf_user", "gmf_song", "mlp_user", *SOURCES],
        Lookup(users, USER),
        together=USER,
    )
    joined = fill_text(joined, MEMBER_CATEGORIES, UNKNOWN_TEXT)
    return join_lookups(
        joined, Lookup(offsets, MEMBER_CATEGORIES), source=users
    ).select(
        "id",
        vectors.combine_vectors("product", "gmf_user_vec", "gmf_song_vec").alias(
            "product_vec"
        ),
        vectors.combine_vectors("sum", "mlp_user_vec", "offset").alias("user_vec"),
        vectors.combine_vectors("concat", *[f"{name}_vec" for name in SOURCES]).alias(
            "source_vec"
        ),
    )


def with_field_vectors(
    plays: DataFrame,
    embeddings: DataFrame,
    fields: Sequence[Field],
    *others: Lookup,
    together: str | None = None,
) -> DataFrame:
    """Add a ``NAME_vec`` column per field with the embedding of the play's token, or zeros if it has none.

    ``others`` are additional lookups to join along with the embeddings.
    """
    estimated_bytes = F.expr("sum(octet_length(token) + 4 * size(vec) + 48)")
    bytes_by_field = dict(
        embeddings.groupBy("field_name").agg(estimated_bytes).collect()
    )
    lookups, filled_columns = [], {}
    for name, column, dim in fields:
        field_embeddings = embeddings.filter(F.col("field_name") == name).selectExpr(
            f"token AS {column}", f"vec AS {name}_vec"
        )
        lookups.append(Lookup(field_embeddings, column, bytes_by_field.get(name, 0)))
        filled_columns[f"{name}_vec"] = F.expr(
            f"coalesce({name}_vec, array_repeat(0f, {dim}))"
        )
    return join_lookups_by_short_keys(
        plays, *lookups, *others, keys=(USER, SONG), together=together
    ).withColumns(filled_columns)
