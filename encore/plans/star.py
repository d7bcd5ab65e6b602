"""A star schema of plays (fact table) with users and songs (dimensions), joined as late as possible.

User-level and song-level features are computed once per user or song. The much larger plays table
is joined last, and is shuffled with compact surrogate keys in place of its two ids.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import SONG, USER
from encore.models.fitted import ArtifactStore
from encore.operators.cleaning import fill_text
from encore.operators.encoding import Dictionary
from encore.operators.joins import join_dimensions, short_key
from encore.session import run_in_parallel
from encore.sources.tables import Tables
from encore.workspace import materialize


def count_plays_by_key(
    plays: DataFrame, key: str, dimension: DataFrame | None = None
) -> DataFrame:
    """Compute n_plays and n_train for each key in ``plays``, and left join ``dimension`` if given."""
    counts = plays.groupBy(key).agg(
        F.expr("count(1) AS n_plays"), F.expr("sum(is_train) AS n_train")
    )
    return counts if dimension is None else counts.join(dimension, key, "left")


@dataclass(frozen=True)
class Star:
    """Train and test plays, dimensions with one row per user or song with plays, and both surrogate key expressions."""

    plays: DataFrame
    users: DataFrame
    songs: DataFrame
    short_keys: Mapping[str, Column]

    @classmethod
    def of(
        cls,
        tables: Tables,
        members: DataFrame | None = None,
        songs: DataFrame | None = None,
    ) -> "Star":
        """Build a star schema from the raw tables, optionally overriding members and songs.

        Both dimensions are materialized so that their play counts are computed only once.
        """
        plays = tables.plays

        def build_dimension(
            key: str, table_name: str, override: DataFrame | None
        ) -> tuple[DataFrame, Column]:
            dimension = materialize(
                count_plays_by_key(
                    plays, key, tables[table_name] if override is None else override
                )
            )
            return dimension, short_key(dimension, key)

        jobs = partial(build_dimension, USER, "members", members), partial(
            build_dimension, SONG, "songs", songs
        )
        dimensions, surrogate_keys = zip(*run_in_parallel(tables.spark, *jobs))
        return cls(plays, *dimensions, dict(zip((USER, SONG), surrogate_keys)))

    def shortened(self, df: DataFrame) -> DataFrame:
        """Replace the user and song ids in ``df`` with surrogate keys. The ids must come from this star schema."""
        return df.withColumns(
            {
                key: surrogate
                for key, surrogate in self.short_keys.items()
                if key in df.columns
            }
        )

    def as_text(self, columns: Sequence[str], fill_value: str) -> "Star":
        """Cast ``columns`` to string in every table that has them, replacing nulls with ``fill_value``."""
        tables = (self.plays, self.users, self.songs)
        return Star(
            *[
                fill_text(table, _get_dimension_columns(table, columns), fill_value)
                for table in tables
            ],
            self.short_keys,
        )

    def fit_dictionary(
        self, columns: Sequence[str], artifact_store: ArtifactStore | None = None
    ) -> Dictionary:
        """Fit an encoding dictionary on both keys and on the values of ``columns`` that occur in any play."""
        return (artifact_store or ArtifactStore(self.plays.sparkSession)).dictionary(
            "codes",
            self.plays.select(*_get_dimension_columns(self.plays, columns)).distinct(),
            self.users.select(USER, *_get_dimension_columns(self.users, columns)),
            self.songs.select(SONG, *_get_dimension_columns(self.songs, columns)),
        )

    def coded_plays(self, dictionary: Dictionary, columns: Sequence[str]) -> DataFrame:
        """Return the :meth:`shortened` plays with the play-level ``columns`` encoded, using -1 for missing codes."""
        return dictionary.encode(
            self.shortened(self.plays),
            _get_dimension_columns(self.plays, columns),
            missing=-1,
        )

    def coded(
        self,
        dictionary: Dictionary,
        columns: Sequence[str],
        plays: DataFrame | None = None,
        cluster_by: str | None = None,
    ) -> DataFrame:
        """Join the plays to both dimensions, encoding the keys and ``columns`` and using -1 for missing codes.

        ``plays`` optionally supplies the result of :meth:`coded_plays` with extra columns. ``cluster_by`` is the
        key whose plays should stay adjacent, because its dimension contributes the most columns.
        """

        def encode_dimension(df: DataFrame, key: str) -> DataFrame:
            fields = {
                f"_{key}": key,
                **{column: column for column in _get_dimension_columns(df, columns)},
            }
            df = df.drop("n_plays", "n_train").withColumn(f"_{key}", F.col(key))
            return materialize(
                dictionary.encode(self.shortened(df), fields, missing=-1)
            )

        users, songs = run_in_parallel(
            self.plays.sparkSession,
            lambda: encode_dimension(self.users, USER),
            lambda: encode_dimension(self.songs, SONG),
        )
        facts = self.coded_plays(dictionary, columns) if plays is None else plays
        joined = join_dimensions(
            facts,
            {USER: users, SONG: songs},
            source=self.shortened(self.plays),
            together=cluster_by,
        )
        return joined.drop(USER, SONG).withColumnsRenamed(
            {f"_{USER}": USER, f"_{SONG}": SONG}
        )


def _get_dimension_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    non_key_columns = set(df.columns) - {USER, SONG}
    return [column for column in columns if column in non_key_columns]
