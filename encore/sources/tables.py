"""Input tables and their declared schemas."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import SOURCES
from encore.operators.cleaning import require_columns
from encore.operators.log import union_train_test
from encore.session import run_in_parallel
from encore.sources.csv import read_csv
from encore.workspace import ensure_folder_matches, compute_digest, exists

_PLAY_COLUMN_TYPES = {
    "msno": "string",
    "song_id": "string",
    **dict.fromkeys(SOURCES, "string"),
}

SCHEMAS = {
    "train_plays": {"row_no": "bigint", **_PLAY_COLUMN_TYPES, "target": "int"},
    "test_plays": {"id": "bigint", **_PLAY_COLUMN_TYPES},
    "members": {
        "msno": "string",
        "city": "int",
        "bd": "int",
        "gender": "string",
        "registered_via": "int",
        "registration_init_time": "bigint",
        "expiration_date": "bigint",
    },
    "songs": {
        "song_id": "string",
        "song_length": "double",
        "genre_ids": "string",
        "artist_name": "string",
        "composer": "string",
        "lyricist": "string",
        "language": "double",
    },
    "song_extra_info": {"song_id": "string", "isrc": "string"},
    "song_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "song_text_vectors": {"song_id": "string", "vec": "array<float>"},
    "model_embeddings": {
        "model_name": "string",
        "field_name": "string",
        "token": "string",
        "vec": "array<float>",
    },
    "model_layers": {
        "model_name": "string",
        "layer_name": "string",
        "unit_no": "int",
        "bias": "float",
        "weights": "array<float>",
    },
    "holdout_scores": {
        "row_no": "bigint",
        "model_name": "string",
        "is_logit": "boolean",
        "score": "double",
    },
    "test_scores": {"id": "bigint", "target": "double"},
    "metric_log_lines": {
        "run_id": "bigint",
        "segment_no": "int",
        "split_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "booster_features": {
        "feature_no": "int",
        "feature_name": "string",
        "kind": "string",
        "source_columns": "array<string>",
        "base_value": "double",
        "weights": "array<float>",
    },
    "booster_dictionaries": {
        "feature_name": "string",
        "token": "string",
        "code": "bigint",
    },
    "booster_nodes": {
        "tree_no": "int",
        "node_no": "int",
        "feature_no": "int",
        "left_codes": "array<bigint>",
        "threshold": "double",
        "missing_left": "boolean",
        "left_no": "int",
        "right_no": "int",
        "leaf_value": "double",
    },
}

RAW_TABLES = ("train_plays", "test_plays", "members", "songs", "song_extra_info")

# Alternative file names accepted for the play tables.
_TABLE_ALIASES = {"train_plays": "train", "test_plays": "test"}


class Tables:
    """Lazy loader for the input tables in a directory, each stored as ``NAME.parquet`` or ``NAME.csv`` with a header.

    Columns are resolved by name and cast to the declared types, and NaN is read as null. A CSV of
    labelled plays may omit ``row_no``, in which case line order determines play order.
    DataFrames passed as ``overrides`` take precedence over the tables in the directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = data_dir.rstrip("/")
        self._opened = overrides

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._opened or self._find(name) is not None

    def fingerprint(self, name: str) -> str:
        """Return a content hash independent of row order and file layout, using one scan and no row shuffle."""
        df = self[name]
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return compute_digest(
            list(
                map(
                    str,
                    df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20)"))).first(),
                )
            )
        )

    def claim(self, work_dir: str) -> None:
        """Tag a resumable work directory with the raw table fingerprints; raise if it was built from other inputs."""
        ensure_folder_matches(self.spark, work_dir, "inputs", self._raw_fingerprints)

    def require(self, *names: str) -> None:
        """Check that the given tables exist, raising a ``FileNotFoundError`` that lists all missing ones."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise FileNotFoundError(
                f"{self.folder} lacks the input tables {', '.join(missing)} (.parquet or .csv)"
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    @cached_property
    def plays(self) -> DataFrame:
        """The union of labelled and unlabelled plays, keyed by ``is_train`` and ``row_id``."""
        return union_train_test(self["train_plays"], self["test_plays"])

    @cached_property
    def _raw_fingerprints(self) -> list[str]:
        return run_in_parallel(
            self.spark,
            *[partial(self.fingerprint, name) for name in RAW_TABLES if self.has(name)],
        )

    def _find(self, name: str) -> str | None:
        stems = dict.fromkeys([name, _TABLE_ALIASES.get(name, name)])
        candidate_paths = (
            f"{self.folder}/{stem}.{suffix}"
            for stem in stems
            for suffix in ("parquet", "csv")
        )
        return next(
            (path for path in candidate_paths if exists(self.spark, path)), None
        )

    def _open(self, name: str) -> DataFrame:
        schema, path = SCHEMAS[name], self._find(name)
        if path is None:
            self.require(name)
        if path.endswith(".csv"):
            df = read_csv(
                self.spark,
                path,
                schema,
                line_number="row_no" if name == "train_plays" else None,
            )
        else:
            df = self.spark.read.parquet(path)
            require_columns(df, schema, path)
        return df.selectExpr(
            *[
                _cast_to_declared_type(column, data_type)
                for column, data_type in schema.items()
            ]
        )


def _cast_to_declared_type(column: str, data_type: str) -> str:
    cast_expr = f"CAST({column} AS {data_type})"
    return (
        f"nanvl({cast_expr}, NULL) AS {column}"
        if data_type == "double"
        else f"{cast_expr} AS {column}"
    )
