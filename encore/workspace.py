"""Folders on the cluster's shared storage: scratch tables and atomically published outputs.

Intermediate results go below ``spark.checkpoint.dir``, so they outlive any executor. Outputs are
written under a hidden name and renamed when complete. Nothing is ever overwritten, and only a
run's own scratch tables are ever removed.
"""

import hashlib
import json
import posixpath
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

_setup_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="encore-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, inside the current :func:`scratch_scope` if there is one."""
    parent_dir = (
        _current_scope.get()
        or f"{get_shared_root(spark)}/scratch-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized to a new scratch directory and read back as ``rows``.

    Set ``packed`` for incompressible binary data to disable compression and dictionary encoding.
    """

    def __init__(
        self, df: DataFrame, packed: bool = False, compression: str = "snappy"
    ):
        spark = df.sparkSession
        self._path = new_scratch_path(spark)
        with eager_shuffle_cleanup(spark):
            df.write.options(
                **(_UNCOMPRESSED_OPTIONS if packed else {"compression": compression})
            ).parquet(self._path)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete this table's scratch directory."""
        _delete_scratch_dir(self.rows.sparkSession, self._path)


class ScratchFolder:
    """A new scratch directory at ``path`` for multiple tables with different lifetimes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark)

    def discard(self, name: str) -> None:
        """Delete the data that this run wrote under ``name`` in this directory."""
        _delete_scratch_dir(self._spark, f"{self.path}/{name}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table and return that table.

    This cuts lineage, lets later passes read only the columns they need, and gives joins a
    measured size in place of an estimate.
    """
    return ScratchTable(df).rows


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    Overrides are reference-counted and may overlap across threads. The last to exit restores the original value.
    """
    override_key = spark, name
    with _setup_lock:
        if override_key not in _conf_override_counts:
            _original_conf_values[override_key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _conf_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _setup_lock:
            _conf_override_counts[override_key] -= 1
            if not _conf_override_counts[override_key]:
                del _conf_override_counts[override_key]
                spark.conf.set(name, _original_conf_values.pop(override_key))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as each query in the block finishes, without waiting for garbage collection."""
    return session_setting(spark, SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch tables in a new folder of their own, and remove that folder afterwards.

    The block is also :func:`releasing_shuffles`, so it holds the shuffle files of running queries only.
    """
    scope_dir = new_scratch_path(spark)
    token = _current_scope.set(scope_dir)
    try:
        with eager_shuffle_cleanup(spark):
            yield
    finally:
        _current_scope.reset(token)
        _delete_scratch_dir(spark, scope_dir)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job in a :func:`scratch_scope`. Its result must not read from scratch tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir``, which must be outside ``data_dir``, or a new unique path if it is ``None``."""
    if output_dir is None:
        return f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
    if _qualify_path(spark, output_dir).startswith(_qualify_path(spark, data_dir)):
        raise ValueError(
            f"refusing to write to {output_dir}: it lies within the input {data_dir}"
        )
    return output_dir.rstrip("/")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Readers never see partial output, and an interrupted run can safely be retried.
    """
    require_path_absent(spark, path)
    parent_dir, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent_dir, f".{name}.draft-{uuid.uuid4().hex}")
    with eager_shuffle_cleanup(spark):
        yield staging_path
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a file or directory staged by this run to its final path, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {path}")


def compute_digest(value: Any) -> str:
    """Return a truncated SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:20]


def ensure_folder_matches(
    spark: SparkSession, directory: str, label: str, metadata: Any
) -> None:
    """Record the digest of ``metadata`` in a marker file; raise if the directory has a different one for ``label``."""
    fs, marker = _get_filesystem_and_path(
        spark, f"{directory}/_{label}-{compute_digest(metadata)}"
    )
    fs.mkdirs(marker.getParent())
    existing_names = {
        status.getPath().getName() for status in fs.listStatus(marker.getParent())
    }
    if any(
        name.startswith(f"_{label}-") for name in existing_names - {marker.getName()}
    ):
        raise FileExistsError(
            f"{directory} holds work that was made from other {label}; name a new folder"
        )
    fs.createNewFile(marker)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is never overwritten")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as a model's feature list, to a new JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a directory that this run allocated with :func:`new_scratch_path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
