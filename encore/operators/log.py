"""Operations on the play log: the ordered training events followed by the test events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import LABEL, SEQ
from encore.functions.cleaning import ColumnOrName
from encore.operators.ordering import with_row_index


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test tables, keyed by ``is_train`` and ``row_id``; missing columns are null."""
    train = train.selectExpr("1 AS is_train", "row_no AS row_id", "* EXCEPT (row_no)")
    test = test.selectExpr("0 AS is_train", "id AS row_id", "* EXCEPT (id)")
    return train.unionByName(test, allowMissingColumns=True)


def split_train_test(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reverse :func:`union_train_test`, returning the train table with ``row_no`` and the test table with ``id``."""
    other_cols = "* EXCEPT (is_train, row_id)"
    train = log.filter("is_train = 1").selectExpr("row_id AS row_no", other_cols)
    test = log.filter("is_train = 0").selectExpr("row_id AS id", other_cols).drop(LABEL)
    return train, test


def add_event_index(log: DataFrame) -> DataFrame:
    """Add ``seq``, each event's consecutive 0-based index in the log. The result is materialized."""
    return with_row_index(log, [F.desc("is_train"), "row_id"], SEQ)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, taking ``columns`` from the first row by ``order_by``, including nulls."""
    first_row = F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_first")
    return df.groupBy(key).agg(first_row).select(key, "_first.*")
