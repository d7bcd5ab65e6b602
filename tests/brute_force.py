"""Plain single-machine versions of what the jobs compute, to compare against."""

import csv
import re
from pathlib import Path

import numpy as np
import pandas as pd


def read(folder: str, name: str) -> pd.DataFrame:
    """An input table."""
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_log(folder: str) -> pd.DataFrame:
    """All plays in log order, with is_train and row_id."""
    train = (
        read(folder, "train_plays")
        .rename(columns={"row_no": "row_id"})
        .assign(is_train=1)
    )
    test = (
        read(folder, "test_plays").rename(columns={"id": "row_id"}).assign(is_train=0)
    )
    return pd.concat(
        [train.sort_values("row_id"), test.sort_values("row_id")], ignore_index=True
    )


def with_first_artist(log: pd.DataFrame, folder: str) -> pd.DataFrame:
    """Add each play's first artist; uncatalogued songs take the one that sorts first."""
    names = read(folder, "songs").set_index("song_id").artist_name.fillna("nan")
    artists = log.song_id.map(
        names.map(lambda name: re.split(r"[\\|/;]", name)[0].strip())
    )
    return log.assign(artist=artists.fillna(artists.dropna().min()))


def low_rank_cells(log: pd.DataFrame, item: str, rank: int) -> np.ndarray:
    """Each play's cell in the best approximation of that rank of the user-by-item play counts."""
    counts = pd.crosstab(log.msno, log[item])
    u, sigma, vt = np.linalg.svd(counts.to_numpy(float), full_matrices=False)
    approximation = (u[:, :rank] * sigma[:rank]) @ vt[:rank]
    return approximation[
        counts.index.get_indexer(log.msno), counts.columns.get_indexer(log[item])
    ]


def auc(labels, scores) -> float:
    """The share of (positive, negative) pairs that the positive wins, ties counting half."""
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def mean_log_loss(labels, probabilities) -> float:
    """The mean of -ln(probability given to the true label)."""
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def source_type_auc(folder: str, row_ids) -> float:
    """The AUC on these labelled plays of scoring each by its source type's replay rate."""
    plays = read(folder, "train_plays").set_index("row_no")
    rates = plays.groupby("source_type", dropna=False).target.transform("mean")
    return auc(plays.target[row_ids], rates[row_ids])


def read_csv_folder(folder: str | Path) -> list[dict[str, str]]:
    """The records of a folder of header CSV files, in file order."""
    records = []
    for file in sorted(Path(folder).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def assert_prediction_file(folder: str | Path, scores: dict[int, float]) -> None:
    """The folder holds exactly these scores as id and target, in id order."""
    written = [
        (int(record["id"]), float(record["target"]))
        for record in read_csv_folder(folder)
    ]
    assert written == sorted(scores.items())
