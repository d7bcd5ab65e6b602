"""Test saved models on unseen plays: nothing is refitted, and new users are counted separately."""

import json

import numpy as np
import pandas as pd
import pytest

from encore.models.fitted import ArtifactStore
from tests.brute_force import read
from tests.odd_tables import write_table


def test_frozen_store_raises_on_missing_artifact(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="were not saved"):
        ArtifactStore(spark, str(tmp_path), frozen=True).value("rates", lambda: 1)
