"""Tests for computing the modes of many double columns, checked against the unpivot-based implementation."""

import math

import numpy as np
import pytest

from patronage.features import tables
from patronage.operators.cells import UnpivotedTable
from patronage.operators.columns import create_local_df
from patronage.operators.impute import compute_modes
from patronage.operators.wide_modes import compute_wide_modes
from patronage.sources.workspace import Workspace
from tests.support import column

COLUMN_CASES = {
    "never first in a task": [1.0, 1.0, 9.0, 2.0, 2.0, 9.0, 3.0, 3.0, 9.0],
    "tied": [5.0, -2.5, 5.0, -2.5, math.nan, math.nan, None, None, None],
    "noisy": [0.1 + 0.2, 0.3, 0.3 - 1e-12, 0.2, 0.2, 1.0, 2.0, 3.0, 4.0],
    "zeros": [-0.0, 0.0, -1e-12, -1.0, -1.0, 1.0, 2.0, 3.0, 4.0],
    "huge": [1e305, math.inf, 1e305, -math.inf, 1.5e9, 1.0, 2.0, 3.0, 4.0],
    "undefined": [math.nan, 1.0, 2.0, 3.0, math.nan, 4.0, 5.0, 6.0, 7.0],
    "empty": [None] * 9,
}


@pytest.mark.parametrize(("rows", "rows_per_share"), [(9, 100), (9, 2), (0, 100)])
def test_wide_modes_match_unpivoted_modes(spark, monkeypatch, rows, rows_per_share):
    monkeypatch.setattr(
        "patronage.operators.wide_modes._ROWS_PER_SHARE", rows_per_share
    )
    schema = ", ".join(f"`{name}` double" for name in COLUMN_CASES)
    df = create_local_df(
        spark, list(zip(*COLUMN_CASES.values(), strict=True))[:rows], schema
    ).coalesce(3)
    np.testing.assert_equal(
        compute_wide_modes(df, df.columns, 9), compute_modes(df, df.columns, decimals=9)
    )


def test_features_are_imputed_without_unpivoting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        UnpivotedTable, "of", lambda *args: pytest.fail("the features were unpivoted")
    )
    rows = [
        ("train", 2.0),
        ("train", 2.0),
        ("train", 1.0),
        ("scoring", 1.0),
        ("scoring", None),
    ]
    workspace = Workspace.open(spark, tmp_path)
    raw_features = tables.FeatureTable(
        create_local_df(spark, rows, "card_set string, spending double"), workspace
    )
    assert column(
        tables._impute_features(raw_features, workspace, ["spending"]).rows, "spending"
    ) == [2.0, 2.0, 1.0, 1.0, 2.0]
