"""Every batch query equals its DuckDB reference statement over the same raw tables."""

import os

import pytest

from compare import assert_same, duck_for
from searchtrail.plans import jobs
from searchtrail.plans.reference_sql import statements

FREE_TEXT = {"reason"}
NAMES = sorted(statements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, folder)
    columns = [c for c in df.columns if c not in FREE_TEXT]
    assert_same(df, duck_for(folder), statements()[name], columns)
