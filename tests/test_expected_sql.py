"""Every job with expected-result SQL returns the same rows as that SQL, on the
regular tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from meterlake.plans import benchmark, ingest, manifests, expected_sql, expected_sql_names
from meterlake.plans import reports, stream, tables, weather

from .compare import duck, duck_rows, multiset_diff, spark_rows
from .conftest import data_dir

JOBS = {}
for module in (ingest, reports, stream, tables, weather, manifests, benchmark):
    for name in expected_sql_names():
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[name] = job


# Table folders to compare on; set METERLAKE_TEST_FOLDERS=sf0.01,odd,sf0.1
# to include the larger scale.
FOLDERS = os.environ.get("METERLAKE_TEST_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    df = JOBS[name](spark, root)
    got = spark_rows(df)
    cols, want = duck_rows(duck(root), expected_sql(name))
    assert df.columns == cols
    missing, extra = multiset_diff(want, got)
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
    assert len(got) == len(want)
