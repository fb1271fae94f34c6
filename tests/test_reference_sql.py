"""Every job with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from reviewlake.plans import ingest, publish, reference_sql, reports, reviews, streams
from tests.compare import bag, diff, duckdb_rows
from tests.conftest import tables_dir

MODULES = (reviews, ingest, publish, reports, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference(spark, name, folder):
    path = tables_dir(folder)
    result = job(name)(spark, path)
    cols, expected = duckdb_rows(path, reference_sql.BY_JOB[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    actual = bag(result.collect())
    want = bag(expected)
    assert actual == want, diff(want, actual)
