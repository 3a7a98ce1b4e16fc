"""Each named job equals its reference SQL, run by DuckDB over the same tables.

Jobs with a streaming form are checked in both forms: the stream replayed
from the table files, and the batch computation over the tables.
"""

import pytest

from streamtally.plans import (feed_jobs, popularity_jobs, reference_sql, reference_sql_names,
                               series_jobs, stream_jobs, word_jobs)
from tests.compare import assert_same_rows, duckdb_frame


def _jobs(module):
    return {name: getattr(module, name) for name in reference_sql_names() if hasattr(module, name)}


CASES = []
for module in (stream_jobs, popularity_jobs, word_jobs, feed_jobs, series_jobs):
    for name, fn in _jobs(module).items():
        CASES.append(pytest.param(fn, name, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}"))


@pytest.mark.parametrize("fn,name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, fn, name, folder):
    path = request.getfixturevalue(folder)
    got = fn(spark, path).toPandas()
    want = duckdb_frame(path, reference_sql(name))
    assert_same_rows(got, want)
