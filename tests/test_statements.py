"""Every job with a DuckDB statement returns the same multiset of rows as that statement."""

from pathlib import Path

import pytest

from oracle import compare, data_root
from tidepool.catalog import JOBS
from tidepool.statements import names, statement

JOBS_WITH_SQL = [n for n in names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(spark, name, folder):
    root = str(Path(data_root()) / folder)
    compare(JOBS[name](spark, root), root, statement(name))


def test_every_job_has_a_function():
    assert len(JOBS) >= 80
    for name, fn in JOBS.items():
        assert callable(fn), name
