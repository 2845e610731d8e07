"""Every query with reference SQL also matches it on the small tables with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests import test_file_sql, test_intake_sql, test_sql_oracles
from tests.conftest import data_root
from tests.frames import assert_matches_sql, duck

ODD = os.path.join(data_root(), "odd")

# Scoring takes the first copy seen, and copies differ in more than arrival here.
CASES = (test_sql_oracles.CASES + test_sql_oracles.ADDED + test_file_sql.CASES
         + [c for c in test_intake_sql.CASES if c[0].__name__ != "stream_score_submissions"])


@pytest.fixture(scope="module")
def con():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables next to the scale folders")
    return duck(ODD)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_odd_tables_match_sql(spark, con, job, sql, key):
    assert_matches_sql(job(spark, ODD), con, sql, key)
