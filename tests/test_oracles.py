"""Each job equals its SQL statement of the same question, run by DuckDB on the same tables.

Both the sf0.01 tables and the small odd copy (NULLs, repeated rows and
repeated keys) are checked.
"""

import os

import pytest

from stocktake import jobs
from stocktake.sql_checks import ORACLES
from tests.conftest import data_root
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]
_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck(os.path.join(data_root(), folder))
    return _cons[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, base), _con(folder), ORACLES[name])
