"""Every job that has reference SQL returns the same rows as that SQL, on the
regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from daylake.catalog import jobs
from daylake.plans.sql import available, reference_sql

NAMES = [n for n in available() if n in jobs()]


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, name, folder):
    root = data_dir(folder)
    con = connections.setdefault(folder, duck(root))
    assert_same_rows(jobs()[name](spark, root), con, reference_sql(name))
