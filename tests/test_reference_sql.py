"""Every job with reference SQL returns what its SQL states.

Checked on the sf0.01 tables and on the odd tables, which hold NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from meltflow.plans import jobs
from meltflow.plans.oracles import reference_sql
from tests.helpers import duck_over, same_rows

SQL = reference_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck_over(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    root, duck = tables
    df = getattr(jobs, name)(spark, root)
    got = df.collect()
    rel = duck.sql(SQL[name])
    assert df.columns == rel.columns
    ok, why = same_rows(got, rel.fetchall())
    assert ok, why
