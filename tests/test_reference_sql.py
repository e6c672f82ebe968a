"""The jobs against their reference SQL on the small and the odd tables."""

import os

import pytest

from compare import compare, duck_connection
from fxloom.plans import jobs
from fxloom.plans.reference_sql import SQL_BY_QUERY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    assert compare(getattr(jobs, name)(spark, folder), con, SQL_BY_QUERY[name]) is None
