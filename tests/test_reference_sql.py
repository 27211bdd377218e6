"""Every job with reference SQL returns the same rows as that SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from hirebook import jobs
from hirebook.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), SQL[name], odd)
