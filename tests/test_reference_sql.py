"""Each job against its independently written DuckDB statement."""

import pytest

from fillwise.plans import checks, feeds, reconcile, runs
from fillwise.plans.reference_sql import reference_names, reference_sql
from tests.compare import assert_same

JOBS = {}
for module in (feeds, reconcile, checks, runs):
    for name in reference_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_sample(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), sf_mid, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))
