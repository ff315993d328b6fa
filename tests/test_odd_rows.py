"""Every query with reference SQL, on the small tables full of nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from campaign_signals.plans import campaigns, digest, reference_sql, reference_sql_names, weather
from tests.compare import assert_same


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _query(name):
    for module in (weather, digest, campaigns):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(_query(name)(spark, odd_dir), odd_dir, reference_sql(name))
