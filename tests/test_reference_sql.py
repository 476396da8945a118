"""Each job equals its reference SQL (DuckDB) on the given tables and on dirty copies."""

from __future__ import annotations

import pytest

from servstar import jobs
from servstar.operators import  ordering
from tests.compare import assert_same
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chronological_sort_keeps_order(spark, folder):
    base = tables_dir(folder)
    assert_same(jobs.chronological_sort(spark, base), base, ordering.CHRONOLOGICAL_SORT_SQL,
                ordered=True)
