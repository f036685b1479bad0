"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from tests.support import REFERENCE_SQL_DIR, assert_same_rows, data_dir, duck_query, reference_sql
from tidemark.plans import exploration, news, streams, trades

JOB_MODULES = [trades, exploration, news, streams]
NAMES = sorted(p.stem for p in REFERENCE_SQL_DIR.glob("*.sql"))


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    actual = job(name)(spark, base).toPandas()
    expected = duck_query(base, reference_sql(name))
    assert_same_rows(actual, expected)
