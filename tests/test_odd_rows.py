"""Every job with a SQL statement of its result, run over the tables with odd rows
(nulls, repeated rows, repeated keys) and compared with DuckDB."""

import pytest

from canvass.plans import dashboard, game, preparation, streams
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (module, name)
    for module in (dashboard, preparation, game, streams)
    for name in module.JOBS
    if hasattr(module, name.upper() + "_SQL")
]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_rows_match_sql(spark, odd, duck_odd, module, name):
    assert_same(getattr(module, name)(spark, odd), duck_odd, getattr(module, name.upper() + "_SQL"))
