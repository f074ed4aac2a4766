"""Every query with expected-result SQL gives the same rows as DuckDB on the same tables,
on the regular tables and on the small copy with nulls, repeats and repeated keys."""

import pytest

from microlake.plans import census
from tests.conftest import duck_for
from tests.helpers import assert_matches_sql



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck_for(path)


def test_current_enrolments(spark, lake):
    path, con = lake
    assert_matches_sql(census.current_enrolments(spark, path), con, census.CURRENT_ENROLMENTS_SQL)
