"""Every plan that has reference SQL returns the same rows as the SQL does on
DuckDB, on the sf0.01 tables and on the small tables with nulls, repeats and
odd values."""

import pytest

from tallyspark.plans import departments, reconciliation, words
from tallyspark.plans.sql import available, reference_sql
from tests.oracle import assert_same

PLANS = {
    name: getattr(module, name)
    for module in (departments, words, reconciliation)
    for name in available()
    if hasattr(module, name)
}


def test_every_sql_has_a_plan():
    assert sorted(PLANS) == available()


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_plan_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(PLANS[name](spark, tables_dir), reference_sql(name), tables_dir)
