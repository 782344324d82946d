"""The table assertion.

The rows built here are made up for the tests.
"""

import pytest

from tallyspark.testing import assert_tables_equal


def test_equal_tables_pass_whatever_the_order_and_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "id long, s string")
    e = spark.createDataFrame([(None, 2), ("x", 1)], "s string, id long")
    assert_tables_equal(a, e)


def test_differences_are_reported_with_examples(spark):
    a = spark.createDataFrame([(i, "a") for i in range(30)], "id long, s string")
    e = spark.createDataFrame([(0, "a"), (99, "b")], "id long, s string")
    with pytest.raises(AssertionError) as err:
        assert_tables_equal(a, e, n=3)
    message = str(err.value)
    assert "29 rows in actual but not in expected (first 3): [1,a] ; [10,a] ; [11,a]" in message
    assert "1 rows in expected but not in actual: [99,b]" in message


def test_rounding_before_comparing(spark):
    a = spark.createDataFrame([(1, 1.231)], "id long, x double")
    e = spark.createDataFrame([(1, 1.234)], "id long, x double")
    assert_tables_equal(a, e, scale=2)
    with pytest.raises(AssertionError):
        assert_tables_equal(a, e)
