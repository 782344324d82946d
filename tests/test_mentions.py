"""Mentions of names, with the expected rows worked out by hand."""

from tallyspark.operators.mentions import name_mentions


def test_mentions_are_whole_names_outside_longer_ones(spark):
    names = ["Loire", "Haute-Loire", "Haute Loire", "Loire et Cher", "Ain", "Bas Ain", None, "", " - ", "Var", "x y", "y x"]
    lines = [
        ("a", "La Haute-Loire, la Loire; l'Ain."),
        ("a", "La Haute-Loire, la Loire; l'Ain."),
        ("b", "Haute Loire et Cher, loire, LOIRE, Loiret"),
        ("b", "Bas\tAin Ain"),
        ("c", "x y x y"),
        ("c", None),
        ("c", ""),
    ]
    got = name_mentions(
        spark.createDataFrame(lines, "path string, value string"), spark.createDataFrame([(n,) for n in names], "nom string"), "nom"
    )
    assert {tuple(r) for r in got.collect()} == {
        ("Haute Loire", 3, 2),
        ("Loire", 2, 1),
        ("Loire et Cher", 1, 1),
        ("Ain", 3, 2),
        ("Bas Ain", 1, 1),
        ("x y", 2, 1),
        ("y x", 1, 1),
    }


def test_no_names_and_no_lines(spark):
    lines = spark.createDataFrame([("a", "Ain")], "path string, value string")
    names = spark.createDataFrame([("Ain",)], "nom string")
    assert name_mentions(lines, names.limit(0), "nom").isEmpty()
    assert name_mentions(lines.limit(0), names, "nom").isEmpty()


def test_odd_lines_and_names(spark):
    lines = [(None, "Var, Var"), ("a", "Var"), ("a", "Var"), ("a", None), (None, None), ("b", "Bas"), ("b", "\u0301 \u0301Var"), ("c", "Bas-Var Bas")]
    names = [("Var",), ("Var",), ("Bas Var",), (None,), ("Bas Var Bas Var",), ("\u0301",)]
    got = name_mentions(spark.createDataFrame(lines, "path string, value string"), spark.createDataFrame(names, "nom string"), "nom")
    assert {tuple(r) for r in got.collect()} == {("Var", 4, 1), ("Bas Var", 1, 1), ("\u0301", 1, 1)}


def test_words_that_start_no_name_are_dropped_before_the_first_shuffle(spark):
    lines = spark.createDataFrame([("a", "le Var et le Cher")] * 50, "path string, value string").coalesce(1)
    names = spark.createDataFrame([("Var",), ("Bas Var",), ("Cher et Loire",)], "nom string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = name_mentions(lines, names, "nom")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above, split, _ = plan.partition("Generate posexplode")
    assert split and above.rindex("BroadcastHashJoin") > above.rindex("Exchange hashpartitioning")
