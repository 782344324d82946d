"""Department numbers, regional averages and register checks on small
tables built here, with odd codes, null keys and repeated rows.

The rows, texts and files built here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from tallyspark.functions.codes import department_number
from tallyspark.jobs.region_average import region_average_job
from tallyspark.operators.averages import group_average, with_department_number, with_group_average
from tallyspark.operators.columns import rename_column, select_columns, sort_columns
from tallyspark.operators.register_checks import (
    duplicate_departements,
    region_average,
    region_code_profile,
    region_name_conflicts,
    validate_register,
)

COLS = "code_departement string, nom_departement string, code_region string, nom_region string"


def test_department_number_accepts_only_ascii_digits(spark):
    codes = ["07", "123456", "0", "7A", "12B", " 12", "12 ", "１２", "", None, "12\n", "-1", "1.5", "+3"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = dict(df.select("c", department_number("c").alias("n")).collect())
    assert got == {
        "07": 7.0, "123456": 123456.0, "0": 0.0, "7A": None, "12B": None, " 12": None,
        "12 ": None, "１２": None, "": None, None: None, "12\n": None, "-1": None,
        "1.5": None, "+3": None,
    }


def test_region_average_skips_non_numeric_codes_and_keeps_empty_groups(spark):
    rows = [
        ("01", "a", "84", "Alpes"), ("03", "b", "84", "Alpes"), ("2A", "c", "84", "Alpes"),
        ("2D", "d", "84", "Alpes"), (None, "e", "84", "Alpes"),
        ("2A", "f", "94", "Corse"), ("2B", "g", "94", "Corse"),
        ("10", "h", None, "Nowhere"), ("10", "h", None, "Nowhere"), ("30", "i", "84", None),
    ]
    out = region_average(spark.createDataFrame(rows, COLS))
    assert out.columns == ["code_region", "avg_dep", "nom_region"]
    assertDataFrameEqual(
        out,
        spark.createDataFrame(
            [("84", 2.0, "Alpes"), ("94", None, "Corse"), (None, 10.0, "Nowhere"), ("84", 30.0, None)],
            "code_region string, avg_dep double, nom_region string",
        ),
    )


def test_group_and_row_averages_agree(spark):
    rows = [("1", "a", "r1", "R1"), ("3", "b", "r1", "R1"), ("5", "c", "r2", "R2"),
            ("x", "d", "r3", "R3"), ("9", "e", None, "R4"), ("9", "e", None, "R4")]
    df = with_department_number(spark.createDataFrame(rows, COLS))
    grouped = group_average(df, ["code_region"], "num_dep", "avg_dep")
    per_row = with_group_average(df, ["code_region"], "num_dep", "avg_dep")
    assert per_row.count() == 6
    assert per_row.select("code_region", "avg_dep").distinct().count() == grouped.count() == 4
    assertDataFrameEqual(per_row.select("code_region", "avg_dep").distinct(), grouped)
    assert {r.avg_dep for r in per_row.where(F.col("code_region").isNull()).collect()} == {9.0}


def test_region_code_profile_counts(spark):
    rows = [("01", "a", "84", "A"), ("01", "a", "84", "A"), ("2A", "b", "84", "A"),
            (None, "c", "84", "A"), ("7", "d", "84", "A")]
    r = region_code_profile(spark.createDataFrame(rows, COLS)).collect()[0]
    assert (r.n_rows, r.n_numeric, r.n_other, r.n_codes, r.min_dep, r.max_dep) == (5, 3, 2, 3, 1.0, 7.0)


def test_region_name_conflicts_and_duplicates(spark):
    rows = [("1", "a", "41", "Haut"), ("2", "b", "41", "HAUT"), ("3", "c", "41", None),
            ("4", "d", "7", "Bas"), ("5", "e", "07", "Bas "), ("1", "a", "41", "Haut"),
            ("2", "z", "41", "HAUT"), (None, "q", "41", "Haut"), (None, "q", "41", "Haut")]
    df = spark.createDataFrame(rows, COLS)
    conflicts = region_name_conflicts(df).collect()
    assert [(r.code_region, r.n_names, r.names, r.n_rows) for r in conflicts] == [
        ("41", 2, ["HAUT", "Haut"], 7)
    ]
    dups = {r.code_departement: (r.n_rows, r.n_versions, r.conflicting) for r in duplicate_departements(df).collect()}
    assert dups == {"1": (2, 1, False), "2": (2, 2, True)}


def test_validate_register_reasons(spark):
    rows = [("12", "n", "41", "R"), ("12A", "n", "41", "R"), ("12AB", "n", "41", "R"),
            (" 12", "n", "41", "R"), ("12", "n", "4A", "R"), ("12", "n", None, "R"),
            ("12", "n", "41", ""), ("12", "n", "41", None), (None, None, None, None),
            ("１", "n", "41", "R"), ("12", "n", "41", " ")]
    out = [(r.valid, r.reason) for r in validate_register(spark.createDataFrame(rows, COLS)).collect()]
    assert out == [
        (True, None), (True, None), (False, "code_departement"), (False, "code_departement"),
        (False, "code_region"), (False, "code_region"), (False, "nom_region"),
        (False, "nom_region"), (False, "code_departement"), (False, "code_departement"),
        (True, None),
    ]


def test_column_operations(spark):
    df = spark.createDataFrame([(1, 2, 3)], "b int, a int, C int")
    assert sort_columns(df).columns == ["C", "a", "b"]
    assert select_columns(df, ["a", "b"]).columns == ["a", "b"]
    assert rename_column(df, "a", "z").columns == ["b", "z", "C"]
    with pytest.raises(ValueError):
        rename_column(df, "missing", "z")
    with pytest.raises(ValueError):
        rename_column(df, "a", "b")


# Region code, region name and the department codes of each region in a
# 100-row register of French departments (Paris absent), with the expected
# mean department number; Corse has no all-digit code.
GOLDEN_REGIONS = [
    ("01", "Guadeloupe", "971", 971.0),
    ("02", "Martinique", "972", 972.0),
    ("03", "Guyane", "973", 973.0),
    ("04", "La Réunion", "974", 974.0),
    ("06", "Mayotte", "976", 976.0),
    ("11", "Île-de-France", "77 78 91 92 93 94 95", 88.571429),
    ("24", "Centre-Val de Loire", "18 28 36 37 41 45", 34.166667),
    ("27", "Bourgogne-Franche-Comté", "21 25 39 58 70 71 89 90", 57.875),
    ("28", "Normandie", "14 27 50 61 76", 45.6),
    ("32", "Hauts-de-France", "02 59 60 62 80", 52.6),
    ("44", "Grand Est", "08 10 51 52 54 55 57 67 68 88", 51.0),
    ("52", "Pays de la Loire", "44 49 53 72 85", 60.6),
    ("53", "Bretagne", "22 29 35 56", 35.5),
    ("75", "Nouvelle-Aquitaine", "16 17 19 23 24 33 40 47 64 79 86 87", 44.583333),
    ("76", "Occitanie", "09 11 12 30 31 32 34 46 48 65 66 81 82", 42.076923),
    ("84", "Auvergne-Rhône-Alpes", "01 03 07 15 26 38 42 43 63 69 73 74", 37.833333),
    ("93", "Provence-Alpes-Côte d'Azur", "04 05 06 13 83 84", 32.5),
    ("94", "Corse", "2A 2B", None),
]


def test_golden_regional_means(spark):
    rows = [
        (code, f"dep-{code}", region, name)
        for region, name, codes, _ in GOLDEN_REGIONS
        for code in codes.split()
    ]
    assert len(rows) == 100
    got = {r.code_region: (r.nom_region, r.avg_dep) for r in region_average(spark.createDataFrame(rows, COLS)).collect()}
    assert len(got) == 18
    for region, name, _, mean in GOLDEN_REGIONS:
        assert got[region][0] == name
        if mean is None:
            assert got[region][1] is None
        else:
            assert got[region][1] == pytest.approx(mean, abs=1e-6)


def test_region_average_normalised_repairs_codes_and_names(spark):
    from tallyspark.operators.register_checks import region_average_normalised

    rows = [
        ("01", "a", "07", "Saint-Avrel"), (" 03", "b", "7", "Saint-Avrel"),
        ("０５", "c", " 07", "SAINT-AVREL"), ("2A", "d", "07", "Saint  Avrel "),
        ("10", "e", None, None), ("x", "f", "98", "Orsa"),
    ]
    got = {r.code_region: tuple(r)[1:] for r in region_average_normalised(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {
        "07": ("Saint-Avrel", 3.0, 4, 3),
        None: (None, 10.0, 1, 0),
        "98": ("Orsa", None, 1, 0),
    }


HEADER = "code_departement,nom_departement,code_region,nom_region\n"


@pytest.mark.parametrize(
    "text",
    [
        HEADER + "01,a,84,A\n02,b\n",
        HEADER + "01,a,84,A\n03,b,x,84,A\n",
        HEADER.replace("nom_departement", "other") + "01,a,84,A\n",
    ],
    ids=["short line", "long line", "wrong name of an unused column"],
)
def test_region_average_job_stops_on_malformed_input(spark, scratch, text):
    with open(f"{scratch}/register.csv", "w", encoding="utf-8") as f:
        f.write(text)
    with pytest.raises(Exception, match="MALFORMED|malformed|header"):
        region_average_job(spark, f"{scratch}/register.csv", f"{scratch}/out")


def test_region_average_job_keeps_empty_and_null_regions_apart(spark, scratch):
    with open(f"{scratch}/register.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + '01,a,"",A\n03,b,,A\n')
    got = {r.code_region: r.avg_dep for r in region_average_job(spark, f"{scratch}/register.csv", f"{scratch}/out").collect()}
    assert got == {"": 1.0, None: 3.0}
