"""CSV, text and Parquet sources and the two batch jobs, on files written here.

The rows, texts and files built here are made up for the tests.
"""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.testing import assertDataFrameEqual

from tallyspark.jobs.region_average import region_average_job
from tallyspark.jobs.register_ingest import accepted_rows, ingest_register, quarantined_rows
from tallyspark.jobs.word_count import word_count_job
from tallyspark.sources.parquet import OutputExistsError, write_and_read_back, write_parquet
from tallyspark.sources.register import REGISTER_SCHEMA, read_register_csv, write_register_csv
from tallyspark.sources.text import read_text_lines

HEADER = "code_departement,nom_departement,code_region,nom_region\n"


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_keeps_codes_as_text_and_values_exactly(spark, scratch):
    path = _write(
        os.path.join(scratch, "reg.csv"),
        HEADER
        + '01,Ain,84,Auvergne\n'
        + '2A,"Corse-du-Sud, Sud",94,Corse\n'
        + '" 07","Ardèche ""A""",84," Rhône "\n'
        + '１２,L\'Île,01,Guadeloupe\n',
    )
    rows = read_register_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("01", "Ain", "84", "Auvergne"),
        ("2A", "Corse-du-Sud, Sud", "94", "Corse"),
        (" 07", 'Ardèche "A"', "84", " Rhône "),
        ("１２", "L'Île", "01", "Guadeloupe"),
    ]


def test_csv_rejects_a_swapped_header(spark, scratch):
    path = _write(os.path.join(scratch, "bad.csv"), "nom_departement,code_departement,code_region,nom_region\nAin,01,84,A\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_register_csv(spark, path).collect()


def test_csv_round_trip(spark, scratch):
    rows = [("01", "x, y", "84", " A "), ("2B", 'q"q', None, "B"), ("5", "n", "07", "C")]
    df = spark.createDataFrame(rows, REGISTER_SCHEMA)
    write_register_csv(df, os.path.join(scratch, "out"))
    assertDataFrameEqual(read_register_csv(spark, os.path.join(scratch, "out")), df)


def test_parquet_write_refuses_existing_folder_unless_overwrite(spark, scratch):
    df = spark.createDataFrame([("01", "a", "07", "r")], REGISTER_SCHEMA)
    path = os.path.join(scratch, "p")
    back = write_and_read_back(spark, df, path)
    assert back.schema == df.schema
    assert back.collect()[0].code_region == "07"
    with pytest.raises(AnalysisException):
        write_parquet(df, path)
    write_parquet(df, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 1


def test_text_lines_keep_whitespace_and_carriage_returns(spark, scratch):
    os.makedirs(os.path.join(scratch, "t", "sub"))
    _write(os.path.join(scratch, "t", "a.txt"), " lead\n\ntrail\t\nmid\rcr\n")
    _write(os.path.join(scratch, "t", "sub", "b.txt"), " nbsp\n")
    values = sorted(r.value for r in read_text_lines(spark, os.path.join(scratch, "t")).collect())
    assert values == sorted([" lead", "", "trail\t", "mid\rcr", " nbsp"])


def test_region_average_job_end_to_end(spark, scratch):
    src = _write(os.path.join(scratch, "r.csv"), HEADER + "01,a,84,A\n03,b,84,A\n2A,c,94,Corse\n2B,d,94,Corse\n")
    # What a failed attempt leaves behind: an unpublished staging folder.
    os.makedirs(os.path.join(scratch, "out.staging-failed"))
    out = region_average_job(spark, src, os.path.join(scratch, "out"))
    assert out.columns == ["code_region", "avg_dep", "nom_region"]
    assert sorted(tuple(r) for r in out.collect()) == [("84", 2.0, "A"), ("94", None, "Corse")]
    # A published output is never replaced or added to.
    with pytest.raises(OutputExistsError):
        region_average_job(spark, src, os.path.join(scratch, "out"))
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 2
    assert not [f for f in os.listdir(scratch) if f.startswith("out.staging-") and f != "out.staging-failed"]


def test_word_count_job_on_a_french_sentence(spark, scratch):
    # A one-line French sentence and its eleven words, each counted once.
    src = _write(os.path.join(scratch, "input.txt"), "Bonjour, tu as des mots à compter rapidement s'il te plait.")
    out = word_count_job(spark, src, os.path.join(scratch, "wc"))
    expected = ["Bonjour,", "tu", "as", "des", "mots", "à", "compter", "rapidement", "s'il", "te", "plait."]
    assert sorted((r.word, r["count"]) for r in out.collect()) == sorted((w, 1) for w in expected)
    with pytest.raises(OutputExistsError):
        word_count_job(spark, src, os.path.join(scratch, "wc"))
    assert spark.read.parquet(os.path.join(scratch, "wc")).count() == 11


def test_ingest_splits_accepted_and_quarantined(spark, scratch):
    rows = [("12", "a", "41", "R"), ("12A", "b", "41", "R"), ("x", "c", "41", "R"), ("1", "d", "4", "")]
    out = ingest_register(spark, spark.createDataFrame(rows, REGISTER_SCHEMA), os.path.join(scratch, "ing"))
    assert out.count() == 4
    assert accepted_rows(spark, os.path.join(scratch, "ing")).count() == 2
    q = sorted((r.code_departement, r.reason) for r in quarantined_rows(spark, os.path.join(scratch, "ing")).collect())
    assert q == [("1", "nom_region"), ("x", "code_departement")]


def test_csv_values_with_line_breaks_need_multi_line(spark, scratch):
    path = _write(os.path.join(scratch, "ml.csv"), HEADER + '01,"Ain\nNord",84,A\n02,b,32,B\n')
    rows = read_register_csv(spark, path, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("01", "Ain\nNord", "84", "A"), ("02", "b", "32", "B")]


def test_permissive_csv_keeps_short_lines_with_nulls(spark, scratch):
    path = _write(os.path.join(scratch, "short.csv"), HEADER + "01,a,84,A\n02,b\n")
    rows = read_register_csv(spark, path, mode="PERMISSIVE").collect()
    assert [tuple(r) for r in rows] == [("01", "a", "84", "A"), ("02", "b", None, None)]
    with pytest.raises(Exception):
        read_register_csv(spark, path).collect()
