"""The clean register. Its messy input rows are made up for the tests."""

import os

from tallyspark.jobs.__main__ import main
from tallyspark.jobs.register_master import master_register
from tallyspark.sources.register import REGISTER_SCHEMA, write_register_csv

ROWS = [
    ("１", " Ain", "7", "Le  Sud"),
    ("01 ", "Ain", "07", "Le Sud"),
    ("01", "L'Ain", "08", "Nord"),
    ("2A", None, "08", "nord"),
    ("2A", "\t", None, None),
    (None, "lost", "08", "nord"),
    (" \t", "lost  too", "08", None),
    ("03", "Aisne", " ", "Nowhere"),
    ("4", "b", "09", None),
    ("04", "a", "09", ""),
]
CLEAN = {
    ("01", "Ain", "07", "Le Sud", 3),
    ("2A", None, "08", "nord", 2),
    ("03", "Aisne", None, None, 1),
    ("04", "a", "09", None, 2),
}


def test_register_is_cleaned_and_stays_clean(spark, scratch):
    register = spark.createDataFrame(ROWS, REGISTER_SCHEMA)
    source, out, aside = (os.path.join(scratch, name) for name in ("csv", "out", "aside"))
    write_register_csv(register, source)
    main(["clean-register", source, out, aside])
    clean = spark.read.parquet(out)
    assert {tuple(r) for r in clean.collect()} == CLEAN and clean.count() == len(CLEAN)
    assert {tuple(r) for r in spark.read.parquet(aside).collect()} == {ROWS[5], ROWS[6]}
    again = master_register(clean.drop("n_rows"))
    assert {tuple(r) for r in again.collect()} == {(*row[:4], 1) for row in CLEAN}
    assert master_register(register.limit(0)).isEmpty()
