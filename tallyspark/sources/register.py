"""The department register as comma-separated text.

The register has four text columns. Reading it with a declared all-text schema
keeps codes such as ``07`` or ``2A`` exactly as written (schema inference would
turn ``07`` into the integer 7), and ``enforceSchema=False`` makes Spark check
the header line against the schema, so a file whose columns are renamed or
swapped fails instead of being read into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTER_COLUMNS = ["code_departement", "nom_departement", "code_region", "nom_region"]

REGISTER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTER_COLUMNS])

# RFC 4180 style: fields are quoted with '"' and an embedded quote is doubled.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: A control character that no register holds. With the default, empty text, the
#: reader would turn quoted empty fields into nulls.
_NO_TEXT = "\u0001"


def read_register_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = REGISTER_SCHEMA,
    multi_line: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a register from CSV files (any Hadoop path, folder or glob).

    Leading and trailing spaces inside fields are kept. A field with nothing in
    it reads as null, and a quoted empty one (``""``) as empty text. Every line
    is parsed whole, also when only some columns are used, so that a wrong
    number of fields or a wrong header name never goes unnoticed. ``multi_line`` is only needed when quoted values contain line breaks;
    it stops Spark from splitting a file across tasks, so it is off by default.
    ``mode="FAILFAST"`` stops on a line that does not parse into four fields;
    ``"PERMISSIVE"`` reads it with the missing fields null instead.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("columnPruning", "false")
        .option("nullValue", _NO_TEXT)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", mode)
        .schema(schema)
        .csv(path)
    )


def write_register_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a register as CSV with a header, quoting values where needed.

    Values that contain the separator, a quote or surrounding spaces are quoted;
    whitespace is never trimmed.
    """
    (
        df.select(*REGISTER_COLUMNS)
        .write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )
