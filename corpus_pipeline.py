"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, as
``(spark, docs, tables_dir)``, and returns them with its decisions applied.
``run`` applies all stages to the table ``documents`` and writes each stage's
result to the shared scratch folder, so that a lost executor never sends the
work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, mixing, repeats, simhash, toxicity
from tallyspark.plans.tables import table
from tallyspark.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("score < 0.3").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with fingerprints up to 2 bits apart."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier.

    A document of which nothing is left goes.
    """
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    cut = repeats.remove_repeats(docs.select(rest.alias("doc"), "doc_id", "text"), window=20, counts_col="counts")
    some_left = (F.col("counts.n_removed") == 0) | (F.col("counts.n_removed") < F.col("counts.n_words"))
    text = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.where(some_left).select(*(text.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated by source so that small sources count for more."""
    weights = mixing.tempered_weights(mixing.source_sizes(docs), exponent=0.7)
    return mixing.mix_sources(docs, weights, size=1.0, seed=42)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
