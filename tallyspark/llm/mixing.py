"""Mixing sources to target weights by Poisson replication.

Every source gets a rate: the number of times that its documents are to appear
on average, so that the sources' shares of the result meet their weights. A
document's own count is drawn from the Poisson distribution with that mean, by
inverting the distribution at a number in [0, 1) hashed from its id. The draw
needs no coordination, is the same in every run with the same seed, and lets
fractional rates come out right over many documents. The copies are then
shuffled over the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import scratch_path


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, size)``: UTF-8 bytes of text per source, a null source included.

    Each document counts one byte more, so that a source of empty texts has a size too.
    """
    size = 1 + F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double")
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``(source, weight)`` with weights that grow as a power of the size.

    An exponent of 1 keeps the sources' natural shares, and 0 makes them equal.
    """
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def poisson_cdf(rate: Column) -> Column:
    """The probabilities of at most 0, 1, 2, ... for a Poisson mean, up to where they reach 1.

    Terms are added up as logarithms, so that a large mean doesn't underflow.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("cdf"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda so_far, k: F.struct(
            (so_far["log"] + F.log(rate) - F.log(k)).alias("log"),
            F.concat(
                so_far["cdf"],
                F.array(F.element_at(so_far["cdf"], -1) + F.exp(so_far["log"] + F.log(rate) - F.log(k))),
            ).alias("cdf"),
        ),
        lambda so_far: so_far["cdf"],
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    size: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each row repeated 0, 1 or more times, in random order.

    ``weights`` has one row ``(source, weight)`` per source. The result holds
    about ``size`` times the text of the weighted sources, divided by weight. A
    source without a weight, or with one that isn't positive, is left out. A
    null source is a source of its own, and all columns are kept.

    Rows with equal ids get equal counts. Rows without an id are drawn by their
    text. The rates are written to the shared scratch folder first, so that
    Spark knows their size when it plans the join: few sources are broadcast,
    very many are joined by a shuffle that splits hot sources.
    """
    spark = docs.sparkSession
    rates = source_sizes(docs, source_col, text_col).join(
        weights.where("weight > 0").select(F.col("source").alias("weighted"), "weight"),
        F.col("source").eqNullSafe(F.col("weighted")),
    )
    all_bytes, all_weights = rates.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.lit(size * (all_bytes or 0) / (all_weights or 1)) * F.col("weight") / F.col("size")
    path = scratch_path(spark, "mixing-rates")
    rates.select("source", poisson_cdf(rate).alias("cdf")).write.parquet(path)

    draw = F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}"), F.when(F.col(f"doc.{id_col}").isNull(), F.col(f"doc.{text_col}")))
    unit = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("cdf", lambda p: p <= F.col("unit")))
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(spark.read.parquet(path), F.col(f"doc.{source_col}").eqNullSafe(F.col("source")))
        .select("doc", draw.alias("draw"), unit.alias("unit"), "cdf")
        .select("doc", "draw", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("doc", place.alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*")
    )
