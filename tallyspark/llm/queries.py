"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    decontamination,
    exact,
    licenses,
    line_labels,
    mixing,
    repeats,
    runs,
    simhash,
    tokens,
    toxicity,
    url_rules,
    warc,
)
from tallyspark.plans.tables import table
from tallyspark.session import scratch_path

#: The ASCII white space that separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: The crawl's rules: a host with its subdomains, and the start of a path.
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs, window=20, counts_col="counts")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return cut.select("doc_id", "counts.n_words", "counts.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources count for more than their size."""
    docs = table(spark, tables_dir, "documents")
    weights = mixing.tempered_weights(mixing.source_sizes(docs), exponent=0.7)
    return mixing.mix_sources(docs, weights, size=1.0, seed=42)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the held-out quarter of ids."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    docs = table(spark, tables_dir, "documents")
    found = decontamination.leaked_items(table(spark, tables_dir, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.first_word", "leak.similarity"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl's rules allow each page's url, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 1024."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(docs, vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return table(spark, tables_dir, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, and describe the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    digest = F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1))
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it is kept as mostly content."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_labels.train(docs, table(spark, tables_dir, "labels"))
    counts = docs.select("doc_id", line_labels.quality(F.col("text"), field).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.withColumns({"base_failed": failed, "kept": ~failed & (F.col("content_share") >= 0.5)})


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each document's text, white space aside."""
    groups = exact.exact_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of the text without them."""
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
