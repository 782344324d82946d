"""Word counting over tables of text lines.

Words are split JVM-side with ``split`` on runs of the six ASCII whitespace
characters (see ``tallyspark.functions.words``), so tokenising stays inside
whole-stage code generation. Every count is an aggregation with partial
(map-side) combine: a very frequent word, or one file holding a large share of
all lines, becomes one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.times import utc_day
from tallyspark.functions.words import split_on_whitespace, words, words_in_pieces
from tallyspark.session import scratch_path


def word_occurrences(
    df: DataFrame, text: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per word occurrence: ``keep`` columns plus ``word``.

    ``explode_outer`` rather than ``explode``: the plain generator makes the
    optimiser add a "non-empty array" filter under it, which splits every line
    a second time; the outer form's null rows are dropped by the same filter
    that drops empty pieces.
    """
    return (
        df.select(*keep, F.explode_outer(split_on_whitespace(text)).alias("word"))
        .where(F.col("word") != "")
    )


def tokenize(df: DataFrame, text: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per word occurrence with its 1-based position in the line.

    Runs of whitespace collapse, so only the first piece of the split can be an
    empty leading piece; positions shift down by one when it is.
    """
    split = df.select(F.col(id_col), split_on_whitespace(text).alias("pieces"))
    # The shift is computed per line, below the generator, so the array is
    # not carried along with every word it yields.
    pieces = split.select(
        id_col,
        F.when(F.element_at("pieces", 1) == "", 0).otherwise(1).alias("shift"),
        "pieces",
    )
    exploded = pieces.select(
        id_col, "shift", F.posexplode_outer("pieces").alias("pos", "word")
    )
    return exploded.where(F.col("word") != "").select(
        id_col,
        (F.col("pos") + F.col("shift")).cast("int").alias("position"),
        "word",
    )


def word_count(df: DataFrame, text: str = "value") -> DataFrame:
    """``word, count`` over every line; repeated lines count every time."""
    return word_occurrences(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(df: DataFrame, keys: Sequence[str], text: str = "value") -> DataFrame:
    """``keys..., word, count``: word counts within each key (e.g. per file)."""
    return (
        word_occurrences(df, text, keep=keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_per_day(
    df: DataFrame, arrival: str = "loaded_at", text: str = "value"
) -> DataFrame:
    """``day, word, count``: word counts per UTC calendar day of arrival.

    The day is taken from the instant itself, not the session time zone.
    A day holding a large share of the lines is combined map-side like any
    other key.
    """
    dated = df.select(utc_day(arrival).alias("day"), text)
    return word_count_by(dated, ["day"], text)


def word_file_frequency(df: DataFrame, file_col: str = "path", text: str = "value") -> DataFrame:
    """``word, n_books, count``: in how many files each word occurs, and how often.

    Counted per (file, word) first, then per word, so the number of files is a
    plain count of partial rows rather than a distinct count over occurrences.
    """
    per_file = word_count_by(df, [file_col], text)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("n_books"),
        F.sum("count").cast("long").alias("count"),
    )


def text_file_stats(df: DataFrame, file_col: str = "path", text: str = "value") -> DataFrame:
    """Per file: lines, blank lines, words, distinct words and characters.

    Characters are Unicode code points, whitespace included. One pass: each
    line becomes a null-word row carrying its line figures plus one row per
    word, grouped by (file, word) and then by file. Both groupings combine
    partially before their shuffle, so a file holding a large share of the
    lines costs a few partial rows per task.
    """
    # Line figures are computed once per line, in projections below the
    # generator, so that they are not re-evaluated for every word; the line
    # is split once.
    split = df.select(
        file_col,
        F.char_length(text).alias("__chars"),
        split_on_whitespace(text).alias("__split"),
    )
    lines = split.select(
        file_col,
        "__chars",
        F.when(words_in_pieces("__split") == 0, 1).otherwise(0).alias("__blank"),
        F.concat(F.array(F.lit(None).cast("string")), F.col("__split")).alias("__pieces"),
    )
    rows = lines.select(
        file_col, "__chars", "__blank", F.explode_outer("__pieces").alias("word")
    ).where(F.col("word").isNull() | (F.col("word") != ""))
    is_line = F.col("word").isNull()
    per_word = rows.groupBy(file_col, "word").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(is_line, F.col("__chars"))).alias("__chars"),
        F.sum(F.when(is_line, F.col("__blank"))).alias("__blank"),
    )
    return per_word.groupBy(file_col).agg(
        F.sum(F.when(is_line, F.col("__n")).otherwise(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("__blank"), F.lit(0)).cast("long").alias("n_blank"),
        F.sum(F.when(~is_line, F.col("__n")).otherwise(0)).cast("long").alias("n_words"),
        F.count("word").cast("long").alias("n_distinct_words"),
        F.coalesce(F.sum("__chars"), F.lit(0)).cast("long").alias("n_chars"),
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """``rank, word, count``: the ``n`` most frequent words of a word count.

    Ties go to the smaller word in code-point order. Spark runs the ordered
    limit as a per-task top-n followed by a merge of at most n rows per task,
    so no task sorts the whole vocabulary; the rank is then numbered over the
    n kept rows only.
    """
    ordering = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "word",
        F.col("count").cast("long").alias("count"),
    )


def first_delivery(
    df: DataFrame,
    identity: Sequence[str] = ("path", "line_no"),
    arrival: str = "loaded_at",
    tie_break: str = "line_id",
    text: str = "value",
) -> DataFrame:
    """One row per line identity: the text of its earliest delivery.

    ``min_by`` over (arrival, tie_break) is an ordinary aggregate with a
    partial step, so repeated deliveries are combined before the shuffle.
    """
    return df.groupBy(*identity).agg(
        F.min_by(F.col(text), F.struct(F.col(arrival), F.col(tie_break))).alias(text)
    )


def file_keywords(df: DataFrame, n: int = 10, file_col: str = "path", text: str = "value") -> DataFrame:
    """``path, rank, word, count, n_books, score``: each file's ``n`` most characteristic words.

    A word scores its count in the file times the logarithm of all files over
    those that use it, so a word found everywhere scores 0. Ties go to the
    smaller word in code-point order. Spark cuts each file to its best ``n``
    words per task before the shuffle, so a huge file costs no more than others.
    """
    per_file = word_count_by(df, [file_col], text)
    usage = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    n_files = df.select(file_col).distinct().agg(F.count(F.lit(1))).scalar()
    scored = per_file.join(usage, "word").withColumn(
        "score", F.round(F.col("count") * F.log(n_files / F.col("n_books")), 6)
    )
    best = Window.partitionBy(file_col).orderBy(F.col("score").desc(), "word")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select(file_col, "rank", "word", "count", "n_books", "score")
    )


def word_pairs(df: DataFrame, text: str = "value") -> DataFrame:
    """``first_word, second_word, count, lift`` for words side by side in a line.

    ``lift`` is how many times more often the pair occurs than it would if
    first and second words were drawn independently.

    The totals per word are counted on the lines, which costs one more pass but
    shuffles each word and not each pair. They are written to the shared scratch
    folder, so that they are counted once for both joins and Spark knows their size.
    """
    spark = df.sparkSession
    line = df.select(words(text).alias("line"))
    placed = line.select("line", F.posexplode_outer("line").alias("i", "word"))
    path = scratch_path(spark, "word-totals")
    placed.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.count_if(F.col("i") < F.size("line") - 1).alias("n_first"), F.count_if(F.col("i") > 0).alias("n_second")
    ).write.parquet(path)
    totals = spark.read.parquet(path)
    firsts = totals.select(F.col("word").alias("first_word"), F.col("n_first").cast("double"))
    seconds = totals.select(F.col("word").alias("second_word"), F.col("n_second").cast("double"))
    total = totals.agg(F.sum("n_first").cast("double")).scalar()

    pairs = (
        placed.select(F.col("word").alias("first_word"), F.get("line", F.col("i") + 1).alias("second_word"))
        .where(F.col("second_word").isNotNull())
        .groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        pairs.join(firsts, "first_word")
        .join(seconds, "second_word")
        .select(
            "first_word",
            "second_word",
            "count",
            (F.col("count") * total / (F.col("n_first") * F.col("n_second"))).alias("lift"),
        )
    )
