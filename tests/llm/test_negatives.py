"""Hard negatives against a sort of all scores, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, id string, rank int, vector int"


@pytest.mark.parametrize("largest", [1, 10, 300, 1 << 20, 1 << 29])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    for low in (-largest, 0):
        anchors, rows = rng.integers(low, largest, (5, 7)), rng.integers(-largest // 3, largest, (11, 7))
        assert (negatives.packed_products(anchors, rows) == anchors @ rows.T).all()
    assert negatives.packed_products(anchors[:0], rows).shape == (0, 11)


def table(spark, rows):
    return spark.createDataFrame([(*row, "a", "i", 1, 2) for row in rows], SCHEMA)


@pytest.mark.parametrize("rows_per_block", [40, 1000])
def test_negatives_match_a_sort_of_all_scores(spark, rows_per_block):
    rng = random.Random(7)
    rows = [(i, [rng.randrange(-3, 6) / 4 for _ in range(6)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(400, [1.0, 1.0], 0), (410, [], 1), (420, [9.0] * 6, 3)]
    odd = [(None, [1.0] * 6, 0), (430, None, 0), (440, [1.0] * 6, None), (450, [1.0, None], 0), (460, [math.nan] * 6, 1), (470, [math.inf], 1)]
    got = negatives.hard_negatives(
        table(spark, rows + odd), F.col("vec_id") % 10 == 0, scale=3, positives=4, negatives=2, percent=(40, 90), rows_per_block=rows_per_block
    )
    whole = {i: [math.floor(3 * x) for x in vector] for i, vector, _ in rows}
    label = {i: kind for i, _, kind in rows}
    expected = set()
    for anchor in (i for i in whole if i % 10 == 0):
        scores = {i: sum(a * b for a, b in zip(whole[anchor], v)) for i, v in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if label[i] == label[anchor] and i != anchor][:4]:
            limits = 40 * scores[positive], 90 * scores[positive]
            fits = [i for i in order if label[i] != label[anchor] and limits[0] <= 100 * scores[i] <= limits[1]]
            expected |= {(anchor, positive, k, i, scores[positive], scores[i]) for k, i in enumerate(fits[:2], 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_few_or_no_rows(spark):
    one = table(spark, [(0, [1.0], 1)])
    for rows in (one.limit(0), one, one.withColumn("vec_id", F.lit(3))):
        assert negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).isEmpty()
