"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on what
toxic texts repeat while ordinary ones don't, however rare each word is. Both
grow with the vocabulary of the sample. A window of a few words is compressed
twice, with the ordinary dictionary alone and with both. What the second saves
is the window's gain: near zero for ordinary words, some bytes for every toxic
one. The gains of a document's windows give its score, by thresholds calibrated
on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_texts

_WINDOW_WORDS = 12
_LEVEL = 6
#: Matches of fewer bytes are chance, not words.
_LEAST_MATCH = 5
#: A toxic word is this many times as common in toxic texts as in ordinary ones.
_LEAST_RATIO = 8


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").lower().split() if text else []


def _dictionary(words: Iterable[bytes], texts_with: Counter) -> bytes:
    """All ``words``, the most widespread last, where zstandard refers to them most cheaply."""
    return b" %b " % b" ".join(sorted(words, key=lambda w: (texts_with[w], w)))


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn gains into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL,
            min_match=_LEAST_MATCH,
            source_size=128,
            dict_size=len(self.toxic + self.ordinary),
            write_content_size=0,
            write_checksum=0,
            write_dict_id=0,
        )
        content = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=params)

    @cached_property
    def _compressors(self) -> tuple:
        return self._compressor(self.ordinary).compress, self._compressor(self.toxic + self.ordinary).compress

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    def features(self, text: str | None) -> np.ndarray:
        """The three largest gains, their mean over all windows, and the text's length."""
        plain, both = self._compressors
        words = _words(text)
        gains = [0, 0, 0]
        for i in range(0, len(words), _WINDOW_WORDS):
            window = b" %b " % b" ".join(words[i : i + _WINDOW_WORDS])
            gains.append(len(plain(window)) - len(both(window)))
        top = sorted(gains)[:-4:-1]
        return np.array([1, *top, sum(gains) / len(gains), np.log(len(gains))], float)

    def score(self, text: str | None) -> float:
        """The probability that ``text`` is toxic, also for an empty one."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Train on sample texts; ``toxic_share`` is the share of toxic texts in the corpus.

    Every second text trains the dictionaries, the others calibrate the score.
    """
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    bad, good = ([_words(t) for t in texts[::2]] for texts in (toxic, ordinary))
    in_bad, in_good = (Counter(w for words in side for w in set(words)) for side in (bad, good))
    own = [w for w, n in in_bad.items() if n > 1 and n / len(bad) > _LEAST_RATIO * in_good[w] / max(1, len(good))]
    model = ToxicityModel(_dictionary(own, in_bad), _dictionary(in_good, in_good), np.zeros(6))
    sides = [[model.features(t) for t in texts[1::2]] for texts in (toxic, ordinary)]
    x = np.array([*sides[0], *sides[1]]).reshape(-1, 6)
    y = np.repeat([1.0, 0.0], [len(side) for side in sides])
    share = np.where(y == 1, toxic_share, 1 - toxic_share) / np.where(y == 1, max(1, y.sum()), max(1, (1 - y).sum()))
    model.weights = _logistic(x, y, share * len(y))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, slightly damped."""
    w = np.zeros(x.shape[1])
    damp = np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - damp @ w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + damp
        w = w + np.linalg.solve(bend + 1e-9 * np.eye(len(w)), slope)
    return w


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_class: int = 1200,
    chars_per_text: int = 10_000,
) -> ToxicityModel:
    """Fit a model on labelled documents.

    Training is bounded: it takes at most ``texts_per_class`` documents of each
    label, chosen by a hash of the id, and of longer texts ``chars_per_text``
    characters from all over the text. A label that is null, or whose document is missing, is ignored. With
    no toxic or no ordinary text the model falls back on the labels' shares.
    """
    sides, share = labelled_texts(docs, labels, id_col, text_col, label_col, texts_per_class, chars_per_text)
    return fit(*sides, share)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic.

    An input column named ``score_col`` is replaced. Null and empty texts get
    the score of a text without any gain.
    """

    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(of_texts, "double")(F.col(text_col)))
