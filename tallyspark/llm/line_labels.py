"""Quality by line labels: which lines of a text are content, which boilerplate.

A linear-chain conditional random field scores each line by its features and
each pair of neighbours by whether their labels agree. Viterbi decoding finds
the best labels of the whole text at once, so a doubtful line follows the lines
around it. A document is kept if content makes up enough of its words. Plain
counts that reject texts for certain come with the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_texts
from tallyspark.llm.text import covered, split_words, window_hashes, word_hashes

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WORDS = 5
_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ]
    + [("content_share", pa.float64())]
)


def _features(line: str, seen: bool) -> list[float]:
    """What a line looks like, each number between 0 and about 1."""
    chars = len(line)
    words = line.count(" ") + 1
    symbols = sum(map(line.count, _SYMBOLS))
    return [
        1.0,
        min(words, 50) / 50,
        symbols / chars,
        line.count("!") / words,
        float(line.isupper()),
        float(line[-1] in ".!?:;"),
        abs(chars / words - 6) / 6 if chars < 20 * words else 1.5,
        float(seen),
    ]


def _lines(text: str | None) -> list[str]:
    """The lines that hold a word."""
    return [line for line in text.split("\n") if line.strip(_SPACE)] if text else []


def line_features(text: str | None) -> np.ndarray:
    """One row of features for each line with a word."""
    seen: set[str] = set()
    rows = []
    for line in _lines(text):
        rows.append(_features(line.strip(_SPACE), line in seen))
        seen.add(line)
    return np.array(rows, float).reshape(-1, len(_features("x", False)))


@dataclass
class LineField:
    """A two-label field: how much each feature speaks for content, and what
    two neighbours gain by having the same label."""

    weights: np.ndarray
    agree: float

    def content(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines, true for content."""
        scores, agree = (features @ self.weights).tolist(), self.agree
        boilerplate = content = 0.0
        back = []
        for score in scores:
            from_boilerplate = boilerplate + agree >= content, boilerplate > content + agree
            boilerplate, content = (
                max(boilerplate + agree, content),
                max(boilerplate, content + agree) + score,
            )
            back.append(from_boilerplate)
        label = content >= boilerplate
        labels = np.zeros(len(scores), bool)
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = label
            label = not back[i][label]
        return labels


def fit(good: list[str], bad: list[str], steps: int = 300, damp: float = 0.01) -> LineField:
    """Maximum-likelihood training on texts whose lines are all of one kind.

    Real texts mix both, so ``damp`` keeps the weights, and with them the pull
    of neighbouring lines, from growing without limit.
    """
    texts = [(line_features(t), label) for side, label in ((good, 1.0), (bad, 0.0)) for t in side]
    texts = [(x, label) for x, label in texts if len(x)]
    size = len(_features("x", False))
    theta, speed, moment = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    if not texts:
        return LineField(theta[:size], 0.0)
    longest = max(len(x) for x, _ in texts)
    x, real = np.zeros((longest, len(texts), size)), np.zeros((longest, len(texts)))
    for i, (rows, _) in enumerate(texts):
        x[: len(rows), i], real[: len(rows), i] = rows, 1
    y = np.array([label for _, label in texts])
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) / real.sum(0)
    for step in range(1, steps + 1):
        slope = _slope(x, real, y, balance, theta[:size], theta[size]) - damp * np.append(0, theta[1:])
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        theta += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:size], float(theta[size]))


def _slope(x, real, y, balance, weights, agree) -> np.ndarray:
    """The gradient of the balanced log likelihood, by forward and backward sums."""
    score = np.stack([np.zeros(real.shape), x @ weights], -1)
    same = np.array([[agree, 0.0], [0.0, agree]])
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, len(x)):
        step = np.logaddexp.reduce(ahead[t - 1][:, :, None] + same, axis=1) + score[t]
        ahead[t] = np.where(real[t][:, None] > 0, step, ahead[t - 1])
    for t in range(len(x) - 2, -1, -1):
        step = np.logaddexp.reduce(same + (score[t + 1] + behind[t + 1])[:, None, :], axis=2)
        behind[t] = np.where(real[t + 1][:, None] > 0, step, 0)
    total = np.logaddexp.reduce(ahead[-1], axis=-1)
    p = np.exp(np.clip(ahead + behind - total[None, :, None], -50, 0))[:, :, 1] * real
    by_weight = np.einsum("tn,tnf,n->f", y * real - p, x, balance)
    pair = ahead[:-1][:, :, :, None] + same + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
    agreeing = np.exp(np.clip(pair, -50, 0))[:, :, [0, 1], [0, 1]].sum(-1) * real[1:]
    return np.append(by_weight, ((real[1:] - agreeing) * balance).sum())


def measure(text: str | None, field: LineField) -> dict:
    """The counts of one text, and the share of its words in content lines."""
    text = text or ""
    words = split_words(text)
    lines = _lines(text)
    hashes = window_hashes(word_hashes(words), _REPEAT_WORDS)
    _, kind, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = covered(np.nonzero(times[kind] > 1)[0], _REPEAT_WORDS, len(words)) if len(hashes) else hashes
    weight = np.array([len(line.split()) for line in lines], float)
    content = field.content(line_features(text)) if lines else np.zeros(0, bool)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACE)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int(repeated.sum()),
        "content_share": float(weight[content].sum() / max(1.0, weight.sum())),
    }


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_class: int = 600,
    chars_per_text: int = 10_000,
) -> LineField:
    """Fit a field on documents labelled 1 for good and 0 for bad.

    Training is bounded: it takes at most ``texts_per_class`` documents of each
    label, and of longer texts ``chars_per_text`` characters from all over the text.
    """
    sides, _ = labelled_texts(docs, labels, id_col, text_col, label_col, texts_per_class, chars_per_text)
    return fit(*sides)


def quality(text: Column, field: LineField) -> Column:
    """``struct<n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share>``.

    Null and empty texts, and texts of white space, have zero everywhere.
    """

    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([measure(t.as_py(), field) for t in batch], _TYPE)

    kinds = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"
    return F.arrow_udf(of_texts, f"struct<{kinds.replace(' ', ':').replace(',:', ',')}>")(text)
