"""Token counts of whole texts, exactly as the tokenizer's own library gives them.

White space always starts a new piece for a byte-level tokenizer, whatever
stands before it. A text can therefore be cut there and the pieces counted
alone, and pieces seen before need no second encoding.

A huge document is read in chunks that overlap, each encoded with the offsets of
its tokens. A chunk starts where a token of the chunk before it does. Neighbours
are spliced where it is certain that the whole text has the same tokens:

- where both start a word, as the tokenizer splits words by what follows only, or
- in a run without such a place, after a token that both have. Byte pair encoding
  gives the one sequence in which every two neighbouring tokens stay apart when
  encoded alone, and the spliced sequence has no other neighbours than its parts.

Where neither is found, the overlap is widened. Only a text in which even a whole
chunk of overlap has no such place is encoded in one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CACHED_PIECES, _CACHED_CHARS = 300_000, 64


class _Token(NamedTuple):
    start: int
    end: int
    id: int
    #: Whether it is the first token of a word.
    first: bool


class TokenCounter:
    """Counts tokens by a vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, vocabulary: str, chunk: int = 1 << 16, overlap: int = 1 << 9):
        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        model = spec.get("model") or {}
        plain = plain and not model.get("dropout") and not model.get("ignore_merges")
        added = spec.get("added_tokens") or []
        loose = any(t["lstrip"] or t["rstrip"] or re.search(f"[{_SPACE}]", t["content"]) for t in added)
        if not plain or spec.get("normalizer") or loose:
            raise ValueError("only byte-level vocabularies that leave the text as it is can be counted in pieces")
        # Offsets are needed as they are, without the spaces trimmed off.
        self.vocabulary = json.dumps({**spec, "post_processor": None})
        self.chunk, self.overlap = chunk, overlap
        #: How far the end of a chunk can change what its last words look like.
        self.margin = max([4, *(len(t["content"]) for t in added)])
        self._counts: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {**{k: v for k, v in vars(self).items() if k != "_tokenizer"}, "_counts": {}}

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of ``text`` and the number of tokens of each."""
        pieces = _PIECE.findall(text)
        counts = list(map(self._counts.get, pieces))
        if None in counts:
            new = list({p for p, n in zip(pieces, counts) if n is None})
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            found = {p: len(e) for p, e in zip(new, encoded)}
            counts = [found[p] if n is None else n for p, n in zip(pieces, counts)]
            if len(self._counts) > _CACHED_PIECES:
                self._counts.clear()
            self._counts.update((p, n) for p, n in found.items() if len(p) <= _CACHED_CHARS)
        return pieces, counts

    def count(self, text: str | None) -> int:
        """The number of tokens in ``text``; none for a null."""
        if not text:
            return 0
        if len(text) <= self.chunk:
            return sum(self._encode(text)[1])
        total, end = 0, self.chunk
        known = self._tokens(text, 0, end)
        while end < len(text):
            overlap, ahead_end = self.overlap + self.margin, end + self.chunk
            while True:
                early = (i for i in reversed(range(len(known))) if known[i].start <= end - overlap)
                back = next((i for i in early if self._apart(known, i)), 0)
                ahead = self._tokens(text, known[back].start, ahead_end)
                splice = self._splice(known[back:], ahead, end - self.margin)
                if splice:
                    break
                if not back:
                    return len(self._tokenizer.encode(text, add_special_tokens=False))
                overlap *= 2
            total += back + splice[0]
            known, end = ahead[splice[1] :], ahead_end
        return total + len(known)

    def _tokens(self, text: str, start: int, end: int) -> list[_Token]:
        """The tokens of ``text[start:end]``, with their places in ``text``."""
        found = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        words = found.word_ids
        return [
            _Token(start + a, start + b, token, word != before)
            for (a, b), token, word, before in zip(found.offsets, found.ids, words, [None, *words])
        ]

    @staticmethod
    def _apart(tokens: list[_Token], i: int) -> bool:
        """Whether token ``i`` starts with a character, not inside one."""
        return i == 0 or i == len(tokens) or tokens[i].start >= tokens[i - 1].end

    def _splice(self, known: list[_Token], ahead: list[_Token], limit: int) -> tuple[int, int] | None:
        """How many tokens of each come before a place where both can be joined."""
        words = {t.start: i for i, t in enumerate(known) if i and t.first and t.start <= limit}
        others = {t.start: i for i, t in enumerate(ahead) if i and t.first and t.start <= limit}
        common = words.keys() & others.keys()
        if common:
            return words[min(common)], others[min(common)]
        if words or others:
            return None
        same = {t[:3]: i + 1 for i, t in enumerate(known) if t.end <= limit and self._apart(known, i + 1)}
        shared = ((same[t[:3]], i + 1) for i, t in enumerate(ahead) if t[:3] in same and self._apart(ahead, i + 1))
        return next(shared, None)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", count_col: str = "n_tokens", **options
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    Begin and end tokens are not counted. Special tokens that are spelt out in
    a text are recognised, as the library does by default. Null and empty texts
    have none. An input column named ``count_col`` is replaced. The vocabulary
    is read here and sent to the tasks, so executors need no copy of the file.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read(), **options))

    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([counter.value.count(t.as_py()) for t in batch], pa.int64())

    return docs.withColumn(count_col, F.arrow_udf(of_texts, "long")(F.col(text_col)))
