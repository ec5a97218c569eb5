"""Fill-in-the-middle examples: texts cut at two word ends and put in another order.

A text is cut into units, each a word with the white space before it; white space at the end of a
text is a unit of its own. Units are counted and found without splitting the text: UTF-8 is viewed
as 64-bit words, arithmetic on whole words marks the bytes that end a unit, and marks are counted
per word. The end of unit k is then found by searching the running counts for its word and by
clearing marks inside that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import SPACES, slices

#: Marks of the prefix, the suffix and the middle. A text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = np.uint64(0x0101010101010101)
_HIGH = _EACH << np.uint64(7)


def _space_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or a control character from 9 to 13."""
    low = words & ~_HIGH
    from_9, from_14 = low + _EACH * np.uint64(128 - 9), low + _EACH * np.uint64(128 - 14)
    other = (low ^ _EACH * np.uint64(32)) + _EACH * np.uint64(127)
    return ((from_9 & ~from_14) | ~other) & ~words & _HIGH


class Marks:
    """Marked bytes of a buffer: how many there are before a place, and where each one is."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """The number of marked bytes before each place."""
        word = at >> 3
        below = (np.uint64(1) << ((at & 7) << 3).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The place of each marked byte, given by its number from 0."""
        word = np.minimum(np.searchsorted(self.before, number, "right"), len(self.marks)) - 1
        left, skip = self.marks[word], number - self.before[word]
        for step in range(7):
            left = np.where(skip > step, left & (left - np.uint64(1)), left)
        lowest = left & (~left + np.uint64(1))
        return (word << 3) + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


class Units:
    """The units of several texts."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        # one space after each text ends its last word; the rest fills up the last words
        data = b" ".join([*texts, b" " * (16 - int(sizes.sum() + len(texts)) % 8)])
        words = np.frombuffer(data, np.uint64, len(data) >> 3)
        space = _space_marks(words)
        following = (space >> np.uint64(8)) | (np.append(space[1:], _HIGH) << np.uint64(56))
        self.last = Marks(~space & _HIGH & following)
        self.inner = Marks(words & ~(words << np.uint64(1)) & _HIGH)  # all bytes of a character but its first
        self.open = (sizes > 0) & SPACES[np.frombuffer(data, np.uint8)[np.maximum(self.ends - 1, 0)]]
        self.first = self.last.rank(self.starts)
        self.counts = self.last.rank(self.ends) - self.first + self.open

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """Where in its text each text's first ``unit`` units end."""
        words = self.counts - self.open
        inside = (unit > 0) & (unit <= words)
        found = self.last.select(np.where(inside, self.first + unit - 1, 0)) + 1
        return np.where(inside, found, np.where(unit > 0, self.ends, self.starts)) - self.starts

    def characters(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of characters between two places of each text."""
        first, last = first + self.starts, last + self.starts
        return last - first - self.inner.rank(last) + self.inner.rank(first)


def _transform(rate: int, suffix_first: int):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch["text"].cast(pa.large_binary()).to_pylist()]
            units = Units(texts)
            one, two, third, fourth = (batch[name].to_numpy() for name in ("h1", "h2", "h3", "h4"))
            one, two = one % (units.counts + 1), two % (units.counts + 1)
            low, high = units.end_of(np.minimum(one, two)), units.end_of(np.maximum(one, two))
            plain = np.array([not t or any(m in t for m in marks) for t in texts], bool) | (third % 100 >= rate)
            spm = fourth % 100 < suffix_first
            out = []
            for text, a, b, as_is, swapped in zip(texts, low.tolist(), high.tolist(), plain.tolist(), spm.tolist()):
                if as_is:
                    out.append(text)
                elif swapped:
                    out.append(b"".join((marks[1], text[b:], marks[0], text[:a], marks[2], text[a:b])))
                else:
                    out.append(b"".join((marks[0], text[:a], marks[1], text[b:], marks[2], text[a:b])))
            form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
            sizes = units.characters(np.zeros_like(low), low), units.characters(low, high)
            columns = [pa.array(units.counts), pa.array(form, pa.string()), *(pa.array(s, pa.int64(), mask=plain) for s in sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *columns, pa.array(out, pa.binary()).cast(pa.string())],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return transform


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80
) -> DataFrame:
    """``rate`` % of the texts with their middle moved to the end, the others as they are.

    Returns ``key``, the number of units ``n``, ``form``, the characters of prefix and middle (null
    if plain) and the text to train on, ``output``. ``form`` is ``psm`` for prefix, suffix, middle, ``spm`` for
    suffix, prefix, middle (``suffix_first`` % of those changed) or ``plain``. All choices follow from
    ``seed`` and the key alone, so repeated rows and reruns give equal rows; a null key counts as an
    empty one. Null and empty texts are plain and empty. Columns other than ``key`` and ``text``
    are left out, whatever their names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), *draws)
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_transform(rate, suffix_first), schema).withColumnRenamed("key", key)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The exact text behind an output, put together again at its marks."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = (F.concat(*[F.get(parts, F.lit(k)) for k in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
