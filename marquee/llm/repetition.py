"""Quality rules on the repetition inside a text.

The words of a text get a suffix array. Neighbours in it that share a long
prefix are the repeated word sequences of the text; their spans, put together,
say how much of the text is repetition, and the longest shared prefix how long
its longest repeat is. All texts of a block are sorted at once in numpy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import SPACES, mix, text_bytes, with_text_columns, word_hashes

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
)
SYMBOLS = b"#*$%&|<>"
#: A sequence of at least so many words counts as repeated.
REPEAT_WORDS = 8


def _ranks(values: np.ndarray) -> np.ndarray:
    """For each value, how many values are smaller."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    ranks = np.empty(values.size, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(values.size), 0))
    return ranks


def _following(ranks: np.ndarray, at: np.ndarray, step: int, ends: np.ndarray) -> np.ndarray:
    """1 + the rank of the suffix ``step`` words on; 0 beyond the text's end."""
    on = at + step
    return np.where(on < ends[at], ranks[np.minimum(on, ranks.size - 1)] + 1, 0)


def repeated_suffixes(words: np.ndarray, bounds: np.ndarray, least: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that begin like another one of their text, and the length of the longest such beginning.

    ``words`` are the word hashes of several texts and ``bounds`` the texts' limits.
    Only common beginnings of ``least`` words or more count; ``least`` is a power
    of two. Suffixes are sorted by their first 1, 2, 4, ... words; those that
    differ from all others by ``least`` words leave the sort.
    """
    empty = np.empty(0, np.int64)
    if words.size == 0:
        return empty, empty
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(lengths.size), lengths)
    ends = np.repeat(bounds[1:], lengths)
    ranks = _ranks(mix(words + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    everything, step = np.arange(words.size), 1
    while step < least:
        ranks = _ranks(ranks * (words.size + 1) + _following(ranks, everything, step, ends))
        step *= 2
    alike = np.bincount(ranks, minlength=words.size)[ranks] > 1
    suffixes = np.flatnonzero(alike)
    if suffixes.size == 0:
        return empty, empty
    beginnings = ranks[suffixes]  # equal for suffixes that share their first `least` words
    active = suffixes
    while active.size:
        following = _following(ranks, active, step, ends)
        order = np.lexsort((following, ranks[active]))
        active, following = active[order], following[order]
        group = ranks[active]
        at = np.arange(active.size)
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new = new_group | np.concatenate([[True], following[1:] != following[:-1]])
        first = np.maximum.accumulate(np.where(new, at, 0))
        ranks[active] = group + first - np.maximum.accumulate(np.where(new_group, at, 0))
        last = np.concatenate([new[1:], [True]])
        active = active[~(new & last)]
        step *= 2
    order = np.argsort(ranks[suffixes])
    suffixes, beginnings = suffixes[order], beginnings[order]
    shared = np.zeros(suffixes.size + 1, np.int64)
    neighbours = np.flatnonzero(beginnings[1:] == beginnings[:-1])
    shared[neighbours + 1] = _common_words(words, ends, suffixes[neighbours], suffixes[neighbours + 1])
    return suffixes, np.maximum(shared[:-1], shared[1:])


def _common_words(words: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and ``b``, by bisection over range hashes."""
    base = np.full(words.size + 1, 0x9E3779B97F4A7C15, np.uint64)
    base[0] = 1
    powers = np.multiply.accumulate(base)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    early, late = np.minimum(a, b), np.maximum(a, b)
    shift = powers[late - early]
    low, high = np.zeros(a.size, np.int64), ends[late] - late
    while np.any(low < high):
        middle = (low + high + 1) // 2
        same = (sums[early + middle] - sums[early]) * shift == sums[late + middle] - sums[late]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def measure(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of whole texts; a null text has no words or lines."""
    words, bounds = word_hashes(texts)
    suffixes, lengths = repeated_suffixes(words, bounds)
    change = np.zeros(words.size + 1, np.int64)
    np.add.at(change, suffixes, 1)
    np.add.at(change, suffixes + lengths, -1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, suffixes, "right") - 1, lengths)

    buffer, begins = text_bytes(texts)
    counted = np.ones(256, bool)
    counted[0x80:0xC0] = False  # the later bytes of a character
    counted[np.frombuffer(SPACES, np.uint8)] = False
    symbol = np.zeros(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    worded = [[x for x in (t or "").split("\n") if x.strip(SPACES.decode())] for t in texts]
    return {
        "n_words": np.diff(bounds),
        "word_chars": _per_text(counted[buffer], begins),
        "n_symbols": _per_text(symbol[buffer], begins),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in worded], np.int64),
        "n_repeat_words": _per_text(np.cumsum(change[:-1]) > 0, bounds),
        "longest_repeat": longest,
    }


def with_quality(
    docs: DataFrame,
    text: str = "text",
    carry: list[str] | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_repeat_words: int = 100,
    long_repeat_percent: int = 1,
) -> DataFrame:
    """``docs`` with the measures of their texts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or with more
    than ``max_repeat_percent`` of its words inside sequences of eight words or more
    that the text holds twice. It is kept if it passes and no repeat is longer than
    ``max_repeat_words`` words or, in long texts, ``long_repeat_percent`` of its words. Null and empty texts fail. Every row is judged on its
    own text, so repeated rows and ids don't matter. ``carry`` names the columns to
    return (all, if not given); those named like a measure are replaced.
    """
    made = {m.split()[0] for m in MEASURES.split(", ")} | {"base_failed", "kept"}
    carry = [c for c in (docs.columns if carry is None else carry) if c not in made]
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    short = (F.col("longest_repeat") <= max_repeat_words) | (
        F.col("longest_repeat") * 100 <= F.col("n_words") * long_repeat_percent
    )
    return (
        with_text_columns(docs, text, carry, MEASURES, measure)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & short)
    )
