"""Phrases whose words stand together more often than their own frequencies explain.

Phrases are counted by length, shortest first. No phrase can be frequent unless the
phrases inside it are, so the frequent ones of one length go to every task as a
double-array trie. All words of a text walk it at the same time, and only where the
walks end in the trie is a longer phrase counted. Counts of equal phrases are
added up in the tasks, then between them. Texts are never compared with each other.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.words import shingle_hashes, text_blocks, word_hashes
from marquee.operators.joins import bounded_broadcast
from marquee.session import written_copy

#: Lower-cases A-Z and makes a line of each piece of text that no phrase crosses.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
NO_LANGUAGE = "und"
#: Phrases that a trie holds at most, about 100 MB. Where more are frequent, the last trie that fits prunes less.
TRIE_PHRASES = 2_000_000
#: Frequent phrases that are joined by broadcast at most, about 20 MB.
BROADCAST_PHRASES = 200_000
#: Text whose phrases are counted before they leave the task.
COUNTED_BYTES = 2 << 20


class Trie:
    """Sequences of word numbers, all of one length, as a double array.

    A word number is three steps, one for each of its bytes. The step ``b`` from state ``s`` leads to
    ``base[s] + b`` if ``check`` there is ``s``, else nowhere. State 0 is the root.
    """

    STEPS = 3
    #: States with this many next ones get 256 places of their own.
    WIDE = 48
    #: So do those that found no room at this many random places.
    TRIES = 200
    #: Words that walk the trie at the same time.
    TOGETHER = 1 << 18

    def __init__(self, sequences: np.ndarray) -> None:
        self.length = sequences.shape[1]
        steps = np.ascontiguousarray(sequences, ">u4").view(np.uint8).reshape(len(sequences), -1, 4)[:, :, 1:]
        steps = steps.reshape(len(sequences), -1).astype(np.int64)
        self.base = np.zeros(256, np.int32)
        self.check = np.full(256, -1, np.int32)
        self.check[0] = 0
        self._random = np.random.default_rng(0)
        state = np.zeros(len(sequences), np.int64)
        for step in steps.T:
            edges, edge = np.unique(state * 256 + step, return_inverse=True)
            parents, symbols = np.divmod(edges, 256)
            self._place(parents, symbols)
            state = (self.base[parents] + symbols)[edge]

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Find a base for each parent (sorted, one for each symbol) at which all its next states are free."""
        states, first, sizes = np.unique(parents, return_index=True, return_counts=True)
        wide = sizes >= self.WIDE
        bases = np.where(wide, self.check.size + 256 * (np.cumsum(wide) - 1), -1)
        self._grow(256 * int(wide.sum()))
        rows = np.flatnonzero(np.repeat(wide, sizes))
        self._take(np.repeat(bases, sizes)[rows] + symbols[rows], parents[rows])
        # About half of the places stay free. Those with many next states go first, while there is room.
        self._grow(max(256, 2 * (int(np.count_nonzero(self.check >= 0)) + int(sizes[~wide].sum())) - self.check.size))
        for most, least in itertools.pairwise([self.WIDE, 20, 10, 6, 4, 3, 2, 1]):
            left = np.flatnonzero((sizes < most) & (sizes >= least))
            for tried in itertools.count():
                if not left.size:
                    break
                if tried < self.TRIES:
                    bases[left] = self._random.integers(0, self.check.size - 255, left.size)
                else:
                    bases[left] = self.check.size + 256 * np.arange(left.size)
                    self._grow(256 * left.size)
                count = sizes[left]
                of = np.repeat(np.arange(left.size), count)
                rows = first[left][of] + np.arange(of.size) - np.repeat(np.cumsum(count) - count, count)
                places = bases[left][of] + symbols[rows]
                lost = self.check[places] >= 0
                kept = np.zeros(of.size, bool)
                kept[np.unique(places, return_index=True)[1]] = True
                good = np.ones(left.size, bool)
                good[of[lost | ~kept]] = False
                self._take(places[good[of]], parents[rows[good[of]]])
                left = left[~good]
        self.base[states] = bases

    def _grow(self, places: int) -> None:
        if places > 0:
            self.base = np.append(self.base, np.zeros(places, np.int32))
            self.check = np.append(self.check, np.full(places, -1, np.int32))

    def _take(self, places: np.ndarray, parents: np.ndarray) -> None:
        self.check[places] = parents

    def begins(self, words: np.ndarray) -> np.ndarray:
        """Whether a sequence of the trie begins at each of ``words`` (-1 for a word without a number)."""
        found = np.zeros(words.size, bool)
        last = words.size - self.length + 1
        for low in range(0, last, self.TOGETHER):
            at = np.arange(low, min(low + self.TOGETHER, last))
            state = np.zeros(at.size, np.int64)
            for k in range(self.length):
                word = words[at + k]
                state, at, word = state[word >= 0], at[word >= 0], word[word >= 0]
                for shift in (16, 8, 0):
                    following = self.base[state] + ((word >> shift) & 255)
                    # The root is the only state that nothing leads to.
                    on = (self.check[following] == state) & (following != 0)
                    state, at, word = following[on], at[on], word[on]
            found[at] = True
        return found


class Pruner:
    """Tells where phrases can be frequent, from a trie of shorter frequent ones."""

    def __init__(self, words: dict[str, tuple[np.ndarray, np.ndarray]], trie: Trie) -> None:
        self.words, self.trie = words, trie

    def open(self, language: str, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether all of the trie's length in the ``length`` words from each word on are frequent."""
        count = max(0, hashes.size - length + 1)
        if language not in self.words:
            return np.zeros(count, bool)
        known, numbers = self.words[language]
        place = np.minimum(np.searchsorted(known, hashes), known.size - 1)
        inside = self.trie.begins(np.where(known[place] == hashes, numbers[place], np.int32(-1)))
        return np.logical_and.reduce([inside[k : k + count] for k in range(length - self.trie.length + 1)])


def _by_language(block: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Each language and all its pieces of text, lower-cased, a line each."""
    languages, texts = (block.column(c).to_pylist() for c in ("lang", "text"))
    for language in dict.fromkeys(languages):
        own = (t.encode("utf-8", "replace") for t, other in zip(texts, languages, strict=True) if t and other == language)
        yield language, b"\n".join(own).translate(PIECES)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", COUNTED_BYTES):
        for language, text in _by_language(block):
            counts = Counter(text.split())
            if counts:
                hashes, _ = word_hashes([b" ".join(counts).decode()])
                columns = [
                    pa.array([language] * len(counts)),
                    pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32), hashes.view(np.int64)),
                    pa.array([w.decode() for w in counts]),
                    pa.array(list(counts.values()), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "word", "n"])


def _phrase_counts(docs: DataFrame, length: int, pruner: Broadcast | None) -> DataFrame:
    """``lang``, ``phrase`` (the hashes of its words) and ``n`` of all phrases that may be frequent."""
    schema = T._parse_datatype_string("lang string, phrase array<long>, n long")
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", COUNTED_BYTES):
            for language, text in _by_language(block):
                hashes, bounds = word_hashes(text.decode().split("\n"), separators=b" ")
                piece = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
                whole = piece[: max(0, hashes.size - length + 1)] == piece[length - 1 :]
                if pruner is not None:
                    whole &= pruner.value.open(language, hashes, length)
                at = np.flatnonzero(whole)
                _, first, counts = np.unique(shingle_hashes(hashes, length)[at], return_index=True, return_counts=True)
                words = hashes[at[first][:, None] + np.arange(length)].view(np.int64).ravel()
                phrases = pa.ListArray.from_arrays(length * np.arange(first.size + 1, dtype=np.int32), words)
                columns = [pa.array([language] * first.size, pa.string()), phrases.cast(arrow[1].type), counts]
                yield pa.RecordBatch.from_arrays([*columns[:2], pa.array(counts, pa.int64())], schema=arrow)

    return docs.mapInArrow(count, schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _pruner(words: DataFrame, phrases: DataFrame, length: int) -> Pruner | None:
    """A pruner from the frequent phrases of ``length`` words; none if they don't fit into a trie."""
    if words.count() > TRIE_PHRASES or phrases.count() > TRIE_PHRASES:
        return None
    table = words.select("lang", F.col("phrase")[0].alias("word"), "n").toArrow()
    languages, hashes = table.column("lang").to_numpy(), table.column("word").to_numpy().view(np.uint64)
    # Frequent words get small numbers, which share their first steps in the trie.
    numbers = np.empty(hashes.size, np.int32)
    numbers[np.lexsort((hashes, -table.column("n").to_numpy()))] = np.arange(hashes.size)
    numbered = {}
    for language in sorted(set(languages)):
        own = np.flatnonzero(languages == language)
        own = own[np.argsort(hashes[own])]
        numbered[language] = hashes[own], numbers[own]
    table = phrases.select("lang", *(F.col("phrase")[k].alias(f"w{k}") for k in range(length))).toArrow()
    languages = table.column("lang").to_numpy()
    sequences = np.empty((table.num_rows, length), np.int32)
    for language, (known, numbers) in numbered.items():
        own = languages == language
        for k in range(length):
            hashes = table.column(f"w{k}").to_numpy()[own].view(np.uint64)
            sequences[own, k] = numbers[np.searchsorted(known, hashes)]
    return Pruner(numbered, Trie(sequences))


def phrase_counts(docs: DataFrame, text: str, lang: str, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All words (``lang``, ``phrase`` of one hash, ``word``, ``n``), and the frequent phrases of 1 to ``longest`` words."""
    texts = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.col(f"`{text}`").cast("string").alias("text"),
    )
    words = texts.mapInArrow(_word_counts, "lang string, phrase array<long>, word string, n long")
    words = written_copy(words.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n")), "words")
    single = words.where(F.col("n") >= min_count).drop("word")
    frequent, last, shared = single, single, None
    for length in range(2, longest + 1):
        pruner = _pruner(single, last, length - 1)
        if pruner is not None:
            shared = docs.sparkSession.sparkContext.broadcast(pruner)
        last = written_copy(_phrase_counts(texts, length, shared).where(F.col("n") >= min_count), "phrases")
        frequent = frequent.unionByName(last)
    return words, frequent


def _parts(phrases: DataFrame, part: Column) -> DataFrame:
    return phrases.withColumn("part", F.explode(part))


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    best: int = 2000,
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are parted by spaces and tabs, A-Z ignores case, and no phrase crosses a line end or one of ``.,;:!?``.
    ``a`` counts the phrase, at least ``min_count`` times. Cut in two, its parts occur ``l`` and ``r`` times, and the
    score is ``10^6 a^2 div (l r)`` at the cut where that is lowest, the first of equals. ``n`` counts all words of the
    language. A phrase goes if ``contained_percent`` of its count or more lie in one longer frequent phrase. Ranked
    by score, count and text. A null language is ``und``; null and empty texts have no words. Rows count each for
    themselves, repeated ones too. Other columns aren't carried.
    """
    words, frequent = phrase_counts(docs, text, lang, longest, min_count)
    size = F.size("phrase")
    inner = "transform(sequence(2, size(phrase) - 1), k -> transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k)))"
    covered = (
        _parts(frequent.where(size > 2), F.flatten(F.expr(inner)))
        .groupBy("lang", F.col("part").alias("phrase"))
        .agg(F.max("n").alias("covered"))
    )
    phrases = (
        frequent.where(size > 1)
        .join(covered, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("covered") < contained_percent * F.col("n"), F.lit(True)))
        .select("lang", "phrase", F.col("n").alias("a"))
    )
    counts = bounded_broadcast(frequent, BROADCAST_PHRASES)
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    wide = {c: F.col(c).cast("decimal(13,0)") for c in "alr"}
    score = F.expr("(_a * _a * 1000000) div (_l * _r)")
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
        .withColumn("head", F.expr("slice(phrase, 1, k)"))
        .withColumn("tail", F.expr("slice(phrase, k + 1, size(phrase) - k)"))
        .join(left, ["lang", "head"])
        .join(right, ["lang", "tail"])
        .withColumns({f"_{c}": v for c, v in wide.items()})
        .withColumn("score", score)
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a")]
    leading = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= best
    )
    # Only these few need their words' text, which settles ties.
    named = (
        leading.select("lang", "phrase", F.posexplode("phrase").alias("k", "word_hash"))
        .join(words.select("lang", F.col("phrase")[0].alias("word_hash"), "word"), ["lang", "word_hash"])
        .groupBy("lang", "phrase")
        .agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("words"))
        .select("lang", "phrase", F.array_join("words.word", " ").alias("text"))
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranks = Window.partitionBy("lang").orderBy(*order, "text")
    return (
        leading.join(named, ["lang", "phrase"])
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= best)
        .join(totals, "lang")
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )
