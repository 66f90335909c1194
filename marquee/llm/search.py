"""Ranked search for texts by their words, with scores in whole numbers.

The words of all queries are dealt to a few owners, the rarest words to the first.
Documents are cut into blocks. For each block, every query's bundle of document sums
travels from owner to owner; each adds what its words contribute and drops the
documents that the words still to come can't lift into the block's best. The last
owner hands on the best documents of the block, and the best of all blocks remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.words import text_blocks, word_hashes
from marquee.session import written_copy

#: Everything of ASCII but digits and letters lies between words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
OWNERS = 3
#: Text of the queries that are searched for in one pass over the documents, and queries whose bundles travel together.
QUERY_BYTES, QUERIES = 64 << 20, 1000
#: No word's share in a score is higher than its weight times this.
HIGHEST_PART = 1_000_000


class Queries:
    """The distinct words of some queries, and which query holds which of them how often."""

    def __init__(self, texts: list[str | None]) -> None:
        hashes, bounds = word_hashes(texts, fold_case=True, separators=SEPARATORS)
        self.words = np.unique(hashes)
        query = np.repeat(np.arange(len(texts)), np.diff(bounds))
        pairs, self.repeats = np.unique(
            np.searchsorted(self.words, hashes) * max(1, len(texts)) + query, return_counts=True
        )
        self.word, self.query = np.divmod(pairs, max(1, len(texts)))


class Batch:
    """What each word adds to each of some queries, in the order of the words, and who owns it."""

    def __init__(self, queries: Queries, weights: np.ndarray, owners: np.ndarray, first: int, count: int) -> None:
        part = (queries.query >= first) & (queries.query < first + count)
        word = queries.word[part]
        self.query = queries.query[part] - first
        self.gain = weights[word] * queries.repeats[part]
        self.begins = np.searchsorted(word, np.arange(weights.size + 1))
        #: The most that the words of later owners can add to each query.
        self.ahead = [
            np.bincount(self.query, (owners[word] > o) * self.gain * float(HIGHEST_PART), count).astype(np.int64)
            for o in range(OWNERS)
        ]

    def added(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``query`` and ``gain`` that belong to each of ``word``, and which of these each is for."""
        counts = self.begins[word + 1] - self.begins[word]
        of = np.repeat(np.arange(word.size), counts)
        return self.begins[word][of] + np.arange(of.size) - np.repeat(np.cumsum(counts) - counts, counts), of


def text_index(docs: DataFrame, doc_id: str, text: str, words: np.ndarray) -> DataFrame:
    """Where the sorted word hashes ``words`` occur: a row for each block of documents, about 2 MB of text.

    ``ids`` and ``lengths`` (in words) describe the documents in ascending order of their ids; ``word``,
    ``document`` and ``times`` are parallel: a word's place in ``words``, the document's place, and how often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
            *T._parse_datatype_string(
                "lengths array<long>, word array<int>, document array<int>, times array<int>"
            ).fields,
        ]
    )
    arrow = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, partition = shared.value, TaskContext.get().partitionId()
        for number, block in enumerate(text_blocks(batches, "text")):
            block = block.take(pc.sort_indices(block.column("id")))
            hashes, bounds = word_hashes(block.column("text").to_pylist(), fold_case=True, separators=SEPARATORS)
            lengths = np.diff(bounds)
            place = np.minimum(np.searchsorted(words, hashes), words.size - 1)
            known = words[place] == hashes
            document = np.repeat(np.arange(lengths.size), lengths)[known]
            pairs, times = np.unique(place[known] * lengths.size + document, return_counts=True)
            word, document = np.divmod(pairs, lengths.size)
            values = [block.column("id"), lengths, word, document, times]
            columns = [pa.array([(partition << 32) + number], pa.int64())]
            for column, field in zip(values, list(arrow)[1:], strict=True):
                items = column if isinstance(column, pa.Array) else pa.array(column, field.type.value_type)
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items).cast(field.type))
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(index, schema)


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The elements of a list column, one list after another."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def _owned(index: DataFrame, owners: np.ndarray, owner: int, documents: int, words: int) -> DataFrame:
    """The index rows with only the words of ``owner``, and each occurrence's ``part`` of the word's weight."""
    shared = index.sparkSession.sparkContext.broadcast(owners)
    last = ["ids"] if owner == OWNERS - 1 else []
    rows = index.select("block", "lengths", "word", "document", "times", *last)
    schema = T.StructType(
        [
            *T._parse_datatype_string("block long, word array<int>, document array<int>, part array<int>").fields,
            *(rows.schema[c] for c in last),
        ]
    )
    arrow = to_arrow_schema(schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                lengths, word, document, times = (_numbers(row.column(i)).astype(np.int64) for i in range(1, 5))
                own = shared.value[word] == owner
                word, document, times = word[own], document[own], times[own]
                size = 25 + 75 * lengths * documents // words
                part = 1_000_000_000 * times // (1000 * times + 8 * size[document])
                lists = [
                    pa.ListArray.from_arrays(pa.array([0, v.size], pa.int32()), pa.array(v, pa.int32())).cast(f.type)
                    for v, f in zip((word, document, part), list(arrow)[1:4], strict=True)
                ]
                yield pa.RecordBatch.from_arrays([row.column(0), *lists, *row.columns[5:]], schema=arrow)

    return rows.mapInArrow(parts, schema)


def _through_owners(index: DataFrame, batch: Batch, owners: np.ndarray, totals: tuple[int, int], best: int) -> DataFrame:
    """``query`` (its place in the batch), ``id`` and ``score`` of the ``best`` documents of every block."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(batch)
    bundle = T._parse_datatype_string("block long, query int, document array<int>, score array<long>")
    found = T.StructType(
        [
            T.StructField("query", T.IntegerType()),
            T.StructField("id", index.schema["ids"].dataType.elementType),
            T.StructField("score", T.LongType()),
        ]
    )

    def stage(owner: int, schema: T.StructType):
        arrow = to_arrow_schema(schema)

        def add(bundles: pa.Table, owned: pa.Table) -> pa.Table:
            batch = shared.value
            word, document, part = (_numbers(owned.column(c)).astype(np.int64) for c in ("word", "document", "part"))
            gained, of = batch.added(word)
            held = np.repeat(
                bundles.column("query").to_numpy(), pc.list_value_length(bundles.column("document")).to_numpy()
            )
            query = np.concatenate([held.astype(np.int64), batch.query[gained]])
            document = np.concatenate([_numbers(bundles.column("document")).astype(np.int64), document[of]])
            score = np.concatenate([_numbers(bundles.column("score")), batch.gain[gained] * part[of]])
            query, document, score = _summed(query, document, score)
            rank, least = _ranked(query, document, score, best)
            if owner == OWNERS - 1:
                top = rank < best
                ids = pc.list_flatten(owned.column("ids")).combine_chunks().take(pa.array(document[top]))
                return pa.Table.from_arrays([pa.array(query[top], pa.int32()), ids, pa.array(score[top])], schema=arrow)
            open_ = score + batch.ahead[owner][query] >= least
            query, document, score = query[open_], document[open_], score[open_]
            firsts = np.flatnonzero(np.diff(query, prepend=-1))
            offsets = pa.array(np.append(firsts, query.size), pa.int32())
            columns = [
                pa.array(np.full(firsts.size, owned.column("block")[0].as_py()), pa.int64()),
                pa.array(query[firsts], pa.int32()),
                pa.ListArray.from_arrays(offsets, pa.array(document, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(score, pa.int64())),
            ]
            return pa.Table.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        return add

    bundles = spark.createDataFrame([], bundle)
    for owner in range(OWNERS):
        owned = _owned(index, owners, owner, *totals)
        schema = found if owner == OWNERS - 1 else bundle
        bundles = bundles.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(stage(owner, schema), schema)
    return bundles


def _summed(query: np.ndarray, document: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One positive sum for each query and document, in their order."""
    order = np.lexsort((document, query))
    query, document, score = query[order], document[order], score[order]
    firsts = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    score = np.add.reduceat(score, firsts) if firsts.size else score
    above = score > 0
    return query[firsts][above], document[firsts][above], score[above]


def _ranked(query: np.ndarray, document: np.ndarray, score: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Each sum's rank within its query, from 0, and the query's sum of rank ``best - 1`` (0 if there is none)."""
    order = np.lexsort((document, -score, query))
    begins, sizes = np.unique(query[order], return_index=True, return_counts=True)[1:]
    rank = np.empty(order.size, np.int64)
    rank[order] = np.arange(order.size) - np.repeat(begins, sizes)
    last = np.where(sizes >= best, score[order][np.minimum(begins + best - 1, max(0, order.size - 1))], 0)
    return rank, np.repeat(last, sizes)


def search(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    best: int = 10,
) -> DataFrame:
    """The ``best`` highest-scoring documents for each query: its id, ``rank`` from 1, the document's id and ``score``.

    Words are runs of digits, letters and all characters beyond ASCII; only A-Z
    ignore case. A word in ``df`` of the ``N`` documents with words weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``;
    each of its occurrences in the query adds the weight times ``10^9 tf div (1000 tf + 8m)``, where ``tf`` is
    how often the document has it and ``m`` is 25 plus 75 times the document's length over the mean one. Equal scores
    rank by ascending document id, nulls last. Documents that share no weighty word with a query are
    not listed. Null texts have no words. Every row is a query or a document of its own, even if ids repeat.
    Other columns aren't carried.
    """
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    found = [
        _search(docs, asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k), doc_id, text, best)
        for k in range(passes)
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(
        F.col("query_id").alias(query_id), "rank", F.col("id").alias("id" if doc_id == query_id else doc_id), "score"
    )


def _search(docs: DataFrame, asked: DataFrame, doc_id: str, text: str, best: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` for queries that fit into the memory of each task."""
    rows = asked.orderBy("id", "text").toArrow()
    queries = Queries(rows.column("text").to_pylist())
    ids = rows.column("id").combine_chunks()
    index = written_copy(
        text_index(docs, doc_id, text, queries.words if queries.words.size else np.zeros(1, np.uint64)), "text-index"
    )
    documents, words = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(max(1, queries.words.size), np.int64)
    counted = index.select(F.explode("word").alias("word")).groupBy("word").count().toArrow()
    holders[counted.column("word").to_numpy()] = counted.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])
    # Owners get about as many occurrences each, but words of one frequency stay together.
    ahead = np.cumsum(np.sort(holders))[np.searchsorted(np.sort(holders), holders, "right") - 1]
    owners = np.minimum(ahead * OWNERS // max(1, int(holders.sum()) + 1), OWNERS - 1)
    found = []
    for first in range(0, max(1, len(ids)), QUERIES):
        batch = Batch(queries, weights, owners, first, min(QUERIES, max(1, len(ids) - first)))
        scored = _through_owners(index, batch, owners, (documents, max(1, words or 0)), best)
        found.append(scored.withColumn("query", F.col("query") + first))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = every.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best)
    numbered = pa.table({"query": pa.array(range(len(ids)), pa.int32()), "query_id": ids})
    named = asked.sparkSession.createDataFrame(numbered)
    return ranked.join(F.broadcast(named), "query").select("query_id", "rank", "id", "score")
