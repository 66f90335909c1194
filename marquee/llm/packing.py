"""Packing documents into token sequences that all hold the same mixture of sources.

Each source is a queue of its documents' tokens. The output is one stream of
windows, each as long as a sequence if not told otherwise; every window visits the
queues in turn and takes each source's share of the whole input. What a share lacks
to whole tokens is carried on, so a queue is always within a token of its share, and
all queues run out in the last window. How far a queue is at any window follows from
its length alone, so tasks lay out their part of a queue without waiting for others.
The stream is cut into full sequences; only the last one can be shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.tokens import word_tokenizer
from marquee.llm.words import with_text_columns

#: Rows of a task's output that are handed on at once, in tokens.
OUTPUT_TOKENS = 1 << 20


class Layout:
    """Where each token of each source's queue stands in the stream.

    The queues round their shares at different phases, so small sources take turns.
    """

    def __init__(self, lengths: list[int], window_tokens: int) -> None:
        self.lengths, self.total, self.window_tokens = lengths, sum(lengths), window_tokens
        self.windows = -(-self.total // window_tokens)

    def given(self, source: int, windows: np.ndarray) -> np.ndarray:
        """How many tokens a queue has given before each of ``windows``."""
        length, phase = self.lengths[source], (source + 0.5) / len(self.lengths)
        share = np.floor(windows * (self.window_tokens * (length / self.total)) + phase).astype(np.int64)
        return np.where(windows < self.windows, np.minimum(share, length), length)

    def window(self, source: int, tokens: np.ndarray) -> np.ndarray:
        """The windows that take these tokens of a queue."""
        phase = (source + 0.5) / len(self.lengths)
        found = np.ceil((tokens + 1 - phase) / (self.window_tokens * (self.lengths[source] / self.total))) - 1
        found = np.clip(found.astype(np.int64), 0, self.windows - 1)
        # The quotient can be rounded across a window's edge.
        found -= self.given(source, found) > tokens
        return found + (self.given(source, found + 1) <= tokens)

    def runs(self, source: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens ``begin`` to ``end`` of a queue as runs: their first tokens, and these tokens' places in the stream."""
        # No full window takes fewer tokens than a step, so none is stepped over.
        step = max(1, self.window_tokens * self.lengths[source] // self.total - 1)
        windows = np.unique(self.window(source, np.append(np.arange(begin, end, step), end - 1)))
        ahead = sum(self.given(other, windows + (other < source)) for other in range(len(self.lengths)))
        first = self.given(source, windows)
        starts = np.maximum(first, begin)
        return starts, ahead + starts - first


def tokenized(docs: DataFrame, text: str, carry: list[str], definition: str, end_id: int) -> DataFrame:
    """``carry``, the little-endian ``_ids`` of each whole text with ``end_id`` at their end, and their number ``_tokens``.

    Ids take 16 bits in a text that has none over 65,535, else 32.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: list[str | None]) -> dict:
        ids = [np.append(i, np.uint32(end_id)) for i in word_tokenizer(shared.value).encode(texts)]
        return {
            "_ids": [i.astype("<u2" if i.max() < 1 << 16 else "<u4").tobytes() for i in ids],
            "_tokens": np.array([i.size for i in ids], np.int64),
        }

    return with_text_columns(docs, text, carry, "_ids binary, _tokens long", encode)


def pack(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    sequence_tokens: int = 2048,
    window_tokens: int | None = None,
    end_id: int = 1,
) -> DataFrame:
    """All documents' tokens in sequences of ``sequence_tokens``, a row for each piece of a document.

    Every window of ``window_tokens``, by default a sequence, holds each source's share of all tokens.
    ``tokenizer`` is the JSON definition of a tokenizer that never joins words.
    Each document is its token ids and ``end_id``; a null or empty text is only
    that. Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the place in the sequence). Rows with the same id, or a null one,
    are packed each for itself. A null source is a source. An empty table gives no rows.
    Other columns of ``docs`` are not carried.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("_doc"),
        F.col(f"`{source}`").cast("string").alias("_source"),
        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("_order"),
        F.col(f"`{text}`").alias("_text"),
    )
    order = ["_source", "_order"]
    # Texts are dealt out before they are encoded: finding the ranges reads the rows once more.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id())
    queues = tokenized(placed, "_text", ["_doc", "_source", "_range"], tokenizer, end_id).checkpoint()
    # A row for each range, and for each source that begins inside one.
    totals = (
        queues.groupBy("_range", "_source").agg(F.sum("_tokens").alias("n")).orderBy("_range", "_source").collect()
    )
    lengths: dict = {}
    begins = {}
    for r in totals:
        begins[r["_range"], r["_source"]] = lengths.get(r["_source"], 0)
        lengths[r["_source"]] = lengths.get(r["_source"], 0) + r["n"]
    numbers = {s: i for i, s in enumerate(lengths)}
    sizes = list(lengths.values())
    schema = T.StructType(
        [
            T.StructField(doc_id, docs.schema[doc_id].dataType),
            *T._parse_datatype_string(
                "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
            ).fields,
        ]
    )
    arrow = to_arrow_schema(schema)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, reached = Layout(sizes, window_tokens or sequence_tokens), {}
        for batch in batches:
            names, ranges = batch.column("_source").to_pylist(), batch.column("_range").to_pylist()
            limits = np.cumsum(batch.column("_tokens").to_numpy())
            queue = np.array([numbers[n] for n in names], np.int64)
            cuts = np.flatnonzero((np.diff(queue) != 0) | (np.diff(limits // OUTPUT_TOKENS) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if high > low:
                    begin = reached.get(names[low], begins[ranges[low], names[low]])
                    rows = batch.slice(low, high - low)
                    reached[names[low]] = begin + pc.sum(rows.column("_tokens")).as_py()
                    yield from _pieces(rows, layout, int(queue[low]), begin, sequence_tokens, arrow)

    return queues.mapInArrow(lay_out, schema)


def _pieces(
    rows: pa.RecordBatch, layout: Layout, source: int, begin: int, sequence_tokens: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The pieces of documents that follow each other in a queue, from its token ``begin`` on."""
    counts = rows.column("_tokens").to_numpy()
    texts = zip(rows.column("_ids").to_pylist(), counts, strict=True)
    ids = np.concatenate([np.frombuffer(t, "<u2" if len(t) == 2 * n else "<u4") for t, n in texts], dtype="<u4")
    documents = begin + np.cumsum(counts) - counts
    end = begin + ids.size
    runs, places = layout.runs(source, begin, end)
    # The sequences that begin inside a run.
    inside = (places + np.diff(runs, append=end) - 1) // sequence_tokens - places // sequence_tokens
    run = np.repeat(np.arange(runs.size), inside)
    nth = np.arange(run.size) - np.repeat(np.cumsum(inside) - inside, inside) + 1
    sequences = runs[run] + (places[run] // sequence_tokens + nth) * sequence_tokens - places[run]
    starts = np.unique(np.concatenate([documents, runs, sequences]))
    lengths = np.diff(starts, append=end)
    document = np.searchsorted(documents, starts, "right") - 1
    run = np.searchsorted(runs, starts, "right") - 1
    sequence, offset = np.divmod(places[run] + starts - runs[run], sequence_tokens)
    cuts = np.flatnonzero(np.diff((starts - begin) // OUTPUT_TOKENS)) + 1
    for low, high in zip([0, *cuts], [*cuts, starts.size], strict=True):
        part = slice(low, high)
        first, bounds = starts[low] - begin, np.append(0, np.cumsum(lengths[part]))
        data = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids[first : first + bounds[-1]])]
        columns = [
            rows.column("_doc").take(pa.array(document[part])),
            starts[part] - documents[document[part]],
            lengths[part],
            pa.Array.from_buffers(pa.binary(), high - low, data),
            counts[document[part]],
            sequence[part],
            offset[part],
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
