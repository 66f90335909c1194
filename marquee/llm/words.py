"""Words and word sequences of whole texts as 64-bit hashes, computed in numpy.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``. Texts are hashed a
batch at a time from their UTF-8 bytes; temporary arrays cover a slice of the
batch, so their size doesn't depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# Bytes hashed at once, and bytes of text that one block of rows holds (a
# longer text is a block of its own).
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scrambled(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_CODES = _scrambled(256)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_PLACES = _scrambled(4096) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _place_factors(places: np.ndarray) -> np.ndarray:
    if places.size == 0 or places.max() < _PLACES.size:
        return _PLACES[places]
    return mix((places.astype(np.uint64) + np.uint64(1)) * _STEP) | np.uint64(1)


def text_bytes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line feed, and where each begins (with the end)."""
    data = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum([len(d) + 1 for d in data], out=begins[1:])
    return np.frombuffer(b"\n".join([*data, b""]), np.uint8), begins


def word_hashes(
    texts: Iterable[str | None],
    fold_case: bool = False,
    separators: bytes = SPACES,
    longest: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them.

    ``fold_case`` hashes A-Z as a-z; ``longest`` hashes only so many bytes from a word's start. Text ``i`` has the words from ``bounds[i]``
    up to ``bounds[i + 1]``; null and empty texts have none.
    """
    buffer, begins = text_bytes(texts)
    apart = np.zeros(256, bool)
    apart[np.frombuffer(separators + b"\n", np.uint8)] = True
    inside = ~apart[buffer]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes = np.empty(starts.size, np.uint64)
    low = 0
    while low < starts.size:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + SLICE_BYTES)))
        lengths = ends[low:high] - starts[low:high]
        first = np.cumsum(lengths) - lengths
        piece = slice(starts[low], ends[high - 1])
        values = codes[buffer[piece][inside[piece]]]
        places = np.arange(values.size) - np.repeat(first, lengths)
        values *= _place_factors(places)
        if longest is not None:
            values[places >= longest] = 0
        hashes[low:high] = mix(np.add.reduceat(values, first))
        low = high
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words that begin at each position, as far as that many follow."""
    count = max(0, hashes.size - size + 1)
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k : k + count]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` case-folded words, sorted.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts, fold_case=True)
    shingles = shingle_hashes(hashes, size)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(shingles[begin : end - size + 1])
        elif end > begin:
            yield shingle_hashes(hashes[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield np.empty(0, np.uint64)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in blocks of about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if high > low:
                yield batch.slice(low, high - low)


def with_text_columns(
    df: DataFrame, text: str, carry: list[str], added: str, measure: Callable[[list[str | None]], dict]
) -> DataFrame:
    """The columns ``carry`` of ``df`` and the ``added`` ones (a DDL list) that ``measure`` makes from texts.

    ``measure`` gets the texts of a block of rows, whole, and returns each added
    column's values by name.
    """
    kinds = T._parse_datatype_string(added)
    # Other names inside, which neither clash nor need quotes.
    carried = [F.col(f"`{c}`").alias(f"column {i}") for i, c in enumerate(carry)]
    rows = df.select(*carried, F.col(f"`{text}`").cast("string").alias("measured"))
    fields = [T.StructField(c, f.dataType, f.nullable) for c, f in zip(carry, rows.schema, strict=False)]
    schema = T.StructType([*fields, *kinds.fields])
    arrow = to_arrow_schema(kinds)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "measured"):
            made = measure(block.column(block.num_columns - 1).to_pylist())
            columns = [*block.columns[:-1], *(pa.array(made[f.name], f.type) for f in arrow)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return rows.mapInArrow(blocks, schema)
