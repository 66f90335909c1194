"""Removal of lines that many documents share.

Only line hashes travel: they are dealt out by ranges of (hash, document), so a
line that a large part of all documents share is spread over many tasks, and
sorted there by document and position. The first occurrence in each document
counts that document, the shared lines' occurrences become one bitmap for each
document, and the texts are cut once with those bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import named_back, renamed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\u000b\f\r"


def line_key(line: Column) -> Column:
    """A line without spaces at its ends and with A-Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(stripped) == F.length(stripped)
    return F.when(plain, F.lower(stripped)).otherwise(F.translate(stripped, UPPER, LOWER))


def _text(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`"), F.lit(""))


def keep_bitmaps(
    docs: DataFrame, doc_id: str, text: str, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """One row for each document that loses lines: ``_doc``, ``_text_hash`` and ``_keep``.

    ``_keep`` is an array of longs; bit ``i % 64`` of element ``i div 64`` is set if
    line ``i`` stays. Lines after the last element all stay. See ``drop_shared_lines``
    for the rules.
    """
    lines = docs.select(
        F.col(f"`{doc_id}`").alias("_doc"),
        F.xxhash64(_text(text)).alias("_text_hash"),
        F.posexplode(F.split(_text(text), "\n", -1)).alias("_line", "_content"),
    ).withColumn("_content", line_key(F.col("_content")))
    key = ["_hash", "_chars"]
    document = ["_doc", "_text_hash"]
    sorted_lines = (
        lines.withColumn("_chars", F.length("_content"))
        .where(F.col("_chars") >= min_chars)
        .select(F.xxhash64("_content").alias("_hash"), "_chars", *document, "_line")
        .repartitionByRange(*key, *document)
        .sortWithinPartitions(*key, *document, "_line")
    )
    in_document = F.row_number().over(Window.partitionBy(*key, *document).orderBy("_line"))
    shared = (
        sorted_lines.withColumn("_nth", in_document)
        .where("_nth = 1")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_documents"), F.min(F.struct(*document, "_line")).alias("_first"))
        .where(F.col("_documents") >= min_documents)
    )
    dropped = sorted_lines.join(shared, key)
    if keep_first:
        dropped = dropped.where(~F.struct(*document, "_line").eqNullSafe(F.col("_first")))
    words = (
        dropped.groupBy(*document, F.expr("_line div 64").cast("int").alias("_word"))
        .agg(F.expr("~bit_or(shiftleft(1L, _line % 64))").alias("_bits"))
        .groupBy(*document)
        .agg(F.sort_array(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    )
    # Elements between those listed keep all of their 64 lines.
    filled = F.expr(
        "flatten(transform(_words, (x, i) -> concat(array_repeat(-1L,"
        " x._word - if(i = 0, 0, _words[i - 1]._word + 1)), array(x._bits))))"
    )
    return words.select(*document, filled.alias("_keep"))


def drop_shared_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` documents.

    Lines are compared without spaces at their ends and without regard to the case
    of A-Z; those with fewer than ``min_chars`` characters left always stay. All
    occurrences go, or with ``keep_first`` all but the first one in the document
    with the smallest id. A null text is one empty line and comes back empty.
    Rows equal in id and text are one document, and all are cut alike; rows that
    share only an id, a null too, are documents of their own. Every row stays,
    even with no line left. ``n_lines`` (before) and ``n_dropped`` are added, in
    place of columns with those names.
    """
    docs, names = renamed(docs, ("n_lines", "n_dropped"))
    doc_id, text = names[doc_id], names[text]
    bitmaps = keep_bitmaps(docs, doc_id, text, min_documents, min_chars, keep_first)
    bitmaps = bitmaps.withColumnRenamed("_text_hash", "_bitmap_hash")
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("_doc")) & (F.xxhash64(_text(text)) == F.col("_bitmap_hash"))
    lines = docs.join(bitmaps, same, "left").withColumn(
        "_lines", F.split(_text(text), "\n", -1)
    )
    kept = F.expr(
        "filter(_lines, (x, i) -> _keep is null or i div 64 >= size(_keep)"
        " or (shiftright(_keep[cast(i div 64 as int)], i % 64) & 1) = 1)"
    )
    cut = (
        lines.withColumn("_kept", kept)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
        .withColumn(text, F.array_join("_kept", "\n"))
        .drop("_doc", "_bitmap_hash", "_keep", "_lines", "_kept")
    )
    return named_back(cut, names)
