"""Mixing sources to target weights by hash thresholds.

Every document has a fixed 63-bit hash. A source's share is taken as whole
passes over the source plus the documents whose hash lies under a threshold, so
a larger share always contains a smaller one, reruns agree, and taking the mix
is a filter. The threshold comes from sizes summed by source and hash bucket:
the bucket in which the share runs out is split again until one document
decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import local_table, named_back, renamed

HASH_BITS = 63
BUCKET_BITS = 12


def target_sizes(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` out by weight, no source getting over ``most`` times its size.

    What a source can't take is shared among the others by weight, again and
    again. If no source can take more, the rest stays unshared.
    """
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / weight for s in open_sources}
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def _by_code_point(sources: list) -> list:
    return sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sources)


def mixture(
    sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, most: float = 3.0
) -> DataFrame:
    """How much to take of each source: ``source``, ``source_size``, ``target``, ``passes``, ``below``.

    ``sized`` has ``source``, ``size`` and ``hash`` (0 to 2^63 - 1) for each
    document. Sources in the order of their names' code points, null last, get the
    ``weights`` in turn and share ``share`` times all sizes. A document is taken
    ``passes`` times, and once more if its hash is less than ``below``. The
    driver holds one row for each source, never documents.
    """
    spark = sized.sparkSession
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    names = _by_code_point(list(sizes))
    targets = target_sizes(
        sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), most
    )
    passes = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in names}
    budget = {s: targets[s] - passes[s] * sizes[s] for s in names}
    below = dict.fromkeys(names, 0)
    # Sources whose boundary bucket is still to be split, with the bucket's number.
    undecided = {s: 0 for s in names if budget[s] > 0}
    used = 0
    while undecided:
        bits = min(BUCKET_BITS, HASH_BITS - used)
        bounds = local_table(
            spark,
            [(s, bucket, float(budget[s])) for s, bucket in undecided.items()],
            "_source string, _bucket long, _budget double",
        )
        rest = HASH_BITS - used - bits
        inside = F.col("source").eqNullSafe(F.col("_source"))
        if used:
            inside = inside & (F.shiftright("hash", HASH_BITS - used) == F.col("_bucket"))
        histogram = (
            sized.join(bounds, inside)
            .groupBy("_source", "_budget", F.shiftright("hash", rest).alias("_part"))
            .agg(F.sum("size").alias("_size"), F.min("hash").alias("_low"), F.max("hash").alias("_high"))
        )
        upto = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
        boundary = (
            histogram.withColumn("_upto", F.sum("_size").over(upto))
            .where("_upto > _budget")
            .groupBy("_source")
            .agg(F.min(F.struct("_part", "_upto", "_size", "_low", "_high")).alias("b"))
        )
        used += bits
        found, undecided = {r._source: r.b for r in boundary.toLocalIterator()}, dict(undecided)
        for source in list(undecided):
            del undecided[source]
            b = found.get(source)
            if b is None:  # rounding: all that was left fits
                below[source] = (1 << HASH_BITS) - 1
                continue
            budget[source] -= b._upto - b._size
            if b._low < b._high:
                undecided[source] = b._part
            else:  # one document; the side nearer to the target
                below[source] = b._low + (budget[source] > b._size / 2)
    return local_table(
        spark,
        [(s, int(sizes[s]), float(targets[s]), passes[s], below[s]) for s in names],
        "source string, source_size long, target double, passes int, below long",
    )


def with_copies(
    docs: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **rules,
) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each, and its source's ``source_size`` and ``target``.

    ``size`` is a document's size; null counts as 0. ``rules``
    are those of ``mixture``. Rows equal in id and text are taken or left together;
    documents of size 0 add nothing and are taken with their source's passes.
    A null source is a source. Columns with the added names are replaced.
    """
    number = F.shiftrightunsigned(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), 1)
    sized = docs.select(
        F.col(f"`{source}`").cast("string").alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        number.alias("hash"),
    ).checkpoint()
    rates = mixture(sized, **rules).withColumnRenamed("source", "_source")
    docs, names = renamed(docs.drop("copies", "source_size", "target"))
    number = F.shiftrightunsigned(F.xxhash64(F.col(names[doc_id]), F.col(names[text])), 1)
    mixed = (
        docs.join(rates, F.col(names[source]).cast("string").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("passes") + (number < F.col("below")).cast("int"))
        .drop("_source", "passes", "below")
    )
    return named_back(mixed, names)
