"""Texts whose sets of word shingles have a Jaccard similarity of 0.8 or more, and their groups.

Two such sets of ``a`` and ``b`` shingles differ in at most ``(a + b) / 9`` of them. All
shingles are dealt out by hash into more segments than that, so some segment
holds the same part of both sets. The number of segments depends on the band of
set sizes, and sets near the next band's start are indexed there too. What is
indexed in a band is what costs the fewest signatures: a hash of each segment's
part of the set, each shingle by itself, or, for sets so small that they can
differ in one shingle only, the whole set and the set without each of its shingles.

A set with more signatures of its own than it can differ in has no partner; most
texts end here. The others look for partners under their rarest shared
signatures. Sets that meet, directly or through others, are compared exactly in
blocks, of which only the links that join them are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import named_back, renamed
from marquee.llm.words import mix, shingle_sets, with_text_columns
from marquee.operators.components import connected_components
from marquee.operators.joins import bounded_broadcast

#: Signatures hold so many bits. Equal signatures of different parts only cost a comparison.
SIGNATURE_BITS = 48
#: Sets, and shingles, in one side of a block that is compared at once.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20
_SEGMENT, _BAND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def differences(size: int | np.ndarray) -> int | np.ndarray:
    """In how many shingles a set of ``size`` can differ from a similar one at most."""
    return size // 4


@cache
def segments(band: int) -> int:
    """Segments for sets of 2^band to 2^(band + 1) - 1 shingles; 0 if each shingle is a segment.

    The fewest segments of which every set surely fills more than it can differ in:
    eight standard deviations below the expected number.
    """
    size = 2 ** (band + 1)
    for count in range(size // 4 + 1, size, max(1, size // 256)):
        empty = (1 - 1 / count) ** size
        both_empty = (1 - 2 / count) ** size
        spread = (count * empty + count * (count - 1) * both_empty - (count * empty) ** 2) ** 0.5
        if count * (1 - empty) - 8 * spread > differences(size) + 1:
            return count
    return 0


def _signatures(sets: list[np.ndarray], bands: np.ndarray) -> list[np.ndarray]:
    """Each set's signatures in its band."""
    sizes = np.array([s.size for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    content = mix(shingles + _BAND)
    salt = bands.astype(np.uint64) * _BAND
    count = np.array([segments(int(b)) for b in bands], np.uint64)
    # Sets are sorted, so the shingles of a segment, a range of hashes, are neighbours.
    segment = np.where(
        count[owner] > 0, ((shingles >> np.uint64(32)) * count[owner]) >> np.uint64(32), shingles
    )
    first = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(segment, prepend=np.uint64(0)).astype(bool))
    parts = np.add.reduceat(content, first) if first.size else content
    made = mix(parts + segment[first] * _SEGMENT + salt[owner[first]])
    bounds = np.searchsorted(owner[first], np.arange(len(sets) + 1))
    out = [made[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for i in np.flatnonzero(bands == 2):
        whole = mix(sets[i] + _BAND)
        out[i] = mix(np.append(whole.sum() - whole, whole.sum()) + salt[i])
    return [np.unique(s >> np.uint64(64 - SIGNATURE_BITS)).astype(np.int64) for s in out]


def signatures(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each set's signatures in the band of its size, and in the next one if a similar set can be there."""
    sizes = np.array([s.size for s in sets], np.int64)
    bands = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    none = np.empty(0, np.int64)
    out: tuple[list, list] = ([none] * len(sets), [none] * len(sets))
    next_too = sizes * 5 // 4 >= 2 ** (bands + 1)
    for place, chosen in enumerate((sizes >= 4, (sizes >= 4) & next_too)):
        at = np.flatnonzero(chosen)
        for i, made in zip(at, _signatures([sets[i] for i in at], bands[at] + place), strict=True):
            out[place][i] = made
    return out


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, whatever its order."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(shingles.size)).view(np.int64)[0])


def _needed(size: str, place: int) -> str:
    """SQL: signatures of its own with which a set surely has no partner in a band."""
    return f"{size} div 4 + 1" if place else f"if({size} < 8, {size} + 1, {size} div 4 + 1)"


def _lonely(signed: DataFrame) -> DataFrame:
    """How many signatures in either band (``own_0``, ``own_1``) each ``_node`` shares with no other node.

    ``_signatures`` holds them with the band's place, 0 or 1, as their last bit.
    """
    return (
        signed.select("_node", F.explode("_signatures").alias("_signature"))
        .groupBy(F.shiftright("_signature", 1).alias("_signature"))
        .agg(*(f(F.shiftleft("_node", 1) + F.col("_signature").bitwiseAND(1)).alias(n) for n, f in (("_tag", F.min), ("_last", F.max))))
        .where("_tag = _last")
        .groupBy(F.shiftright("_tag", 1).alias("_node"))
        .agg(*(F.count_if(F.expr(f"(_tag & 1) = {p}")).alias(f"own_{p}") for p in (0, 1)))
    )


def _set_columns(texts: list[str | None], words: int) -> dict:
    sets = list(shingle_sets(texts, words))
    return {"_set": [set_hash(s) for s in sets], "_size": np.array([s.size for s in sets], np.int64), "_shingles": sets}


def _with_partners(docs: DataFrame, sized: DataFrame, words: int) -> DataFrame:
    """The sets (``_set``, ``_size``, ``_shingles``) that aren't surely without a partner, one of equal ones."""

    def signed(texts: list[str | None]) -> dict:
        own, following = signatures(list(shingle_sets(texts, words)))
        return {"_signatures": [np.append(a * 2, b * 2 + 1) for a, b in zip(own, following, strict=True)]}

    lonely = _lonely(with_text_columns(docs, "_text", ["_node"], "_signatures array<long>", signed))
    alone = " and ".join(
        [
            f"coalesce(own_0, 0) >= {_needed('_size', 0)}",
            f"(_size * 5 div 4 < _band_end or coalesce(own_1, 0) >= {_needed('_size', 1)})",
        ]
    )
    nodes = sized.where("_size >= 4").groupBy("_node").agg(
        F.min("_set").alias("_set"), F.max("_set").alias("_last_set"), F.max("_size").alias("_size")
    )
    open_nodes = (
        nodes.withColumn("_band_end", F.expr("shiftleft(1L, cast(floor(log2(_size)) as int) + 1)"))
        .join(lonely, "_node", "left")
        .where(f"_set <> _last_set or not ({alone})")
        .select("_node")
    )
    chosen = sized.join(open_nodes, "_node", "left_semi").groupBy("_set").agg(F.min("_node").alias("_node"))
    chosen = chosen.select("_node").distinct().checkpoint()
    made = with_text_columns(
        docs.join(bounded_broadcast(chosen), "_node", "left_semi"),
        "_text",
        [],
        "_set long, _size long, _shingles binary",
        lambda texts: (c := _set_columns(texts, words)) | {"_shingles": [s.tobytes() for s in c["_shingles"]]},
    )
    return made.where("_size >= 4").checkpoint()


def _families(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets that meet under the rarest signatures they share."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = signatures([np.frombuffer(s, np.uint64) for s in batch.column("_shingles").to_pylist()])
            for place, made in enumerate(own):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_set"),
                        batch.column("_size"),
                        pa.array([place] * batch.num_rows, pa.int32()),
                        pa.array(made, pa.list_(pa.int64())),
                    ],
                    names=["_set", "_size", "_place", "_signatures"],
                )

    signed = sets.select("_set", "_size", "_shingles").mapInArrow(
        sign, "_set long, _size long, _place int, _signatures array<long>"
    )
    rows = signed.select(
        "_set", "_size", "_place", F.size("_signatures").alias("_all"), F.explode("_signatures").alias("_signature")
    )
    shared = (
        rows.groupBy("_signature")
        .agg(F.count(F.lit(1)).alias("_sets"), F.min("_set").alias("_meets"))
        .where("_sets > 1")
    )
    mine = Window.partitionBy("_set", "_place")
    needed = F.expr(f"if(_place = 0, {_needed('_size', 0)}, {_needed('_size', 1)})")
    meetings = (
        rows.join(shared, "_signature")
        .withColumn("_nth", F.row_number().over(mine.orderBy("_sets", "_signature")))
        .withColumn("_shared", F.count(F.lit(1)).over(mine))
        .where(F.col("_nth") <= needed - (F.col("_all") - F.col("_shared")))
    )
    return connected_components(meetings.select(F.col("_set").alias("a"), F.col("_meets").alias("b")))


def linked(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``a`` (rows) and ``b`` (columns) have a similarity of 0.8 or more."""
    sizes = np.array([s.size for s in [*a, *b]], np.int64)
    owner = np.repeat(np.arange(sizes.size), sizes)
    values = np.concatenate([*a, *b])
    order = np.argsort(values, kind="stable")
    number = np.cumsum(np.diff(values[order], prepend=values[order[0]]).astype(bool))
    common = np.zeros((len(a), len(b)), np.float32)
    width = 4096
    for low in range(0, int(number[-1]) + 1, width):
        first, after = np.searchsorted(number, [low, low + width])
        has = np.zeros((sizes.size, width), np.float32)
        has[owner[order[first:after]], number[first:after] - low] = 1
        common += has[: len(a)] @ has[len(a) :].T
    common = common.astype(np.int64)
    union = sizes[: len(a), None] + sizes[None, len(a) :] - common
    return 100 * common >= 80 * union


def joining_links(names: np.ndarray, first: int, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets of a block that are linked, directly or through others of the block.

    The ``first`` sets are compared with the others, or with each other if they are all.
    """
    links = linked(sets[:first], sets[first:] if first < len(sets) else sets)
    a, b = np.nonzero(links)
    b = b + (first if first < len(sets) else 0)
    least = np.arange(len(sets))
    while True:
        now = least.copy()
        np.minimum.at(now, a, least[b])
        np.minimum.at(now, b, least[a])
        now = now[now]
        if (now == least).all():
            break
        least = now
    return [(int(names[i]), int(names[j])) for i, j in enumerate(least) if i != j]


def _links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the similar sets of each family, each block compared exactly."""
    own = F.col("component")
    members = families.select("node", own).unionByName(families.select(own.alias("node"), own).distinct())
    members = sets.select(F.col("_set").alias("node"), "_size").join(members, "node")
    blocks = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("_size") / BLOCK_SHINGLES)
        ).alias("_blocks")
    )
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    pairs = F.expr("transform(sequence(0L, _blocks - 1), x -> struct(least(x, _mine) as low, greatest(x, _mine) as high))")
    key = ["component", "_low", "_high"]
    placed = (
        members.join(blocks, "component")
        .withColumn("_mine", mine)
        .select("component", F.col("node").alias("_set"), "_mine", F.explode(pairs).alias("_pair"))
        .select("component", "_set", "_mine", F.col("_pair.low").alias("_low"), F.col("_pair.high").alias("_high"))
        .join(sets.select("_set", "_shingles"), "_set")
        .repartition(*key)
        .sortWithinPartitions(*key, "_mine")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_key = [], None

        def done() -> pa.RecordBatch:
            names = np.array([r["_set"] for r in block], np.int64)
            first = sum(r["_mine"] == r["_low"] for r in block)
            sets = [np.frombuffer(r["_shingles"], np.uint64) for r in block]
            links = joining_links(names, first, sets) if 0 < first and len(block) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                for row in batch.slice(low, 256).to_pylist():
                    if block and block_key != [row[k] for k in key]:
                        yield done()
                        block = []
                    if not block:
                        block_key = [row[k] for k in key]
                    block.append(row)
        if block:
            yield done()

    return placed.mapInArrow(compare, "a long, b long")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """For each row its id, ``n_shingles`` (the size of its shingle set) and ``component_id`` (the smallest id of its group).

    Texts are split at white space, without regard to the case of A-Z. A set holds the
    distinct sequences of ``words`` words, or of all words in a shorter text. Two texts
    are linked if 100 times their common shingles is 80 times all of theirs or more, and a
    group is all that links join. Texts without words, null ones too, are groups of
    their own. Ids are longs. Rows that repeat an id or have none are documents of
    their own; a group without any id has a null ``component_id``. ``text_hash`` tells
    rows with the same id apart, and ``stays`` marks one document of each group.
    """
    id_column, text_column = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    # Rows without an id are told apart by their text, by numbers beyond all ids.
    node = F.coalesce(id_column, F.lit(1 << 61) + F.shiftrightunsigned(F.xxhash64(text_column), 4))
    texts = docs.select(
        id_column.alias("_id"),
        node.alias("_node"),
        F.xxhash64(text_column).alias("_text_hash"),
        text_column.cast("string").alias("_text"),
    )

    def measured(texts: list[str | None]) -> dict:
        return _set_columns(texts, words)

    carry = ["_id", "_node", "_text_hash"]
    sized = with_text_columns(texts, "_text", carry, "_set long, _size long", measured).checkpoint()
    groups = connected_components(_links(sets := _with_partners(texts, sized, words), _families(sets)))
    grouped = sized.join(groups, F.col("_set") == F.col("node"), "left").withColumn(
        "_group", F.coalesce("component", "_set")
    )
    document = F.struct("_node", "_text_hash")
    first = (
        grouped.where("_size > 0")
        .groupBy("_group")
        .agg(F.min("_id").alias("_least"), F.min(document).alias("_first"))
        .withColumnRenamed("_group", "_first_group")
    )
    wordless = F.col("_size") == 0
    return grouped.join(first, (F.col("_group") == F.col("_first_group")) & ~wordless, "left").select(
        F.col("_id").alias(doc_id),
        F.col("_size").alias("n_shingles"),
        F.when(wordless, F.col("_id")).otherwise(F.col("_least")).alias("component_id"),
        F.col("_text_hash").alias("text_hash"),
        (wordless | (document == F.col("_first"))).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of ``duplicate_groups``: that with the smallest id.

    Of rows equal in id and text, one stays.
    """
    docs, names = renamed(docs)
    doc_id, text = names[doc_id], names[text]
    staying = (
        duplicate_groups(docs, doc_id, text, words)
        .where("stays")
        .select(F.col(f"`{doc_id}`").alias("_id"), F.col("text_hash").alias("_text_hash"))
        .distinct()
    )
    named = docs.withColumn("_hash", F.xxhash64(F.col(f"`{text}`")))
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash"))
    return named_back(named.join(staying, same, "left_semi").dropDuplicates([doc_id, "_hash"]).drop("_hash"), names)
