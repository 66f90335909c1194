"""Mixing, line removal, sharding, quality rules and packing against plain computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_texts import LOWER, frame, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.frames import word_count
from marquee.llm.lines import drop_shared_lines
from marquee.llm.mixing import target_sizes, with_copies
from marquee.llm.packing import Layout, pack
from marquee.llm.repetition import measure, with_quality
from marquee.llm.sharding import contiguous_shards
from marquee.llm.tokens import WordTokenizer


def line_key(line: str) -> str:
    return line.strip(" \t\n\r\x0b\x0c").translate(LOWER)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(docs, texts, keep_first):
    found = {r.doc_id: r for r in drop_shared_lines(docs, keep_first=keep_first).collect()}
    # Rows with other ids are other documents, even with equal texts.
    counts = Counter(k for t in texts for k in {line_key(x) for x in (t or "").split("\n")} if k)
    seen: set[str] = set()
    for i, text in enumerate(texts):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line_key(line)
            if not key or counts[key] < 10 or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[i]["_text"] == "kept"


def test_shares_stop_at_the_most_a_source_can_give():
    targets = target_sizes({"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}, 210, 3)
    assert targets == pytest.approx({"a": 30, "b": 60, "c": 120})
    assert target_sizes({"a": 0, "b": 5}, {"a": 1, "b": 1}, 100, 3) == {"a": 0, "b": 15}


def test_mixture_comes_near_its_targets(docs, texts):
    mixed = with_copies(docs, word_count(F.col("text"))).collect()
    assert len(mixed) == len(texts)
    assert sorted(map(tuple, mixed), key=str) == sorted(
        map(tuple, with_copies(docs.repartition(5), word_count(F.col("text"))).collect()), key=str
    )
    taken, largest = defaultdict(int), defaultdict(int)
    for r in mixed:
        n = len(words(r.text))
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * n
        largest[r.source] = max(largest[r.source], n)
    for r in mixed:
        assert abs(taken[r.source] - r.target) <= largest[r.source] / 2 + 1
    # In the order of code points, null last: a, b, é, null weigh 1, 2, 3, 1.
    targets = {r.source: r.target for r in mixed}
    sizes = {r.source: r.source_size for r in mixed}
    assert targets == pytest.approx(target_sizes(sizes, {"a": 1, "b": 2, "é": 3, None: 1}, sum(sizes.values()), 3))


def test_shards_are_contiguous_and_even(docs, texts):
    sized = docs.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    rows = contiguous_shards(sized, ["doc_id"], "bytes", 4).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and set(shards) == {0, 1, 2, 3}
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.bytes
    most = max(r.bytes for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * most
    for shard in range(4):
        assert [r.slot for r in rows if r.shard == shard] == list(range(shards.count(shard)))


def longest_and_covered(text: str | None) -> tuple[int, int]:
    w = words(text)
    longest, covered = 0, set()
    for i in range(len(w)):
        for j in range(i):
            k = 0
            while i + k < len(w) and w[i + k] == w[j + k]:
                k += 1
            if k >= 8:
                longest = max(longest, k)
                covered |= {*range(i, i + k), *range(j, j + k)}
    return longest, len(covered)


def test_repetition_matches_a_comparison_of_all_positions():
    random = np.random.default_rng(2)
    texts = [None, "", "a " * 60] + [
        " ".join(random.choice(["a", "b", "A"], random.integers(1, 70))) + "\n#x\n#x" for _ in range(150)
    ]
    made = measure(texts)
    for i, text in enumerate(texts):
        assert (made["longest_repeat"][i], made["n_repeat_words"][i]) == longest_and_covered(text)
        assert made["n_words"][i] == len(words(text))
        assert made["word_chars"][i] == sum(map(len, words(text)))
        assert made["n_symbols"][i] == (text or "").count("#")
        assert made["n_dup_lines"][i] == (text or "").endswith("#x\n#x")


def test_quality_keeps_plain_texts(docs, texts):
    for r in with_quality(docs).collect():
        plain = len(words(r.text)) >= 20 and not (r.text or "").startswith("a a")
        assert r.kept == plain and r.base_failed == (not plain)


def test_the_longest_allowed_repeat_grows_with_the_text(spark):
    def quoting(n_words: int, repeat: int) -> str:
        plain = [f"w{i}" for i in range(n_words - repeat)]
        return " ".join(plain + plain[:repeat])

    texts = [quoting(1000, 100), quoting(1000, 101), quoting(100_000, 101), quoting(100_000, 1000), quoting(100_000, 1001)]
    kept = {r.doc_id: r.kept for r in with_quality(frame(spark, texts)).collect()}
    assert kept == {0: True, 1: False, 2: True, 3: True, 4: False}


def test_packed_pieces_restore_every_document(spark, docs, texts, tokenizer_folder):
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        pieces = pack(docs, file.read(), sequence_tokens=64, window_tokens=512).collect()
    tokenizer = Tokenizer.from_file(path)
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and p.length * 4 == len(p.ids)
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    total = sum(map(len, ids.values()))
    assert sorted(sequences) == list(range(-(-total // 64)))
    for number, held in sequences.items():
        held.sort()
        assert [o for o, *_ in held] == [sum(n for _, n, _ in held[:i]) for i in range(len(held))]
        assert sum(n for _, n, _ in held) == min(64, total - 64 * number)
    # Every window of eight sequences holds each source's share of all tokens.
    source = {i: [None, "b", "a", "é"][i % 4] for i in ids}
    share = Counter()
    for i, tokens in ids.items():
        share[source[i]] += len(tokens) / total
    for window in range(total // 512):
        held = Counter()
        for number in range(8 * window, 8 * window + 8):
            for _, n, i in sequences[number]:
                held[source[i]] += n
        assert all(abs(held[s] - 512 * share[s]) < 20 for s in share)


def test_words_have_the_ids_of_whole_texts(tokenizer_folder, monkeypatch):
    # Made up for the test: control tokens, and letters and marks that could be spelled differently side by side.
    texts = [None, "", " \n", "<|endoftext|> Hello WORLD<|startoftext|>x", "İstanbul ΣΑΣ ßÄÖ É e\u0301 ŉ ª don't it's' ab's.",
             "a\x1cb c\u00a0d", "x'S 12ab ab12 ab!!?? ab'! <| ab<|", "日本語 текст' áb ab.\u0301", "straße,*** Ñandú... '' 's"]
    with open(f"{tokenizer_folder}/word_bpe_49k.json", encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    want = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in words.encode(texts)] == want
    # Latin words take no detour over the steps before the model, whatever marks they end in.
    monkeypatch.setattr(words, "_learn_together", None)
    assert words.encode(["Größe,*** naïve!! plain"])[0].size > 4


def test_every_sequence_holds_the_mixture(docs, tokenizer_folder):
    with open(f"{tokenizer_folder}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = pack(docs, file.read(), sequence_tokens=64).collect()
    held, share = defaultdict(Counter), Counter()
    total = sum(p.length for p in pieces)
    for p in pieces:
        held[p.sequence_id][p.doc_id % 4] += p.length
        share[p.doc_id % 4] += p.length / total
    assert len(held) > 100
    for number, found in held.items():
        size = min(64, total - 64 * number)
        assert all(abs(found[s] - size * share[s]) <= 4 for s in share)


@pytest.mark.parametrize("lengths", [[1], [5000, 1, 3, 900, 64], [7] * 300, [1, 100_000], [640, 640]])
def test_every_place_of_the_stream_is_taken_once(lengths):
    layout, places = Layout(lengths, 64), []
    for source, length in enumerate(lengths):
        for begin in range(0, length, 777):
            end = min(length, begin + 777)
            starts, at = layout.runs(source, begin, end)
            assert starts[0] == begin
            for start, stop, place in zip(starts, [*starts[1:], end], at, strict=True):
                places += range(place, place + stop - start)
    assert sorted(places) == list(range(sum(lengths)))


def test_empty_tables_stay_empty(spark, tokenizer_folder):
    none = frame(spark, ["x"]).where("doc_id < 0")
    assert drop_shared_lines(none).count() == 0
    assert with_copies(none, F.length("text")).count() == 0
    assert contiguous_shards(none, ["doc_id"], "size", 4).count() == 0
    assert with_quality(none).count() == 0
    with open(f"{tokenizer_folder}/word_bpe_49k.json", encoding="utf-8") as file:
        assert pack(none, file.read()).count() == 0
