"""Groups of near copies against a comparison of all pairs, and connected components."""

from __future__ import annotations

import pytest
from llm_texts import LOWER, frame, words

from marquee.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from marquee.operators.components import connected_components


def shingles(text: str | None) -> frozenset:
    w = words((text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def groups(texts: list[str | None]) -> list[int]:
    """The smallest place that links lead to from each text."""
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    while True:
        before = list(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
        if before == least:
            return least


def test_groups_match_a_comparison_of_all_pairs(docs, texts):
    expected = groups(texts)
    assert len({*expected}) < len(texts) - 20
    found = {r.doc_id: r for r in duplicate_groups(docs).collect()}
    assert {i: (len(shingles(t)), g) for i, (t, g) in enumerate(zip(texts, expected, strict=True))} == {
        i: (r.n_shingles, r.component_id) for i, r in found.items()
    }


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text), (5, text), (3, text + " more"), (None, text), (None, ""), (7, None), (3, "quite another text of six words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stay = {tuple(r) for r in drop_near_duplicates(docs).collect()}
    assert stay == {(3, text + " more"), (None, ""), (7, None), (3, "quite another text of six words")}
    assert drop_near_duplicates(frame(spark, ["x"]).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("nodes", [2, 40])
def test_components_of_chains_and_stars(spark, nodes):
    chain = [(i, i + 1) for i in range(nodes - 1)]
    star = [(100 + nodes, 100 + i) for i in range(nodes)]
    edges = spark.createDataFrame([*chain, *star, (7000, 7000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, nodes)} | {100 + i: 100 for i in range(1, nodes + 1)}
