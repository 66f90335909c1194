"""Made-up documents for the tests of this folder: nulls, empty and long texts, copies and clashing columns."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random texts, near copies of some, and odd ones."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts: list[str | None] = [None, None, "", " \n\t", "one", "One", "é\x1c \xa0", "a " * 3000, "x" * 5000]
    for _ in range(40):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([3, 6, 9, 12, 20, 34, 60, 130, 300]))]
        for _ in range(pick.randrange(1, 6)):
            copy = list(base)
            for _ in range(pick.randrange(0, 2 + len(base) // 25)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy[:10]) + "\n" + " ".join(copy[10:]) + pick.choice(["", "\nShared LINE ", "\nshared line"]))
    texts += texts[20:30]
    return texts


def frame(spark: SparkSession, texts: list[str | None], parts: int = 3) -> DataFrame:
    """The texts as documents with ids from 0, some sources, and columns named like the operators' own."""
    rows = [(i, t, [None, "b", "a", "é"][i % 4], "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _text string, size long").repartition(parts)
