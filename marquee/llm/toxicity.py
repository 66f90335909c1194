"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

A linear classifier over the words of a text is trained with numpy by
non-negative positive-unlabelled learning: unlabelled texts count as harmless,
less the share of toxic ones that the class prior expects among them, and that
difference is kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import with_text_columns, word_hashes

#: Everything in ASCII but letters separates words here.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


#: Bytes at a word's start that count as its stem.
STEM_BYTES = 5


def distinct_words(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct words and stems, without regard to the case of A-Z, as sorted 32-bit hashes."""
    kinds = [word_hashes(texts, True, NOT_LETTERS, longest) for longest in (None, STEM_BYTES)]
    (words, bounds), (stems, _) = [((h >> np.uint64(32)).astype(np.uint32), b) for h, b in kinds]
    return [np.unique(np.append(words[a:b], ~stems[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@dataclass
class Classifier:
    """Weights of known words (sorted hashes); a text's log odds are the sum of its words' weights and ``bias``."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability that each text, given as distinct words, is toxic."""
        at, text = _known(self.words, texts)
        odds = np.bincount(text, self.weights[at], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _known(vocabulary: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places in the vocabulary of all texts' known words, and each one's text."""
    words = np.concatenate([*texts, np.empty(0, np.uint32)])
    text = np.repeat(np.arange(len(texts)), [t.size for t in texts])
    if vocabulary.size == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, words), vocabulary.size - 1)
    found = vocabulary[at] == words
    return at[found], text[found]


def train(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    min_texts: int = 3,
    min_lift: float = 4.0,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> Classifier:
    """Fit a classifier by the non-negative risk, given the share ``prior`` of toxic texts.

    It knows the words found in at least ``min_texts`` toxic texts and there at least
    ``min_lift`` times as often as in unlabelled ones. Without texts of either kind every
    score is the prior.
    """
    start = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not toxic or not unlabelled:
        return Classifier(np.empty(0, np.uint32), np.empty(0), start)
    words, found = np.unique(np.concatenate(toxic), return_counts=True)
    words, found = words[found >= min_texts], found[found >= min_texts]
    elsewhere = np.bincount(_known(words, unlabelled)[0], minlength=words.size)
    words = words[found / len(toxic) >= min_lift * (elsewhere + 1) / (len(unlabelled) + 1)]
    at, text = _known(words, [*toxic, *unlabelled])
    n, count = len(toxic), len(toxic) + len(unlabelled)
    weights, bias = np.zeros(words.size), start
    moments = np.zeros((2, words.size + 1))
    positive = np.arange(count) < n
    for step in range(1, steps + 1):
        odds = np.bincount(text, weights[at], minlength=count) + bias
        p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        harmless_loss = np.logaddexp(0, odds)
        as_harmless = np.where(positive, -prior / n, 1 / (count - n))
        slope = as_harmless * p
        if harmless_loss @ as_harmless >= 0:
            slope += np.where(positive, prior / n * (p - 1), 0)
        else:  # fitted too closely: step back until the difference is a risk again
            slope = -slope
        gradient = np.append(np.bincount(at, slope[text], minlength=words.size) + decay * weights, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(words, weights, float(bias))


def _sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all of fewer, the same ones on every run."""
    share = most / max(1, df.count())
    return df if share >= 1 else df.where(F.shiftrightunsigned(F.xxhash64(key), 11) < int(share * (1 << 53)))


def learn(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_toxic: int = 5_000,
    max_unlabelled: int = 10_000,
) -> Classifier:
    """A classifier from the texts of ``docs`` that ``labels`` confirm as toxic, and from unlabelled ones.

    The class prior is the toxic share of all labels (0 without any). The driver fits
    on the distinct words of about ``max_toxic`` and ``max_unlabelled`` texts,
    picked by a hash of their ids.
    """
    labels = labels.where(F.col(toxic).isNotNull()).select(F.col(f"`{doc_id}`").alias("_doc"), toxic)
    prior = labels.agg(F.avg(toxic)).first()[0] or 0.0
    texts = docs.select(F.col(f"`{doc_id}`").alias("_doc"), F.col(f"`{text}`").alias("_text"))
    confirmed = _sample(labels.where(F.col(toxic) == 1).select("_doc").distinct(), "_doc", max_toxic)
    found = []
    for rows in (texts.join(F.broadcast(confirmed), "_doc", "left_semi"), _sample(texts, "_doc", max_unlabelled)):
        words = with_text_columns(
            rows, "_text", [], "_words binary", lambda t: {"_words": [w.tobytes() for w in distinct_words(t)]}
        )
        found.append([np.frombuffer(w, np.uint32) for w in words.toArrow()["_words"].to_pylist()])
    return train(*found, prior)


def with_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    A null or empty text gets the classifier's score for no words. ``carry`` names the
    columns to return (all, if not given); one named ``score`` is replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_text_columns(
        docs, text, carry, "score double", lambda texts: {"score": shared.value.score(distinct_words(texts))}
    )
