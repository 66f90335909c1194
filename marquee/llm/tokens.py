"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that ignore case and never look across white space, the ids of a
text are those of its words in a row.
"""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARKS = string.punctuation.encode()


class WordTokenizer:
    """A tokenizer from its JSON definition that remembers the ids of words."""

    #: Words remembered at most; beyond, the memory starts anew. Ids don't depend on it.
    REMEMBERED = 1_500_000
    #: New words that are encoded as one text.
    TOGETHER = 2_000

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[bytes, bytes] = {b"": b""}
        # Words of Latin letters go straight to the model, which saves the steps before it, if these spell
        # each letter for itself. ``spelling`` is what the model gets for a letter.
        letters = filter(str.isalpha, map(chr, range(0x250)))
        parts = {ord(c): self._parts(c) for c in letters}
        self.spelling = {c: p[0] for c, p in parts.items() if len(p) == 1}
        self.letters = "".join(map(chr, self.spelling))
        self.plain = self._parts(self.letters) == [self.letters.translate(self.spelling)]
        self.words = re.compile(f"^[{self.letters}]+$", re.MULTILINE)
        #: The ids of marks at a word's end, or None where they aren't those of the marks alone.
        self.ends: dict[bytes, bytes | None] = {b"": b""}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as 32-bit integers; none for a null text."""
        if len(self.ids) > self.REMEMBERED:
            self.ids, self.ends = {b"": b""}, {b"": b""}
        words = pc.ascii_split_whitespace(pa.array(map(_folded, texts), pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in distinct if w not in self.ids])
        found = [self.ids[w] for w in distinct]
        bounds = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.LargeListArray.from_arrays(bounds, np.frombuffer(b"".join(found), "<u4")).take(coded.indices)
        places, values = ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.values.to_numpy()
        return [values[a:b] for a, b in zip(places, places[1:], strict=False)]

    def _parts(self, text: str) -> list[str]:
        """What the model gets for a text."""
        normal, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [part for part, _ in before.pre_tokenize_str(text)] if before else [text]

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of new words."""
        if self.plain:
            self._learn_plain({w.rstrip(MARKS) for w in new} - self.ids.keys())
            rest = []
            for word in new:
                if word not in self.ids:
                    stem = word.rstrip(MARKS)
                    end = self._end(word[len(stem) :]) if stem in self.ids else None
                    if end is None:
                        rest.append(word)
                    else:
                        self.ids[word] = self.ids[stem] + end
            new = rest
        for low in range(0, len(new), self.TOGETHER):
            self._learn_together(new[low : low + self.TOGETHER])

    def _learn_plain(self, words: set[bytes]) -> None:
        """Remember the ids of those words that have only Latin letters."""
        plain = "\n".join(self.words.findall(b"\n".join(words).decode()))
        tokenize = self.tokenizer.model.tokenize
        for word, spelled in zip(plain.encode().split(), plain.translate(self.spelling).split("\n"), strict=False):
            tokens = tokenize(spelled)
            self.ids[word] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _end(self, marks: bytes) -> bytes | None:
        """The ids of marks that follow letters, or None if they aren't those of the marks alone."""
        if marks not in self.ends:
            text = marks.decode()
            apart = self._parts(self.letters + text) == self._parts(self.letters) + self._parts(text)
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.ends[marks] = np.array(ids, "<u4").tobytes() if apart else None
        return self.ends[marks]

    def _learn_together(self, words: list[bytes]) -> None:
        """Encode the words in a row, and tell their ids apart by where each token begins."""
        names = [w.decode() for w in words]
        encoding = self.tokenizer.encode(" ".join(names), add_special_tokens=False)
        begins = np.cumsum([0, *(len(n) + 1 for n in names)])
        tokens = np.array([first for first, _ in encoding.offsets], np.int64)
        cuts = (4 * np.searchsorted(tokens, begins)).tolist()
        ids = np.array(encoding.ids, "<u4").tobytes()
        self.ids.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition; all tasks of a Python worker share it and the words it remembers."""
    return WordTokenizer(definition)


def _folded(text: str | None) -> bytes:
    """The text with A-Z in lower case, unless control tokens, which heed it, may be in it."""
    data = (text or "").encode("utf-8", "replace")
    return data if b"<|" in data else data.lower()
