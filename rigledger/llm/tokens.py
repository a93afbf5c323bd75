"""Token ids of whole documents by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0
MEMORY = 1_000_000
CHARS_AT_ONCE = 6_000_000

# A blank that follows white space and precedes white space or the end belongs
# to a run of white space that the vocabulary's split pattern cuts elsewhere.
_LONG_GAP = re.compile(r"\s (?:\s|\Z)")
_CUT = "\x1f"

# The byte-level alphabet: visible Latin-1 characters stand for their own byte,
# the other bytes in ascending order for the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_LETTERS = [chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256)]

# Marks that form one unit of the split pattern when they follow a word.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer: Tokenizer, text: str) -> bytes:
    """Ids of a text without special tokens, as little-endian unsigned 32-bit numbers."""
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _Words(dict):
    """Ids of words with the blank before them, each encoded once.

    Takes in no further words when full, and starts anew after it has missed as many as it holds.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._merges, self._missed = tokenizer, Tokenizer(tokenizer.model), 0

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) > 60 or word[-1] in _MARKS and len(word) > 2:
            return ids
        if len(self) < MEMORY:
            self[word] = ids
        elif self._missed < MEMORY:
            self._missed += 1
        else:
            self._missed = 0
            self.clear()
        return ids

    def _ids(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        letters = stem[1:] if stem[:1] == " " else stem
        if not letters.isalpha():
            return encoded(self._tokenizer, word)
        if stem != word:
            return self[stem] + self[word[len(stem) :]]
        # One unit of the split pattern, so the merges alone decide.
        if stem.isascii():
            return encoded(self._merges, stem.replace(" ", _LETTERS[32]))
        return encoded(self._merges, "".join(map(_LETTERS.__getitem__, stem.encode())))


class DocumentEncoder:
    """Encodes documents: the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` and one end id.

    A byte-level vocabulary never merges over a blank that ends a word.  Such
    texts are cut there, and each distinct word of many documents is looked
    up once.  Other texts and vocabularies are encoded whole.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            settings = json.load(f)
        self.tokenizer = Tokenizer.from_file(vocabulary)
        splitter = settings.get("pre_tokenizer") or {}
        self._by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not settings.get("normalizer")
            and settings["model"].get("type") == "BPE"
        )
        self._added = [t["content"] for t in settings.get("added_tokens", [])]
        self._words = _Words(self.tokenizer)

    def documents(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text with its end id; null is an empty text."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHARS_AT_ONCE:
                yield from self._chunk(chunk)
                chunk, size = [], 0
        yield from self._chunk(chunk)

    def _cut(self, text: str) -> str | None:
        """The text with marks where it can be cut and one at its end; null if it must stay whole."""
        if not text:
            return text
        if not self._by_word or _CUT in text or _LONG_GAP.search(text) or any(t in text for t in self._added):
            return None
        cut = text.replace(" ", _CUT + " ").removeprefix(_CUT)
        lines = text.split("\n")
        if all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
            cut = cut.replace("\n", f"{_CUT}\n{_CUT}")
        return cut + _CUT

    def _chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self._cut(text) for text in texts]
        units = pc.split_pattern(pa.array([c or "" for c in cut], pa.large_string()), _CUT)
        coded = units.flatten().dictionary_encode()
        end = END_ID.to_bytes(4, "little")
        known = [self._words[word] if word else end for word in coded.dictionary.to_pylist()]
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)
        out = np.frombuffer(ids.buffers()[2] or b"", "<u4")
        bounds = ends[units.offsets.to_numpy()] // 4
        for i, text in enumerate(texts):
            whole = cut[i] is None
            yield np.frombuffer(encoded(self.tokenizer, text) + end, "<u4") if whole else out[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=1)
def document_encoder(vocabulary: str) -> DocumentEncoder:
    """This process's encoder; tasks that run in it one after another share its memory of words."""
    return DocumentEncoder(vocabulary)
