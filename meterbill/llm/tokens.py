"""Token ids of whole texts, from a cache of words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from meterbill.llm.shared import SLAB_BYTES, PartCache, encode_parts, slabs

#: Words after which a worker drops those not seen lately; this bounds its memory.
MOST_WORDS = 400_000

_SPACE, _LETTER, _MARK, _OTHER = range(4)
# Letters are Latin. Marks are ASCII's but for the apostrophe, which can belong to a word's end.
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = _MARK
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_LATIN = 0xC3  # first byte of the letters from À to ÿ, among which × and ÷ stand
_NO_LETTERS = (0x97, 0xB7)
# What makes a letter's last byte that of its lower case.
_TO_LOWER = np.zeros(256, dtype=np.uint8)
_TO_LOWER[[*range(ord("A"), ord("Z") + 1), *range(0x80, 0x9F)]] = 0x20
_STEM = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text without its white space, where its parts start there, and where they start in ``data``.

    A word of letters is in lower case, and the marks after it are a part of their
    own; any other word is one part as it is. ``data`` begins and ends with white space.
    """
    kinds = _KINDS[data]
    first = np.flatnonzero(data == _LATIN)
    letters = ~np.isin(data[first + 1], _NO_LETTERS)
    kinds[first[letters]] = kinds[first[letters] + 1] = _LETTER

    runs = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1])
    sizes, kind = np.diff(runs, append=len(data)), np.pad(kinds[runs], 2)  # spaces on both sides
    before, here, after = kind[1:-3], kind[2:-2], kind[3:-1]
    stem = (before == _SPACE) & (here == _LETTER) & ((after == _SPACE) | (after == _MARK) & (kind[4:] == _SPACE))
    follows = np.zeros(len(runs), dtype=bool)
    follows[1:] = stem[:-1] & (here[1:] == _MARK)
    starts = (here != _SPACE) & (before == _SPACE) | follows

    lower = data + (_TO_LOWER[data] & np.repeat(np.where(stem, 0xFF, 0).astype(np.uint8), sizes))
    inside = np.where(here == _SPACE, 0, sizes)
    return lower[kinds != _SPACE], (np.cumsum(inside) - inside)[starts], runs[starts]


class WordTokenizer:
    """Encodes text word by word, for a tokenizer that never joins text across white space.

    Most words of a text have been seen before, so only new ones reach the
    tokenizer. The result equals encoding the whole text without adding special
    tokens. Words of Latin letters are encoded in lower case and without the
    punctuation after them, many at once. A tokenizer for which this doesn't hold
    is refused.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer.from_file(path)
        self._letters.normalizer = normalizers.Sequence([])
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words = PartCache(self._encode_new, MOST_WORDS)
        sample = "It's  Ünlike\tany OTHER;\n(one) 42! thing, thing"
        if next(self.encode([sample.encode()])) != self._apart([sample])[0]:
            raise ValueError(f"{path} doesn't encode the words of a text independently")

    def _apart(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _together(self, stems: list[str]) -> list[bytes]:
        """Encode words of letters in one text; each ends with its only end-of-word token."""
        if not stems:
            return []
        found = self._letters.encode_batch_fast([" ".join(stems[i : i + 1000]) for i in range(0, len(stems), 1000)], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype="<u4") for x in found])
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        are_stems = [_STEM.fullmatch(x) is not None for x in words]
        stems = iter(self._together([x.decode() for x in compress(words, are_stems)]))
        others = iter(self._apart([x.decode("utf-8", "replace") for x, is_stem in zip(words, are_stems, strict=True) if not is_stem]))
        return [next(stems if is_stem else others) for is_stem in are_stems]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        for first, last in slabs(texts, 4 * SLAB_BYTES):  # the larger, the fewer words come again
            data = np.frombuffer(b"\n".join([b"", *texts[first:last], b""]), dtype=np.uint8)
            parts, starts, places = split_words(data)
            ids, bounds = encode_parts(parts, starts, self._words.find)
            text_ends = np.cumsum([len(x) + 1 for x in texts[first:last]])
            ends = bounds[np.searchsorted(places, text_ends)].tolist()
            for a, b in zip([0, *ends], ends, strict=False):
                yield ids[a:b].tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that its words serve all tasks."""
    return WordTokenizer(path)
