"""Byte-pair encoding by backtracking, and decoding from an offset table.

Applying merges one after another costs a pass over the word per merge. Here a
word is read left to right instead: an Aho-Corasick automaton gives the tokens
that start at each position, the longest is tried first, and a token may
follow another only if byte-pair merging would leave exactly that pair side by
side (the pair-compatibility table). A position from which nothing fits is
closed for good, because a prefix has one encoding only, so every position is
left at most once and the result equals that of the merges.

Texts are cut at ASCII white space, which no token crosses, and the ids of a
piece are kept in a bounded cache, so frequent words cost one dictionary
lookup.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import struct

import ahocorasick
import numpy as np
from tokenizers import Tokenizer

WORD_END = "</w>"
# Stands for the word end inside the automaton, where it has to be one character.
END = "\0"
CACHE_ENTRIES = 1_000_000
DECODE_SLICE = 1 << 20


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class OffsetTable:
    """Joins the byte strings of many ids by one gather from a single buffer."""

    def __init__(self, entries: list[bytes]):
        sizes = np.array([len(e) + 1 for e in entries], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.sizes = sizes
        self.buffer = np.frombuffer(b" ".join([*entries, b""]), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        """The entries of ``ids``, one space between each two."""
        parts = []
        for at in range(0, len(ids), DECODE_SLICE):
            some = ids[at:at + DECODE_SLICE]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(self.starts[some] - (ends - sizes), sizes)
            parts.append(self.buffer[places].tobytes())
        return b"".join(parts)[:-1]


class PairTable:
    """Says which tokens may stand side by side in an encoding."""

    def __init__(self, vocab: dict[str, int], merges: list):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts[vocab[left + right]] = (*pair, rank)
        self.known: dict[int, bool] = {}
        self.edge = functools.cache(self.edge)

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge while ``token`` grew, each with the rank that ended it."""
        found, ended = [(token, math.inf)], self.parts.get(token)
        while ended:
            found.append((ended[side], ended[2]))
            ended = self.parts.get(ended[side])
        return found

    def crossings(self, left: int, right: int) -> list[tuple[int, int]]:
        """Pairs across the border that merging would have joined before either side grew on.

        Of two merges of the same rank the one further left comes first.
        """
        return [(a, b) for a, a_ends in self.edge(left, 1) for b, b_ends in self.edge(right, 0)
                if (rank := self.rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two side by side; the answer stays in the table."""
        if len(self.known) >= CACHE_ENTRIES:
            self.known.clear()
        fits = self.known[left << 32 | right] = not self.crossings(left, right)
        return fits

    def reachable(self, token: int) -> bool:
        """Whether merging the token's own characters ends in the token."""
        made_of = self.parts.get(token)
        return made_of is None or self.crossings(*made_of[:2]) == [made_of[:2]]


class WordEncoder(dict):
    """Maps a piece of UTF-8 text without ASCII white space to its ids, as little-endian int32 bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            text = file.read()
        data = json.loads(text)
        library = Tokenizer.from_str(text)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.ascii_words = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
        self.latin_words = re.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]"
            r"|[^ \t-\r\x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")
        self.alphabet = {b: c for b, c in byte_alphabet().items() if chr(b) != c}
        self.pairs = PairTable(vocab, data["model"]["merges"])
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        unreachable = {t for t in self.pairs.parts if not self.pairs.reachable(t)}
        # A token is out of reach also if one of its parts is.
        for token, (left, right, _) in self.pairs.parts.items():
            if left in unreachable or right in unreachable:
                unreachable.add(token)
        forms: dict[str, int] = {}
        for token, number in vocab.items():
            if token not in self.special and number not in unreachable:
                form = token[:-len(WORD_END)] + END if token.endswith(WORD_END) else token
                forms[form] = number
                self.automaton.add_word(form, number)
        self.automaton.make_automaton()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.lengths = [0] * size
        self.shorter = [-1] * size  # the longest token that a token begins with
        for form, number in forms.items():
            self.lengths[number] = len(form)
            begins = (forms[form[:n]] for n in range(len(form) - 1, 0, -1) if form[:n] in forms)
            self.shorter[number] = next(begins, -1)
        names = [b""] * size
        for token, number in [*vocab.items(), *self.special.items()]:
            names[number] = token.encode()
        self.names = OffsetTable(names)
        self.decimals = OffsetTable([str(i).encode() for i in range(size)])

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, given in the byte alphabet, as little-endian int32 bytes."""
        word += END
        size = len(word)
        longest = [-1] * size
        lengths, shorter, known = self.lengths, self.shorter, self.pairs.known
        for last, token in self.automaton.iter(word):  # the longest of a position comes last
            longest[last + 1 - lengths[token]] = token
        closed = {size - 1}
        taken: list[int] = []
        at, before = 0, -1
        while at < size:
            token = longest[at]
            while token >= 0:
                after = at + lengths[token]
                if after not in closed:
                    if not at:
                        break
                    fits = known.get(before << 32 | token)
                    if self.pairs.compatible(before, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at, before = after, token
            else:
                closed.add(at)
                at -= lengths[taken.pop()]
                before = taken[-1] if taken else -1
        return struct.pack(f"<{len(taken)}i", *taken)

    def pieces(self, text: str) -> list[str]:
        """The words of a text in the byte alphabet, cut as the vocabulary's own rules say."""
        if text.isascii():
            return [w.translate(self.alphabet) for w in self.ascii_words.findall(text.lower())]
        if max(text) < "\u0100":  # composed already, and cased as in the library
            words = self.latin_words.findall(text.lower())
            return [w.encode("utf-8").decode("latin-1").translate(self.alphabet) for w in words]
        return [w for w, _ in self.split(self.normalize(text))]

    def word(self, word: str) -> bytes:
        """The ids of one word, from the cache if it was met lately."""
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= CACHE_ENTRIES:
                self.words.clear()
            ids = self.words[word] = self.encode_word(word)
        return ids

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode("utf-8")
        if text.isascii() and text.isalpha():
            found = self.word(text.lower())
        elif "<|" in text:
            found = b"".join(
                np.array([self.special[part]], dtype="<i4").tobytes() if part in self.special
                else b"".join(map(self.word, self.pieces(part)))
                for part in self.special_pattern.split(text))
        else:
            found = b"".join(map(self.word, self.pieces(text)))
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; none for null."""
        letters = (text or "").encode("utf-8")
        if b"<|" not in letters:  # case matters only to the names of special tokens
            letters = letters.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, letters.split())), dtype="<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8: a vocabulary without a decoder shows its tokens with spaces between."""
        return self.names.join(ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return WordEncoder(path)
