"""Ids of a word-level vocabulary by the ranks of its tokens.

The vocabulary marks the last letter of each word. Here the mark is a byte of
its own after the word: as the marked letters rank before all merges, they are
joined first, and everything after that is merging by rank, which the tiktoken
library does without a cache of words that would fill a task's memory.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from studyload.llm.bpe import WORD_END, byte_alphabet

END = "\0"
# What is a word of its own within Latin-1, apart from runs of letters; lower case.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
MARKS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^{LETTERS}{DIGITS} \t-\r\x85\xa0]+")


class WordRanks:
    """Encodes whole texts; special tokens written in a text count as such, as in the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = {ord(c): chr(b) for b, c in byte_alphabet().items()}
        ranks = {self.as_bytes(token): number for token, number in data["model"]["vocab"].items()
                 if token not in self.special}
        merged = [ranks[self.as_bytes("".join(m if isinstance(m, list) else m.split(" ")))] for m in data["model"]["merges"]]
        ends = [number for token, number in ranks.items() if len(token) == 2 and token.endswith(END.encode())]
        if merged != sorted(merged) or max(ends) > merged[0]:
            raise ValueError(f"ids of {path} do not follow its merges")
        self.ranks = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def as_bytes(self, token: str) -> bytes:
        """A token of the vocabulary as the bytes it stands for, with the end of the word as a byte."""
        whole = token.removesuffix(WORD_END)
        return whole.translate(self.letters).encode("latin-1") + END.encode() * (whole != token)

    def marked(self, text: str) -> str:
        """The words of a text, each with its end; Unicode beyond Latin-1 is cased, composed and cut by the library."""
        if text.isascii() or max(text) < "Ā":
            apart = MARKS.sub(r" \g<0> ", text.lower()).replace("\x85", " ").replace("\xa0", " ")
            words = apart.encode("utf-8").split()  # bytes are cut at ASCII white space only
        else:
            cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            words = [w.translate(self.letters).encode("latin-1") for w, _ in cut]
        return END.encode().join([*words, b""]).decode("utf-8")

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; none for null."""
        text = text or ""
        if END in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if "<|" in text and len(parts := self.special_pattern.split(text)) > 1:
            return np.concatenate([np.array([self.special[p]], dtype=np.uint32) if p in self.special else self.encode(p)
                                   for p in parts])
        return np.array(self.ranks.encode_ordinary(self.marked(text)), dtype=np.uint32)


@functools.lru_cache(maxsize=2)
def word_ranks(path: str) -> WordRanks:
    """The encoder of a vocabulary file, built once in each Python process."""
    return WordRanks(path)
