"""Token alignment against whole texts encoded by both libraries, compared byte by byte."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from studyload.llm import token_alignment
from studyload.llm.token_alignment import align_documents, aligner, score_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [" ", "\n", "\t", "\x1c", "\x85", "\xa0", "  ", "▁", "<s>", "<0x0A>", "<|endoftext|>", "é", "你", "𝄞",
         "👨‍👩‍👧", "a", "the", "'s", "12", "\r\n", "　", "​", "\0", "̈", "unhappily", " strengths", "..."]


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14)))


def by_brute_force(text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Both encodings of a whole text, cut wherever both have an end."""
    both = aligner(*FILES)
    if not text:
        return 0, 0, []
    sides = []
    for ids, names in ((both.a.encode(" " + text, add_special_tokens=False).ids, both.a_names),
                       (both.b.encode(text), both.b_names)):
        if b"".join(names[i] for i in ids) != (" " + text).encode():
            return 0, 0, []
        sides.append((ids, np.cumsum([len(names[i]) for i in ids]).tolist()))
    (a, a_ends), (b, b_ends) = sides
    groups, i, k = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((a[i:a_ends.index(end) + 1], b[k:b_ends.index(end) + 1]))
        i, k = a_ends.index(end) + 1, b_ends.index(end) + 1
    return len(a), len(b), groups


def written(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_groups_of_words_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 50)  # words are forgotten and learnt again
    for seed in range(3000):
        text = made_up_text(seed)
        n_a, n_b, n_groups, n_links, groups, _ = aligner(*FILES)(text)
        wanted = by_brute_force(text)
        assert (n_a, n_b, groups) == (*wanted[:2], written(wanted[2])), repr(text)
        assert (n_groups, n_links) == (len(wanted[2]), sum(len(a) * len(b) for a, b in wanted[2]))


@pytest.mark.parametrize("common", [1 << 20, 30, 0])
def test_counts_over_the_corpus(spark, monkeypatch, common):
    """The same result whether counts of pairs are sent to the tasks or joined."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    texts = [None, "", "the the strengths", "word " * 3000] + [made_up_text(s) for s in range(150)]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1, "x") for i, t in enumerate(texts * 2)],
                                 "doc_id long, text string, pair int, row string")
    links = [[(i, k) for a, b in by_brute_force(t)[2] for i in a for k in b] for t in texts]
    documents = Counter(pair for some in links for pair in set(some))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    wanted = Counter((len(some), sum(documents[p] == most[p[0]] for p in some), 2 * sum(documents[p] for p in some))
                     for some in links)
    aligned = align_documents(docs, *FILES).drop("groups")
    rows = score_links(spark, aligned, len(aligner(*FILES).b_names)).collect()
    assert Counter((r.n_links, r.n_best, r.count_sum) for r in rows) == Counter({k: 2 * n for k, n in wanted.items()})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(spark, align_documents(docs, *FILES), 32000).count() == 0
