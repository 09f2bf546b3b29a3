"""Packing without padding: every token once, gapless sequences, ids as the tokenizers library gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from studyload.llm.histogram_packing import byte_level_encoding, pack_tokens, plan_packs, shortest_pack_first

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(places: dict[int, list[tuple[int, int]]], room: int) -> None:
    """Full but for less than one sequence, which is cut into powers of two."""
    short = 0
    for pieces in places.values():
        end = 0
        for at, size in sorted(pieces):
            assert at == end and size > 0
            end += size
        assert end == room or end < room and end.bit_count() == 1
        short += end % room
    assert short < room


def test_every_piece_is_placed_once():
    rng = random.Random(1)
    for _ in range(1500):
        room = rng.choice([8, 16, 50])
        counts = {n: rng.randint(1, rng.choice([2, 9, 40])) for n in rng.sample(range(1, room + 1), rng.randint(1, 6))}
        plan, sequences = plan_packs(counts, room), defaultdict(list)
        for length, many in counts.items():
            for rank in range(many):
                done = 0
                for skip, size, sequence, at in plan.places(length, rank):
                    assert skip == done
                    done += size
                    sequences[sequence].append((at, size))
                assert done == length
        check_sequences(sequences, room)


def test_few_patterns_and_little_left_to_cut():
    rng = np.random.default_rng(2)
    counts = Counter(np.clip(rng.lognormal(6, 1, 100_000).astype(int), 1, 2048).tolist())
    patterns = shortest_pack_first(counts, 2048)
    held = Counter()
    for free, packs, pieces in patterns:
        assert free + sum(length * each for length, each in pieces) == 2048
        held.update({length: 0 for length, _ in pieces})
        for length, each in pieces:
            held[length] += packs * each
    assert held == counts and len(patterns) < 3 * 2048
    assert sum(free * packs for free, packs, _ in patterns) < 0.01 * 2048 * sum(packs for _, packs, _ in patterns)


@pytest.mark.parametrize("text", ["", "x<|endoftext|>y  <|endoftext|>\n\n z", "word " * 5000, " " * 300_000 + "x", "é" * 100_000,
                                  "".join(map(chr, range(0x3000))), "'s 'S don't 12³½ a  b\x85 c"])
def test_ids_equal_the_library(text):
    ids = byte_level_encoding(TOKENIZER).encode_to_numpy(text, allowed_special="all")
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("room", [64, 2048])
def test_packed_documents(spark, room):
    rng = random.Random(3)
    texts = [None, "", "word " * 3000, *[" ".join(rng.choices(["a", "quiet", "strengths,", "12"], k=rng.randint(1, 90)))
                                         for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)] + [(None, "same", 5, "x")] * 40,
                                 "doc_id long, text string, length int, ids string")
    rows = pack_tokens(spark, docs.repartition(6), TOKENIZER, end_id=1, room=room).collect()
    library, sequences, pieces = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    check_sequences(sequences, room)
    assert sum(r.length for r in pieces.pop(None)) == 40 * 2
    for number, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for r in sorted(pieces[number], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (end, len(ids), zlib.crc32(ids[end:end + r.length].tobytes()))
            end += r.length
        assert end == len(ids)


def test_no_documents(spark):
    assert pack_tokens(spark, spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, end_id=1).count() == 0
