"""Strict patterns for personal data against their plain definition, and corpora without any. All data are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from studyload.llm.personal_data import PersonalDataModel, fit_personal_data, scan_personal_data, strict_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_by_their_definition():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choice(["a", "b.c", "@", "@", ".", "_", "-", " ", "1", "25", "256", "007", "."]) for _ in range(rng.randint(0, 16)))
        wanted = [("email", *m.span()) for m in EMAIL.finditer(text)]
        wanted += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in strict_spans(text) if s[0] in ("email", "ip")] == wanted, text


@pytest.mark.parametrize("text", ["7" * 100_000, "1." + "0" * 9000 + "7.3." + "9" * 9000, "a" * 100_000, "a.b-" * 50_000 + "@", "1.1" * 50_000])
def test_long_runs_take_little_time(text):
    begun = time.process_time()
    strict_spans(text)
    assert time.process_time() - begun < 1


def test_corpora_without_personal_data(spark):
    texts = [None, "", "nothing here", "room 12, floor 34", "1." + "0" * 9000 + "7.3.4"]
    for some in ([], texts):
        docs = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
        rows = scan_personal_data(docs, fit_personal_data(docs)).collect()
        assert [[s.kind for s in r.spans] for r in rows] == [["ip"] if t and t[:2] == "1." else [] for t in some]
    assert PersonalDataModel([]).find("write to al@mail.example.com")[0][0] == "email"
