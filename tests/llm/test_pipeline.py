"""Stages of the corpus pipeline on small, made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import cut_repeated_text, keep_first_of_group


def test_repeated_text_is_cut_whatever_other_columns_are_called(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = letters(600)
    texts = ["A" + shared + "B", "C" + shared + "é", None, "", "short"]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long, cut string, kept int")
    rows = cut_repeated_text(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in rows] == [
        (0, "AB", 2), (1, "Cé", 2), (2, None, None), (3, "", 0), (4, "short", 5)]
    assert {(r.cut, r.kept) for r in rows} == {("x", 1)}
    plan = cut_repeated_text(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each further one needs a Python process of its own


def test_repeated_passages_of_fifty_words_are_cut(spark):
    """Made-up prose around a passage of 51 words that is shorter than 400 bytes."""
    rng = random.Random(6)
    prose = lambda words: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(words))
    passage, around = prose(51), [(prose(60), prose(60)) for _ in range(4)]
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, f"{a}{i}{passage}{i}{b}", 1) for i, (a, b) in enumerate(around)], "doc_id long, text string, n_chars long")
    rows = cut_repeated_text(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{a}{i}{i}{b}" for i, (a, b) in enumerate(around)]


def test_shared_boilerplate_does_not_make_documents_copies(spark):
    """Made-up pages with the same long footer: their own words are rarer and weigh more."""
    footer = " ".join(f"footer{i}" for i in range(100))
    texts = [f"{footer} " + " ".join(f"own{n}x{i}" for i in range(11)) for n in range(12)]
    texts += [" ".join(f"other{n}x{i}" for i in range(20)) for n in range(28)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert keep_first_of_group(spark, docs, "").count() == 40
