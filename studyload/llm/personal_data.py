"""Personal data in texts: strict patterns, and looser candidates judged by boosted trees.

Strict patterns find e-mail and IP addresses, card and phone numbers in their
usual form. Generous generators propose everything that comes near: addresses
spelt out, numbers without their prefix. Boosted trees judge each candidate by
its form and by the words around it; of those that overlap, the best one counts.
They learn from a bounded sample of the corpus: what the strict patterns accept
there, rewritten in looser forms, against the same rewritten so that it cannot
be personal data. Other candidates of the corpus may be real and teach nothing.
A threshold for each kind, calibrated on a part held out of learning, selects
what is added.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyload.llm.boosting import BoostedTrees
from studyload.llm.spans import Span, outside, span_column

BASE_KINDS = ["email", "ip", "card", "phone"]
# An address begins where its name does, which is found backwards from the @; a long run without one costs nothing.
NAME_LETTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[a-z]{2,24}){1,3}\b"),
    "phone": re.compile(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}\b"),
    "card": re.compile(r"\b[0-9]{4}[ ./_-]{1,3}[0-9]{4,6}[ ./_-]{1,3}[0-9]{4,5}(?:[ ./_-]{1,3}[0-9]{3,4})?\b"),
    "ip": re.compile(r"\b(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}\b|\b[0-9]{1,3}(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}){3}\b"),
}
CUES = [re.compile(p, re.IGNORECASE) for p in (
    r"\b(?:e-?mail|mail|write|contact)\b", r"\b(?:phone|call|tel|mobile|fax|cell|dial)\b",
    r"\b(?:card|visa|credit|payment)\b", r"\b(?:ip|host|server|address)\b")]
CONTEXT = 30
SAMPLE_ROWS = 5_000
PRECISION = 0.99


def luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def email_spans(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in NAME_LETTERS:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def ip_part(digits: str) -> bool:
    """Whether a number of any length is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns accept, kind by kind, leftmost first."""
    found = list(email_spans(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(ip_part, m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if len(m[0]) >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Everything that comes near to personal data; spans may overlap."""
    return [(kind, *m.span()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Form and context of a candidate."""
    kind, start, end = span
    inner, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + 1]
    digits = digits_of(inner)
    groups = re.findall("[0-9]+", inner)
    return [BASE_KINDS.index(kind), len(inner), len(digits), len(groups), max(map(len, groups), default=0), *map(len, [*groups, "", "", ""][:3]),
            float(bool(digits) and luhn(digits)), inner.count("("), inner.count("."), inner.count("-"), inner.count(" "),
            float("@" in inner), float("dot" in inner or "at" in inner.split()), float(any(len(g) > 1 and g[0] == "0" for g in groups)),
            max(map(int, groups), default=0) <= 255, float(before[-1:].isalnum() or before[-1:] in "+.-/" and before != ""),
            float(after.isalnum()), float(bool(re.search(r"[0-9][ ./_-]{1,3}$", before))),
            float(bool(re.match(r"[ ./_-]{1,3}[0-9]", text[end:end + 4]))), float(". " in inner), *(float(bool(c.search(before))) for c in CUES)]


def looser(kind: str, text: str) -> Iterable[str]:
    """Other ways to write a strict match."""
    if kind == "email":
        name, _, host = text.partition("@")
        yield f"{name} @ {host}"
        yield f"{name} at {host.replace('.', ' dot ')}"
        yield f"{name}(at){host.replace('.', '(dot)')}"
    elif kind == "phone":
        yield (national := re.sub(r"^\+[0-9]{1,3}[ .-]?", "", text))
        for sign in " .-":
            yield sign.join(re.findall("[0-9]+", national))
    elif kind == "card":
        for sign in (" / ", ".", "_"):
            yield sign.join(fours(digits_of(text)))
    elif kind == "ip":
        yield text.replace(".", "[.]")
        yield text.replace(".", " . ")


def impossible(kind: str, text: str, shapes: set[tuple[int, ...]]) -> Iterable[str]:
    """A strict match rewritten so that it comes near, but cannot be personal data.

    ``shapes`` has the lengths of the digit groups in which known phone numbers are written.
    """
    digits = digits_of(text)
    if kind == "email":  # a sentence ends where the host would go on
        name, _, host = text.partition("@")
        yield f"{name} at {host.replace('.', '. ')}"
        yield f"{name} @ {host.replace('.', '. ')}"
    elif kind == "phone":  # groups in which no number is written
        others = [s for s in product((2, 3, 4), (3, 4), (3, 4)) if s not in shapes]
        for at, (a, b, c) in enumerate(others):
            if at % 3 == int(digits) % 3:
                row = digits[::-1] + digits
                yield " .-"[int(digits) // 3 % 3].join((row[:a], row[a:a + b], row[a + b:a + b + c]))
    elif kind == "card":  # the last digit does not check the others
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + int(digits[:4]) % 9) % 10)
        for sign in (" / ", ".", "_"):
            yield sign.join(fours(wrong))
    elif kind == "ip":  # a part above 255
        first, _, rest = text.partition(".")
        for sign in (".", "[.]", " . "):
            yield f"{256 + int(first[-3:])}.{rest}".replace(".", sign)


def fours(digits: str) -> list[str]:
    return [digits[i:i + 4] for i in range(0, len(digits), 4)]


def digit_groups(text: str) -> tuple[int, ...]:
    return tuple(map(len, re.findall("[0-9]+", text)))


class PersonalDataModel:
    """Trees over candidates and, for each kind, the score from which one is taken."""

    def __init__(self, texts: list[str]):
        rows, labels = [], []
        known = [(text, *span) for text in texts for span in strict_spans(text)]
        shapes = {digit_groups(form) for text, kind, start, end in known if kind == "phone"
                  for form in looser(kind, text[start:end])}
        for text, kind, start, end in known:
            before, inner, after = text[max(0, start - 2 * CONTEXT):start], text[start:end], text[end:end + CONTEXT]
            forms = [(form, True) for form in looser(kind, inner)] + [(form, False) for form in impossible(kind, inner, shapes)]
            for form, real in forms:
                changed, first, last = before + form + after, len(before), len(before) + len(form)
                for span in candidates(changed):
                    if span[1] < last and span[2] > first:  # only a whole one of the right kind is right
                        whole = span[0] == kind and span[1] <= first + 1 and span[2] >= last - 1
                        rows.append(features(changed, span))
                        labels.append(float(real and whole))
        table, right = np.array(rows or np.empty((0, 1)), dtype=np.float64), np.array(labels, dtype=np.float64)
        aside = np.random.default_rng(5).permutation(len(right)) % 4 == 0
        self.trees, self.limits = None, {}
        if right[~aside].any() and right[aside].any():
            self.trees = BoostedTrees(table[~aside], right[~aside])
            scores = self.trees.score(table[aside])
            for number, kind in enumerate(BASE_KINDS):
                own = table[aside][:, 0] == number
                self.limits[kind] = least_score(scores[own], right[aside][own])

    def find(self, text: str) -> list[Span]:
        """All spans by start, then kind: the strict ones, and accepted candidates beside them."""
        found = strict_spans(text)
        near = [s for s in candidates(text) if outside([s], found)] if self.trees else []
        if near:
            scores = self.trees.score(np.array([features(text, s) for s in near], dtype=np.float64))
            taken = [(-score, s[1] - s[2], s) for s, score in zip(near, scores) if score >= self.limits[s[0]]]
            found += [(f"near_{s[0]}", *s[1:]) for s in outside([s for *_, s in sorted(taken)], found)]
        kinds = [*BASE_KINDS, *(f"near_{k}" for k in BASE_KINDS)]
        return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def least_score(scores: np.ndarray, right: np.ndarray) -> float:
    """A score of 0.5 or more from which on the wanted share of candidates is right; infinite if there is none.

    It lies halfway between the last candidate taken and the next one.
    """
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    last = np.flatnonzero((share >= PRECISION) & (scores[order] >= 0.5))
    if not len(last):
        return float("inf")
    return max(0.5, float(np.append(scores[order], 0.0)[last[-1]:last[-1] + 2].mean()))


def fit_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      rows: int = SAMPLE_ROWS) -> PersonalDataModel:
    """Learn from the surroundings of numbers and addresses in at most ``rows`` documents, picked by a hash."""
    @F.arrow_udf("array<string>")
    def near(texts: pa.Array) -> pa.Array:
        return pa.array([surroundings(t.as_py()) for t in texts], pa.list_(pa.string()))

    text = F.col(text_column)
    picked = (documents.where(text.rlike("[0-9]{2}|@")).select(F.col(id_column).alias("id"))
              .orderBy(F.xxhash64("id"), "id").limit(rows).distinct())
    sample = (documents.select(F.col(id_column).alias("id"), text.alias("text")).join(F.broadcast(picked), "id")
              .select(F.explode(near("text")).alias("text")).limit(20 * rows))
    return PersonalDataModel([r.text for r in sample.collect()])


def surroundings(text: str) -> list[str]:
    """Pieces of a text around its candidates and strict matches."""
    spans = sorted([*strict_spans(text), *candidates(text)], key=lambda s: s[1])
    found, at = [], 0
    for _, start, end in spans:
        if start >= at:
            found.append(text[max(at, start - CONTEXT):end + CONTEXT])
            at = end
    return found


def scan_personal_data(documents: DataFrame, model: PersonalDataModel, text_column: str = "text") -> DataFrame:
    """Rows (document, spans), one per document; ``document`` holds all columns of the input.

    A null or empty text has no spans; repeated rows are scanned alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.struct("*").alias("document"),
                            span_column(F.col(text_column), lambda t: shared.value.find(t)).alias("spans"))
