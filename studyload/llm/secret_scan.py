"""Secrets in texts, by patterns and by reading assignments.

Patterns catch what looks like a secret. A literal such as a short password
shows itself only by the name it is given, perhaps in another place: lines
with an assignment are therefore read as source or configuration syntax into
pairs of name and literal, names assigned to other names carry their literals
along, and a literal counts by the most telling name that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyload.llm.spans import Span, outside, redact, span_column

BASE_KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
ASSIGN_LENGTH = 12

ASSIGNING_LINE = re.compile(r"[^\n]*[=:][^\n]*")
NEXT_LINE = re.compile(r"\n([^\n]*)")
LEXEME = re.compile(r"""
    (?P<string>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')
  | (?P<assign>:=|=>|=(?!=)|:(?![:/]))
  | (?P<plus>\+)
  | (?P<name>[A-Za-z_$][\w$]*(?:[.-][A-Za-z_$][\w$]*)*)
  | (?P<bare>[^\s"'=:+,;(){}\[\]]+)
  | (?P<other>[^\s])""", re.VERBOSE)
# How much a part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0,
    "credential": 0.9, "credentials": 0.9, "token": 0.9, "apikey": 1.0, "auth": 0.6, "private": 0.5,
    "key": 0.5, "access": 0.4, "signing": 0.4, "api": 0.4, "encryption": 0.4,
}
PLACEHOLDER = re.compile(r"\$\{|\{\{|<|%\(|example|changeme|placeholder|your[_-]|x{4}|\*{3}|\.{3}", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LEAST_SCORE = 0.6


def name_score(name: str) -> float:
    """0 to 1: how sensitive a value of this name is."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return min(1.0, sum(NAME_WEIGHTS.get(p, 0.0) for p in set(parts)))


def literal_score(literal: str) -> float:
    """0 to 1: how much a literal looks chosen or generated rather than written as prose."""
    if len(literal) < 6 or " " in literal or PLACEHOLDER.search(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4 + 0.15 * (kinds - 1)) if kinds > 1 else 0.0


def lexemes_of(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    return [(m.lastgroup, m.start(), m.end()) for m in LEXEME.finditer(text, start, end)]


def assigning_lexemes(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Lexemes of a line, and of the next one if the line ends before its value."""
    lexemes = lexemes_of(text, start, end)
    last = len(lexemes)
    while last and text[lexemes[last - 1][1]:lexemes[last - 1][2]] in ("\\", "("):
        last -= 1
    following = NEXT_LINE.match(text, end)
    if not last or lexemes[last - 1][0] != "assign" or not following:
        return lexemes
    value = lexemes_of(text, *following.span(1))
    is_key = len(value) > 1 and value[1][0] == "assign"
    return lexemes if is_key else lexemes[:last] + value


def target_name(text: str, before: list[tuple[str, int, int]]) -> str | None:
    """The name that the lexemes before a sign end in: password, "password" or config["password"]."""
    if len(before) > 3 and [text[a:b] for _, a, b in before[-3::2]] == ["[", "]"]:
        before = before[:-1]
    kind, start, end = before[-1] if before else ("", 0, 0)
    return text[start:end].strip("\"'") if kind in ("name", "string") else None


def assignments(text: str) -> tuple[dict[str, list[tuple[int, int]]], dict[str, set[str]]]:
    """Literals (start, end) by the name they are assigned to, and names by the name they are assigned to."""
    literals: dict[str, list[tuple[int, int]]] = {}
    names: dict[str, set[str]] = {}
    for line in ASSIGNING_LINE.finditer(text):
        lexemes = assigning_lexemes(text, *line.span())
        for at, (kind, _, _) in enumerate(lexemes):
            target = target_name(text, lexemes[max(0, at - 4):at]) if kind == "assign" else None
            if target is None:
                continue
            value = at + 1
            while value < len(lexemes):  # "a" + b + "c"
                part, start, end = lexemes[value]
                follows = lexemes[value + 1][0] if value + 1 < len(lexemes) else ""
                if part == "string":
                    literals.setdefault(target, []).append((start + 1, end - 1))
                elif part == "bare":
                    literals.setdefault(target, []).append((start, end))
                elif part == "name":
                    names.setdefault(target, set()).add(text[start:end])
                    if value == at + 1 and follows not in ("plus", "other"):  # an unquoted setting
                        literals.setdefault(target, []).append((start, end))
                if part not in ("string", "bare", "name") or follows != "plus":
                    break
                value += 2
    return literals, names


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or by way of other names."""
    literals, sources = assignments(text)
    best = {name: name_score(name) for name in {*literals, *sources}}
    waiting = [name for name in sources if best[name] > 0]
    while waiting:  # a name is as sensitive as the most sensitive one that it is assigned to
        target = waiting.pop()
        for source in sources.get(target, ()):
            if best.get(source, 0.0) < best[target]:
                best[source] = best[target]
                waiting.append(source)
    return sorted(("literal", start, end) for name, places in literals.items() for start, end in set(places)
                  if best[name] and best[name] * literal_score(text[start:end]) >= LEAST_SCORE)


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then kind: those of the patterns, and literals beside them."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += outside(assigned_secrets(text), found)
    kinds = [*BASE_KINDS, "literal"]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def scan_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Rows (document, spans), one per document; ``document`` holds all columns of the input.

    A null or empty text has no spans; repeated rows are scanned alike.
    """
    return documents.select(F.struct("*").alias("document"),
                            span_column(F.col(text_column), find_secrets).alias("spans"))


def remove_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret replaced by its kind in brackets."""
    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        kinds = ("kind", "start", "end")
        return pa.array([t if t is None else redact(t, [dict(zip(kinds, s)) for s in find_secrets(t)])
                         for t in texts.to_pylist()], pa.string())

    return documents.withColumn(text_column, clean(F.col(text_column)))
