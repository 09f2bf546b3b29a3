"""Spans found in texts: a column of (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])
Span = tuple[str, int, int]
ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_column(text: Column | str, find: Callable[[str], Iterable[Span]]) -> Column:
    """The spans that a function finds in each whole text; a null text has none."""
    @F.arrow_udf(T.ArrayType(SPAN))
    def spans(texts: pa.Array) -> pa.Array:
        found = ([dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py() or "")] for t in texts)
        return pa.array(found, type=ARROW)

    return spans.asNondeterministic()(text)


def outside(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans that share no character with those taken, nor with one another."""
    taken, free = list(taken), []
    for span in found:
        if all(span[2] <= t[1] or t[2] <= span[1] for t in taken):
            taken.append(span)
            free.append(span)
    return free


def written(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as kind:start:end, comma-joined, or only those of some kinds."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: str | None, spans: list) -> str | None:
    """The text with each run of overlapping spans replaced by the kind of its first one."""
    if not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
