"""Find secrets in texts by well-known forms and by what literals are assigned to.

Three patterns find passwords and tokens given by name, access keys, and long
runs of hexadecimal digits.  Beyond those, names and literals are read from
source and configuration syntax (``name = "literal"``, ``name: literal``,
``name => literal``).  A name that is given another name, or a sum of names and
literals, stands for the literals behind it.  A literal counts as a secret if a
name it reaches is sensitive and it looks random enough for that name.

Null and empty texts have no spans.  Spans of different kinds may overlap;
equal spans of one kind appear once.  Repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import add_from_texts

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SEPARATOR = re.compile(r":=|=>|[:=](?![=:/])")
#: A name as it ends before the separator, read backwards.
NAME = re.compile(r"""[ \t]*["'\]]?([A-Za-z0-9_.-]*[A-Za-z_])""")
#: A quoted literal, a name, or a bare value, which may end in padding.
TERM = re.compile(
    r"""[ \t]*+(?:"([^"\n]*)"|'([^'\n]*)'|([A-Za-z_][A-Za-z0-9_.]*+)(?![^\s,;&+)}\]])|([^\s,;&="'()\[\]{}]++(?:==?(?![^\s,;&)}\]]))?))[ \t]*+(\+?)"""
)
#: Parts of names that say how secret their value is.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "privatekey": 3, "accesskey": 3, "auth": 1, "private": 1, "access": 1, "api": 1,
    "encryption": 1, "signing": 1, "master": 1, "key": 1, "bearer": 2, "session": 1, "cookie": 1, "salt": 1,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|<.*>|\$\{?.*|%.*|null|none|true|false|change_?me|example.*|your.*|test|todo|.*placeholder.*)$")
LONGEST_NAME = 200


@lru_cache(4096)
def name_weight(name: str) -> int:
    parts = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower())
    return sum(SENSITIVE.get(p, 0) for p in parts)


def randomness(value: str) -> float:
    """Bits in a value by the frequency of its characters."""
    return -sum(n * math.log2(n / len(value)) for n in Counter(value).values())


def weighed_literals(text: str) -> dict[tuple[int, int], int]:
    """Where the text's literals are, with the greatest weight of any name that each reaches."""
    latest: dict[str, int] = {}
    weights, literals, referred, at = [], [], [], 0
    while sign := SEPARATOR.search(text, at):
        at = sign.end()
        named = NAME.match(text[max(0, sign.start() - LONGEST_NAME) : sign.start()][::-1])
        if not named:
            continue
        own, others = [], set()
        while term := TERM.match(text, at):
            quoted = 1 if term[1] is not None else 2 if term[2] is not None else 0
            if quoted:
                own.append(term.span(quoted))
            elif term[3] is not None and term[3] in latest:
                others.add(latest[term[3]])
            elif not own and not others:  # a bare value, as in configuration files
                own.append(term.span(3 if term[3] is not None else 4))
            at = term.end()
            if not term[5]:
                break
        name = named[1][::-1]
        latest[name] = len(weights)
        weights.append(name_weight(name))
        literals.append(own)
        referred.append(others)
    found: dict[tuple[int, int], int] = {}
    # Assignments refer to earlier ones only, so one pass from the last to the first carries weights all the way.
    for i in range(len(weights) - 1, -1, -1):
        for other in referred[i]:
            weights[other] = max(weights[other], weights[i])
        for span in literals[i]:
            found[span] = max(found.get(span, 0), weights[i])
    return found


def find_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """``(start, end, kind, value)`` by position, then kind; ``value`` is where the secret itself begins."""
    if not text:
        return []
    spans = []
    signs = ":" in text or "=" in text
    if signs:
        spans += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    if signs:
        known = sorted((s[0], s[1]) for s in spans)
        starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        for (start, end), weight in weighed_literals(text).items():
            if weight < 2 or end - start < 8:
                continue
            value = text[start:end]
            if randomness(value) * weight < 60 or " " in value or value.isalpha() or PLACEHOLDER.match(value):
                continue
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                spans.append((start, end, "literal", start))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` without their text, with ``secrets``: the spans in code points, ends exclusive."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.int32())]))

    def find(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([[dict(zip(("start", "end", "kind", "value"), s, strict=True)) for s in find_spans(t)] for t in texts], kind)]

    return add_from_texts(docs, lambda: find, {"secrets": "array<struct<start: int, end: int, kind: string, value: int>>"})


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret's value replaced by ``mark``; texts without secrets stay as they are."""

    def clean(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([without_secrets(t, mark) for t in texts], pa.string())]

    cleaned = add_from_texts(docs, lambda: clean, {"text": "string"}).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_secrets(text: str | None, mark: str) -> str | None:
    kept, at = [], 0
    for start, end in sorted((s[3], s[1]) for s in find_spans(text)):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text
