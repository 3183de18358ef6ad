"""Secrets in texts: fixed formats, and literals assigned to names that promise a secret.

Besides three fixed formats, each text is read as source code or configuration: assignments, arguments,
macros and elements become name-literal pairs, a name that is assigned another name takes over its literal,
and a literal is reported if one of the names it reaches is sensitive and it looks like a real value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Fixed formats: kind, pattern, the group whose length counts, and its least length.
FORMATS = (
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = (*(kind for kind, *_ in FORMATS), "literal")

#: How strongly a part of a name promises a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "apikey": 3, "credential": 3, "credentials": 3,
    "token": 2, "auth": 2, "signature": 1, "private": 1, "access": 1, "api": 1, "encryption": 1, "client": 1, "key": 1,
}

#: Values that stand in for a secret.
PLACEHOLDER = re.compile(r"(?i)change_?me|example|placeholder|redacted|your[_-]|xxx|\*\*\*|<|\$\{|\{\{|%\(|none$|null$|true$|false$")

LEAST_SCORE = 5

#: A declared type and the equals sign after it, as in `: str =`, `: Optional[str] =` or `: str | None =`.
_TYPED = r"""(?::[\x20\t]*+(?:[&*]*+[A-Za-z_.]++(?:\[[^\n=]{0,60}?\]|<[^\n=]{0,60}?>)?\??(?:[\x20\t]*+\|[\x20\t]*+)?)++(?:[\x20\t]++=(?!=)|=(?=["'])))"""

#: A string in quotes of any kind, with escapes, and with the letters that some languages put before it.
_STRING = (
    r"""(?:[fFrRbBuU]{1,2}(?=["']))?(?:\"{3}(?:[^"\\]|\\.|"(?!""))*+"{3}|'{3}(?:[^'\\]|\\.|'(?!''))*+'{3}"""
    r"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)"""
)
_QUOTES = re.compile(r"""[fFrRbBuU]*("{3}|'{3}|["'`])""")
_WORD = r"[A-Za-z_][\w.-]*+"

#: A name, what assigns to it, and a string (maybe joined to a name before it) or a bare value.
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])({_WORD})["']?\]?[\x20\t]*+(?:{_TYPED}|:=|=>|=(?!=)|:(?!:))[\x20\t]*+"""
    rf"""(?:(?:[\w.]++[\x20\t]*+\+[\x20\t]*+)?({_STRING})|([^\s"',;(){{}}\[\]]++))""",
    re.ASCII | re.DOTALL,
)
#: Names in a row with as many strings; a quoted name with its value as the next argument; a macro; an element.
_SEVERAL = re.compile(rf"(?<![\w.,-])(?<!,[\x20\t])({_WORD}(?:,[\x20\t]?{_WORD})++)[\x20\t]*+=[\x20\t]*+({_STRING}(?:,[\x20\t]*+{_STRING})++)", re.ASCII | re.DOTALL)
_ARGUMENT = re.compile(rf"""["']({_WORD})["'],[\x20\t]*+({_STRING})""", re.ASCII | re.DOTALL)
_MACRO = re.compile(rf"#[\x20\t]*+define[\x20\t]++({_WORD})[\x20\t]++({_STRING})", re.ASCII | re.DOTALL)
_ELEMENT = re.compile(rf"<({_WORD})>([^<>\s]++)</\1>", re.ASCII)
_NAME = re.compile(r"[A-Za-z_][\w.-]*", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> int:
    """How strongly a name promises a secret, from its parts (snake, dotted or camel case)."""
    return min(4, sum(map(_part_score, {part.lower() for part in _NAME_PARTS.findall(name)})))


def _part_score(part: str) -> int:
    """The score of a word, or of a telling word that others are written together with, as in DBPWD."""
    return SENSITIVE.get(part) or max((score for word, score in SENSITIVE.items() if score == 3 and part.endswith(word)), default=0)


def literal_score(value: str) -> int:
    """How much a literal looks like a generated or chosen secret rather than prose or a stand-in."""
    if len(value) < 8 or any(map(str.isspace, value)) or PLACEHOLDER.search(value):
        return 0
    classes = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(4, classes + (len(value) >= 16) + (len(set(value)) >= 10)) if classes > 1 else 0


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """Where a string's content lies, without its quotes."""
    quotes = _QUOTES.match(text, start, end)
    return (quotes.end(), end - len(quotes[1])) if quotes else (start, end)


def name_literal_pairs(text: str) -> list[tuple[int, str, tuple[int, int]]]:
    """Every place where a name gets a literal or another name: the place, the name and the value's span, in text order."""
    found = {match.start(1): (match[1], _inside(text, *match.span(match.lastindex))) for match in _ASSIGNMENT.finditer(text)}
    for mark, pattern in (('",', _ARGUMENT), ("',", _ARGUMENT), ("define", _MACRO), ("</", _ELEMENT)):
        if mark in text:
            found |= {match.start(1): (match[1], _inside(text, *match.span(2))) for match in pattern.finditer(text)}
    for match in _SEVERAL.finditer(text) if "," in text and "=" in text else ():
        values = re.finditer(_STRING, match[2], re.DOTALL)
        for name, value in zip(re.finditer(_WORD, match[1], re.ASCII), values):
            begin = match.start(2)
            found[match.start(1) + name.start()] = (name[0], _inside(text, begin + value.start(), begin + value.end()))
    return [(place, *found[place]) for place in sorted(found)]


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    reached: dict[str, tuple[int, int]] = {}
    found = set()
    for _, name, span in name_literal_pairs(text):
        value = text[slice(*span)]
        if value in reached and _NAME.fullmatch(value) and text[span[0] - 1] not in "\"'`":
            span = reached[value]
        reached[name] = span
        promise = name_score(name)
        if promise >= 2 and (score := literal_score(text[slice(*span)])) and promise + score >= LEAST_SCORE:
            found.add(span)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All secrets as (start, end, kind number), ordered by start and then by kind."""
    spans = [
        (match.start(), match.end(), number)
        for number, (_, pattern, group, least) in enumerate(FORMATS)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    if any(mark in text for mark in ("=", ":", "</", "define", '",', "',")):
        known = [span for span in spans]
        spans += [(start, end, len(FORMATS)) for start, end in assigned_secrets(text) if not any(a <= start and end <= b for a, b, _ in known)]
    return sorted(spans, key=lambda span: (span[0], span[2]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text: doc_id and spans, one row for each input row.

    spans holds kind, start and end (code points, end exclusive), ordered by start and then by kind:
    assign, access, hex, literal. A null or empty text has none. Further input columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(text.as_py() or "")] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in text replaced by the mask.

    A null text stays null. n_chars, where docs has it, is the new length of a text that changed.
    """
    schema = docs.schema

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for start, end, _ in find_secrets(text or ""):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            old = batch["text"].to_pylist()
            new = [masked(text) for text in old]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch["text"].type))
            if (at := batch.schema.get_field_index("n_chars")) >= 0:
                sizes = [len(b) if a != b else n for a, b, n in zip(old, new, batch["n_chars"].to_pylist())]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(sizes, batch["n_chars"].type))
            yield batch

    return docs.mapInArrow(run, schema)


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def spans_text(spans: str | Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
