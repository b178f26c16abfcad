"""Personal data in texts: anchors found by an Aho-Corasick scan, expanded by local parsers.

One scan over a text reports every at-sign, plus sign, digit, scheme and identifier cue.  Small
parsers then read outwards from the anchor to the ends of the address or number and check it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "credential")
#: Words that announce an account or identity number.
CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "customer id", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?(?: ?[:#=]| is)? ?((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]+(?:[ -][0-9]+)*))(?![A-Za-z0-9])", re.IGNORECASE)
_LOGIN = re.compile(r"[^\s/:@?#]+:[^\s/@?#]+@[^\s/?#]+")
_ZEROS = re.compile(r"[^0-9]")
_LOWER = {c: c + 32 for c in range(65, 91)}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def lowered(text: str) -> str:
    """The text in small letters, each in its old place."""
    low = text.lower()
    return low if len(low) == len(text) else text.translate(_LOWER)  # a few capitals become two characters


def anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for c in "@+0123456789":
        automaton.add_word(c, "0" if c.isdigit() else c)
    automaton.add_word("://", "/")
    for cue in CUES:
        automaton.add_word(cue, "#")
    automaton.make_automaton()
    return automaton


def find(text: str, automaton) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) by start, then by the order of ``KINDS``."""
    out = []
    email = quad = grouped = phone = number = login = 0  # where each parser goes on
    for at, anchor in automaton.iter(lowered(text)):
        if anchor == "0":
            if at >= quad:
                if m := _QUAD.match(text, at):
                    quad = m.end()
                    if all(len(x := p.lstrip("0")) < 4 and int(x or 0) < 256 for p in m.groups()):
                        out.append((at, quad, "ip"))
                else:
                    quad = _DIGITS.match(text, at).end()
            if at >= grouped:
                if m := _GROUPED.match(text, at):
                    grouped = m.end()
                    if 14 <= grouped - at <= 37 and 14 <= len(digits := _ZEROS.sub("", m[0])) <= 19 and luhn(digits):
                        out.append((at, grouped, "card"))
                else:
                    grouped = at + 1
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                out.append((start, email, "email"))
            else:
                email = at + 1
        elif anchor == "+":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 10 <= len(_ZEROS.sub("", m[0])) <= 15:
                    out.append((at, phone, "phone"))
        elif anchor == "/":
            if at >= login and (m := _LOGIN.match(text, at + 1)):
                login = m.end()
                out.append((at + 1, login, "credential"))
        elif at >= number and (m := _NUMBER.match(text, at + 1)) and sum(map(str.isdigit, m[1])) >= 6:
            number = m.end(1)
            out.append((m.start(1), number, "account"))
    out.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: counts by base kind, a digest of the base spans, and all spans.

    A span is written kind:start:end, in code points with the end exclusive.  A null text is empty:
    no spans, and the digest of an empty string.  Every row of ``docs`` gives a row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            counts, digests, spans = [[] for _ in BASE_KINDS], [], []
            for text in batch.column("text"):
                found = find(text.as_py() or "", automaton)
                kinds = [k for _, _, k in found]
                for kind, n in zip(BASE_KINDS, counts, strict=True):
                    n.append(kinds.count(kind))
                base = ",".join(f"{k}:{a}:{b}" for a, b, k in found if k in BASE_KINDS)
                digests.append(sha256(base.encode()).hexdigest())
                spans.append(",".join(f"{k}:{a}:{b}" for a, b, k in found))
            columns = [batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redacted(text: str, automaton) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, done = [], 0
    for start, end, kind in find(text, automaton):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in the column text replaced; null texts stay null."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if (x := t.as_py()) is None else redacted(x, automaton) for t in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(rewrite, docs.schema)
