"""Finding personal data by expanding anchors.

An Aho-Corasick automaton passes over each text once and stops at anchors: at-signs,
plus signs, digits, URL schemes and cue words such as "account" or "iban". At each
anchor a small parser reads outwards and settles the boundaries, then a check accepts or
drops the span:

* ``email``: local part, at-sign, dotted domain;
* ``ip``: four numbers up to 255;
* ``card``: 13 to 19 digits, with single blanks or hyphens between, that pass Luhn's check;
* ``phone``: plus sign and 9 to 15 digits;
* ``url``: a web address that names a user before its host;
* ``account``: the identifier behind a cue word; an IBAN must pass its own check.

Within a kind, spans are the leftmost ones and never overlap. Offsets count code points,
the end is exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
CUES = ("account", "acct", "username", "user id", "login", "password", "passwd", "token", "passport", "ssn")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_URL = re.compile(r"[^\s/@<>\"']+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s<>\"']*)?")
IDENTIFIER = re.compile(r"(?:\s?(?:number|no\.?|id))?\s?[:=#]?\s?[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")
IBAN = re.compile(r"(?:\s?(?:number|no\.?))?\s?[:=#]?\s?([A-Z]{2}[0-9]{2}(?:\s?[A-Z0-9]{4}){2,7}(?:\s?[A-Z0-9]{1,3}\b)?)")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _iban(text: str) -> bool:
    text = text.replace(" ", "").upper()
    return len(text) >= 15 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """Finds the places at which parsers start; its values name the parser."""
    automaton = ahocorasick.Automaton()
    for sign, parser in (("@", "at"), ("+", "plus"), *((d, "digit") for d in "0123456789")):
        automaton.add_word(sign, parser)
    for words, parser in ((SCHEMES, "scheme"), (("iban",), "iban"), (CUES, "cue")):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                automaton.add_word(form, parser)
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in one text, by kind as in ``KINDS``, then start."""
    found: dict[str, list[tuple[int, int]]] = {}
    passed = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended, accepted or not
    last_digit = -2
    plain_end = 0  # where the last word without digits behind a cue ended

    def settle(kind: str, start: int, end: int, accepted: bool) -> None:
        passed[kind] = end
        if accepted:
            found.setdefault(kind, []).append((start, end))

    for at, parser in automaton.iter(text):
        if parser == "digit":
            fresh = at != last_digit + 1
            last_digit = at
            if fresh:  # a run of digits is tried from its first one only: later ones fail or succeed alike
                if at >= passed["ip"] and (m := IP.match(text, at)):
                    settle("ip", at, m.end(), all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")))
                if at >= passed["card"] and (m := DIGITS.match(text, at)):
                    digits = m[0].replace(" ", "").replace("-", "")
                    settle("card", at, m.end(), 13 <= len(digits) <= 19 and _luhn(digits))
        elif parser == "at":
            start = at
            while start > passed["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                settle("email", start, m.end(), True)
        elif parser == "plus":
            if at >= passed["phone"] and (m := PHONE.match(text, at)):
                settle("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif parser == "scheme":
            start = text.rfind(":", 0, at)
            while start > 0 and text[start - 1].isalpha():
                start -= 1
            if start >= passed["url"] and (m := USER_URL.match(text, at + 1)):
                settle("url", start, m.end(), True)
        elif parser == "iban":
            if at >= passed["account"] and (m := IBAN.match(text, at + 1)):
                settle("account", m.start(1), m.end(1), _iban(m[1]))
        # A cue well inside such a word (more than "number" and an identifier before its end) would only find its rest.
        elif at >= passed["account"] and at + 12 >= plain_end and (m := IDENTIFIER.match(text, at + 1)):
            if any(map(str.isdigit, m[1])):
                settle("account", m.start(1), m.end(1), True)
            else:
                plain_end = m.end(1)
    return [(kind, start, end) for kind in KINDS for start, end in found.get(kind, ())]


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): all spans of each document, as (kind, start, end)."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            spans = [find_spans(text, automaton) if text else [] for text in batch.column("text").to_pylist()]
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts by kind, all spans, and a hash of those of the four base kinds."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined("spans").alias("spans"))
