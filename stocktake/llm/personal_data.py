"""Find personal data by expanding around anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, schemes
and words such as ``account`` that announce an identifier.  A small parser for
each kind then widens the anchor to whole boundaries and checks what it found.
Text without anchors costs no more than that pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import small_batches

# In the order in which spans are returned.
KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
SPANS = "array<struct<kind:string,start:long,end:long>>"

SCHEMES = ("http://", "https://", "ftp://", "mailto:")
ACCOUNT_CUES = ("account", "customer id", "iban", "konto", "passport", "ssn", "tax id", "user id")
SECRET_CUES = ("api key", "api_key", "apikey", "passwd", "password", "secret", "token")

MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NETWORK = re.compile(rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(rb"[0-9]+")
GROUPED_DIGITS = re.compile(rb"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(rb"[^\x00-\x20\"'<>`{|}]+")
ACCOUNT = re.compile(rb"(?![A-Za-z])(?: (?:number|no\.?|nr\.?))?[ \t]*[:=#]?[ \t]*[\"']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})")
SECRET = re.compile(rb"[ \t]*[:=][ \t]*[\"']?([^\s\"',;]{6,})")

Span = tuple[int, int]


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit is the check digit of those before it."""
    values = [digit - 48 for digit in reversed(digits)]
    return (sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])) % 10 == 0


def passes_iban(text: bytes) -> bool:
    """Whether ``text``, without spaces, has the check digits of an international account number."""
    moved = (text[4:] + text[:4]).decode().upper()
    return text[:2].isalpha() and text[2:4].isdigit() and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


class Parsers:
    """Parsers of one text; each takes an anchor's bounds and returns a span that passes its checks.

    Spans of one kind never overlap: the leftmost is tried first, and what it
    covers is used up even if it fails its check.
    """

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.free = dict.fromkeys(KINDS, 0)

    def _taken(self, kind: str, start: int, end: int, sound: bool = True) -> Span | None:
        self.free[kind] = end
        return (start, end) if sound else None

    def email(self, at: int, end: int) -> Span | None:
        before = self.text[self.free["email"]:at]
        start = at - len(before) + len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(self.text, end)
        if start == at or not domain:
            self.free["email"] = end
            return None
        return self._taken("email", start, domain.end())

    def ip(self, at: int, end: int) -> Span | None:
        if at < self.free["ip"]:
            return None
        found = NETWORK.match(self.text, at)
        if not found:
            return self._taken("ip", at, DIGITS.match(self.text, at).end(), False)
        parts = [part.lstrip(b"0") for part in found[0].split(b".")]
        return self._taken("ip", *found.span(), all(len(part) < 4 and int(part or b"0") < 256 for part in parts))

    def card(self, at: int, end: int) -> Span | None:
        if at < self.free["card"]:
            return None
        found = GROUPED_DIGITS.match(self.text, at)
        if not found:
            return None
        digits = found[0].translate(None, b" -")
        return self._taken("card", *found.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))

    def phone(self, at: int, end: int) -> Span | None:
        found = PHONE.match(self.text, at)
        return found and self._taken("phone", *found.span(), 9 <= len(found[0].translate(None, b"+ ().-")) <= 15)

    def url(self, at: int, end: int) -> Span | None:
        """A scheme and what follows it up to white space, without the punctuation of the sentence around."""
        if at < self.free["url"]:
            return None
        found = ADDRESS.match(self.text, end)
        stop = end + len(found[0].rstrip(b".,;:!?)]")) if found else end
        return self._taken("url", at, stop) if stop > end else None

    def account(self, at: int, end: int) -> Span | None:
        """An identifier with at least 6 digits after its cue, or a sound international account number."""
        found = self._after_cue(ACCOUNT, "account", at, end)
        if not found:
            return None
        start, text = found.start(1), found[1]
        grouped = re.match(rb"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})*(?: ?[A-Z0-9]{1,3}\b)?", text)
        if grouped and len(grouped[0]) > 14 and passes_iban(grouped[0].replace(b" ", b"")):
            return self._taken("account", start, start + grouped.end())
        word = re.match(rb"[A-Za-z0-9-]*[0-9](?: ?[0-9]+|-[0-9]+)*", text)
        if not word or sum(word[0].count(digit) for digit in b"0123456789") < 6:
            return None
        return self._taken("account", start, start + word.end())

    def secret(self, at: int, end: int) -> Span | None:
        """What a text assigns to a word such as ``password``."""
        found = self._after_cue(SECRET, "secret", at, end)
        return found and self._taken("secret", *found.span(1))

    def _after_cue(self, pattern: re.Pattern, kind: str, at: int, end: int) -> re.Match | None:
        inside_word = at > 0 and self.text[at - 1:at].isalnum()
        return None if inside_word or at < self.free[kind] else pattern.match(self.text, end)


@cache
def anchors() -> ahocorasick.Automaton:
    """Finds every anchor; its value is the anchor's length and the kinds it may begin."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", (1, ("email",)))
    automaton.add_word("+", (1, ("phone",)))
    for digit in "0123456789":
        automaton.add_word(digit, (1, ("ip", "card")))
    for kind, cues in (("url", SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            automaton.add_word(cue, (len(cue), (kind,)))
    automaton.make_automaton()
    return automaton


def byte_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(place in ``KINDS``, start, end) of all personal data in UTF-8 bytes, sorted."""
    parsers, found = Parsers(text), []
    parse: dict[str, Callable[[int, int], Span | None]] = {kind: getattr(parsers, kind) for kind in KINDS}
    for last, (length, kinds) in anchors().iter(text.lower().decode("latin-1")):
        for kind in kinds:
            span = parse[kind](last + 1 - length, last + 1)
            if span:
                found.append((KINDS.index(kind), *span))
    return sorted(found)


def in_code_points(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """The number of code points before each byte offset."""
    order = np.argsort(offsets, kind="stable")
    data, counts, at, passed = np.frombuffer(text, np.uint8), np.zeros(len(offsets), np.int64), 0, 0
    for place in order:
        to = int(offsets[place])
        passed += int(np.count_nonzero((data[at:to] & 0xC0) != 0x80))
        counts[place], at = passed, to
    return counts


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for each row of ``docs`` (``doc_id``, ``text``).

    Bounds count code points, the end excluded.  Spans are sorted by kind, in
    the order of ``KINDS``, then by start; those of one kind never overlap,
    those of different kinds may.  A null or empty text has none.  Repeated
    rows and null ids each keep their row; other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, kinds, bounds = [0], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                text = text.as_py() or b""
                found = byte_spans(text)
                kinds += [KINDS[kind] for kind, _, _ in found]
                if found:
                    bounds.append(in_code_points(text, np.array([span[1:] for span in found]).ravel()).reshape(-1, 2))
                counts.append(counts[-1] + len(found))
            places = np.concatenate([np.zeros((0, 2), np.int64), *bounds])
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(places[:, 0]), pa.array(places[:, 1])], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``.

    Where spans of several kinds overlap, the first kind names them all.
    Nulls, other columns and repeated rows stay as they are.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                parts, at = [], 0
                for start, end, kind in sorted((start, -end, kind) for kind, start, end in byte_spans(text or b"")):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind]}]".encode()]
                    at = max(at, -end)
                texts.append(text and b"".join([*parts, text[at:]]).decode())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(replace, docs.schema)


def spans_of(*kinds: str) -> Column:
    """The spans of these kinds."""
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone numbers, links, accounts and secrets."""
    base = KINDS[:4]
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id", *(F.size(spans_of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(span_list(spans_of(*base)).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
