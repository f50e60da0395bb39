"""Secrets in texts: pattern matches, and key material confirmed by its structure.

Patterns find assignments of passwords and tokens, access key ids and long
hexadecimal runs.  Private keys and signed tokens look like any base64 or
hexadecimal text, so candidates are decoded and reported only if the bytes
parse: nested DER lengths that add up, an OpenSSH key container, or a token
header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
from collections.abc import Iterator
import hashlib
import json
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyflow.llm.tables import table

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGNED = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.([\w-]+)\.[\w-]*", re.ASCII)
_ARMOUR = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[^-]++|-(?!----))+)-----END [A-Z ]*PRIVATE KEY-----")
# Header lines of armoured keys; line breaks may have become spaces, so the two common ones end with their value.
_ENCRYPTION = re.compile(r"(?:Proc-Type|DEK-Info):\s*[\w-]+,\s*\w+", re.ASCII)
_HEADER = re.compile(r"^[ \t]*[A-Za-z][\w-]*:.*$", re.ASCII | re.MULTILINE)
# A DER sequence in base64 begins with M, in hexadecimal with 30; an OpenSSH container with its name.
# In strings of JSON or of the environment a key may follow an escaped line break.
_BASE64 = re.compile(r"(?:(?<![\w+/-])|(?<=\\[nrt]))(?:M|b3BlbnNzaC1rZXktdjE)(?=[\w+/\\-]{30})", re.ASCII)
_LINE = re.compile(r"(?:\s|\\+[nrt])*+((?:[\w+/-]++|\\+(?:/|u002[BbFf]))++)", re.ASCII)
_PADDING = re.compile(r"(?:=|\\+u003[Dd]){0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}")

#: Kinds of spans in the order in which equal starts are listed; the first three come from patterns alone.
KINDS = ["assign", "access", "hex", "signed", "key"]
_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def _unescaped(text: str) -> str:
    """Text from inside a string literal, with line breaks and signs as they were before."""
    if "\\" not in text:
        return text
    text = re.sub(r"\\+u([0-9A-Fa-f]{4})", lambda m: chr(int(m[1], 16)), text)
    return re.sub(r"\\+[nrt]", "\n", text).replace("\\", "")


def _decoded(text: str) -> bytes:
    """The bytes of base64 text in either alphabet, padded or not; nothing if it isn't base64."""
    plain = re.sub(r"\s+", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The DER elements that fill ``data`` exactly, or None if their lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width]), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: DER (version, then key parts) or an OpenSSH container."""
    if data.startswith(_OPENSSH):
        at, fields = len(_OPENSSH), 0
        while fields < 3 and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at:at + 4]), fields + 1
        return fields == 3 and at + 4 <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if len(inner) < 2 or tags[0] != _INTEGER or len(inner[0][1]) != 1:
        return (len(inner) == 2 and tags == [_SEQUENCE, _OCTETS] and  # encrypted key: algorithm, data
                (_elements(inner[0][1]) or [(0, b"")])[0][0] == 0x06)
    return (tags[1] == _OCTETS                                   # elliptic curve
            or tags[1:3] == [_SEQUENCE, _OCTETS]                 # algorithm, wrapped key
            or len(tags) >= 6 and set(tags[:6]) == {_INTEGER})   # RSA or DSA numbers


def is_armoured_key(body: str) -> bool:
    """Whether the text between the BEGIN and END marks is a private key, with or without header lines."""
    body = _unescaped(body)
    data = _decoded(_HEADER.sub("", _ENCRYPTION.sub("", body)))
    # What such a header announces is encrypted as a whole, so nothing inside can be parsed.
    return is_private_key(data) or bool(data) and _ENCRYPTION.search(body) is not None


def _container_size(data: bytes) -> int:
    """The size of a DER sequence or an OpenSSH container, or as much of it as its first bytes tell; 0 for others."""
    if data.startswith(_OPENSSH):
        at, field, fields = len(_OPENSSH), 0, 4  # cipher, derivation, its options, number of public keys
        while field < fields:
            if at + 4 > len(data):
                return at + 4
            value = int.from_bytes(data[at:at + 4])
            at, fields = (at + 4, fields + value + 1) if field == 3 else (at + 4 + value, fields)
            field += 1
        return at
    if len(data) < 6 or data[0] != _SEQUENCE:
        return 0
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    return 2 + width + (int.from_bytes(data[2:2 + width]) if width else data[1]) if width <= 4 else 0


def _bare_key_end(text: str, start: int) -> int | None:
    """Where the base64 key that begins at ``start`` ends, be it wrapped over lines; None if it is no key."""
    plain, at, needed, first = "", start, 0, None
    while line := _LINE.match(text, at):
        plain, at = plain + _unescaped(line[1]), line.end()
        first = first or (plain, at)
        if len(plain) < needed:
            continue
        data = _decoded(plain[:len(plain) - (len(plain) % 4 == 1)])
        needed = -(-_container_size(data) * 4 // 3)
        if len(plain) == needed and is_private_key(data):
            return _PADDING.match(text, at).end()
        if len(plain) >= needed or needed > len(text) - start:
            break
    # An OpenSSH container that was cut off is still known by its beginning.
    return _PADDING.match(text, first[1]).end() if first and is_private_key(_decoded(first[0])) else None


def _key_spans(text: str) -> list[tuple[int, int]]:
    """Spans of armoured private keys, and of bare ones in base64 outside of them."""
    armoured = [m.span() for m in _ARMOUR.finditer(text) if is_armoured_key(m[1])]
    bare, at = [], 0
    for start, end in [*armoured, (len(text), len(text))]:
        for m in _BASE64.finditer(text, at, start):
            if m.start() >= at and (stop := _bare_key_end(text, m.start())):
                bare.append((m.start(), stop))
                at = stop
        at = end
    return armoured + bare


def is_signed_header(text: str) -> bool:
    """Whether base64 text is the header of a signed token: a JSON object that names its algorithm."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets in a whole text, in code points, by start and kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    found += [(*m.span(), "signed") for m in _SIGNED.finditer(text) if is_signed_header(m[1])]
    found += [(*span, "key") for span in _key_spans(text)]
    found += [(*m.span(), "key") for m in _HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row, with an array of ``(start, end, kind)``.

    Null and empty texts have no spans.  Spans of different kinds may overlap.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def redact(text: str, mark: str = "<secret>") -> str:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    end = -1
    for start, stop, _ in find_secrets(text):
        if start >= end:
            if end >= 0:
                parts.append(mark)
                at = end
            parts.append(text[at:start])
        end = max(end, stop)
    return "".join([*parts, mark, text[end:]]) if end >= 0 else text


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Column form of :func:`redact`; null texts stay null."""
    return texts.map(redact, na_action="ignore")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = scan_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), *(count(kind).alias(f"n_{kind}") for kind in KINDS[3:]))
