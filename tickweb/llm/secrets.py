"""Secret scan: credentials written in texts, confirmed by their structure where they have one.

Three plain patterns find assigned secrets, access keys and long hexadecimal strings. Beside them,
candidates in base64 or hexadecimal are decoded and read: a private key must parse as nested DER
values whose lengths fit into each other (or as the length-prefixed fields of an OpenSSH key), and
a signed token must have a JSON header that names its algorithm. Only those that parse are reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# What may stand between two lines of a key: white space, line breaks written as \n in JSON and source code,
# and the quotes between strings that are put together.
BREAK = r"""(?:\s|\\+[nrt]?|["'][\s+,]*["'])"""
BREAKS = re.compile(f"{BREAK}+")
PEM = re.compile(rf"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=]|{BREAK})++)-----END \1-----")
LINE = re.compile(rf"{BREAK}*+([A-Za-z0-9+/]+)")
# DER sequences start with 0x30: 'M' in base64. OpenSSH keys start with their name.
BARE_BASE64 = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}={0,2}")
HEX_DER = re.compile(r"30[0-9A-Fa-f]{62,}")
# The first part of a signed token, and the end of the two others. Only whole parts are tried, so long ones are read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+())")
HEADER = re.compile(r"e[wy][A-Za-z0-9_-]{8,}")
OPENSSH = b"openssh-key-v1\0"

Span = tuple[int, int, str]


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) values that fill ``data``, or None if their lengths don't fit it."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        values.append((tag, data[at:at + length]))
        at += length
    return values


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a PKCS#1, PKCS#8, encrypted PKCS#8, EC or OpenSSH private key."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30 or not (inner := der_values(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    integers, sequence, octets = 0x02, 0x30, 0x04
    if tags == [sequence, octets]:  # encrypted: the algorithm, then the key
        algorithm = der_values(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[0] != integers or len(inner[0][1]) != 1:  # all others begin with a version
        return False
    if tags[:3] == [integers, sequence, octets]:
        algorithm = der_values(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) >= 6 and set(tags) == {integers} or tags[:2] == [integers, octets] and len(tags) > 2


def key_size(data: bytearray) -> Iterator[int | None]:
    """Bytes of the key that ``data`` begins, 0 if it begins none.

    Yields None while that takes more of it to tell, and goes on where it stopped once ``data`` has grown.
    """
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for fields in (3, 2):  # cipher, key derivation and its options; the public key and the private part
            for _ in range(fields):
                while at + 4 > len(data):
                    yield None
                at += 4 + int.from_bytes(data[at:at + 4], "big")
            if fields == 3:
                while at + 4 > len(data):
                    yield None
                if int.from_bytes(data[at:at + 4], "big") != 1:  # the number of keys
                    yield 0
                at += 4
        yield at
    length, size = data[1], data[1] & 0x7F
    if length < 0x80:
        yield 2 + length
    yield 2 + size + int.from_bytes(data[2:2 + size], "big") if 1 <= size <= 4 and data[2 + size] in (0x02, 0x30) else 0


def wrapped_key(text: str, start: int) -> int | None:
    """End of the private key that begins at ``start`` and runs over several lines; its own lengths say where it ends."""
    data, rest, count, needed, at, sizes = bytearray(), "", 0, None, start, None
    while needed is None or count < needed:
        line = LINE.match(text, at)
        if not line:
            return None
        rest += line[1]
        count, at = count + len(line[1]), line.end()
        whole = len(rest) & ~3
        data += base64.b64decode(rest[:whole])
        rest = rest[whole:]
        if needed is None:
            sizes = sizes or key_size(data)
            size = next(sizes)
            if size is not None:
                needed = -(-size * 4 // 3)
                if not size or needed > len(text) - start:
                    return None
    if count != needed or not is_private_key(bytes(data) + (decoded(rest) or b"")):
        return None
    return at + len(re.compile("={0,2}").match(text, at)[0])


def decoded(text: str, urlsafe: bool = False) -> bytes | None:
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if urlsafe else None, validate=True)
    except binascii.Error:
        return None


def is_token_header(part: str) -> bool:
    """Whether the first part of a token is a JSON object that names a signing algorithm."""
    try:
        header = json.loads(decoded(part, urlsafe=True) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def signed_tokens(text: str) -> Iterator[Span]:
    end = 0
    for part in SIGNED.finditer(text):
        header = HEADER.search(text, part.start(), part.end())
        if header and header.start() >= end and is_token_header(header[0]):
            end = part.end(1)
            yield header.start(), end, "token"


def patterned(text: str) -> list[Span]:
    """Spans of the three plain patterns."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def confirmed(text: str) -> list[Span]:
    """Spans of private keys and signed tokens that parse."""
    spans = []
    if "-----BEGIN " in text:
        spans += [(m.start(), m.end(), "key") for m in PEM.finditer(text) if is_private_key(decoded(BREAKS.sub("", m[2])) or b"")]
    inside = lambda at: any(a <= at < b for a, b, _ in spans)
    for m in BARE_BASE64.finditer(text):
        if inside(m.start()):
            continue
        if end := wrapped_key(text, m.start()):
            spans.append((m.start(), end, "key"))
        elif is_private_key(decoded(m.group()) or b""):
            spans.append((m.start(), m.end(), "key"))
    for m in HEX_DER.finditer(text):
        digits = m.group()
        if is_private_key(bytes.fromhex(digits[:len(digits) & ~1])):
            spans.append((m.start(), m.end(), "key"))
    return spans + list(signed_tokens(text))


def find_secrets(text: str | None) -> list[Span]:
    """All spans (start, end, kind) in code points, by start, then kind."""
    if not text:
        return []
    return sorted(patterned(text) + confirmed(text), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [find_secrets(t) for t in texts]
        yield pd.DataFrame({
            "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found],
            "redacted": [redact(t, spans) if spans else None for t, spans in zip(texts, found)]})


def scan_secrets(text: str | Column) -> Column:
    """A column ``struct<spans, redacted>`` of the secrets in a text column.

    ``spans`` lists start, end (exclusive) and kind, in code points, ordered by start and kind; it is
    empty for null, empty and clean texts. ``redacted`` is the text without them, null if it has none.
    """
    scan = F.pandas_udf(scan_batches, "spans array<struct<start: int, end: int, kind: string>>, redacted string")
    return scan(F.col(text) if isinstance(text, str) else text)


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def report_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` of every row of ``docs``; each row stands for itself, repeated or not."""
    return docs.select(id_col, scan_secrets(text_col).alias("found")).select(id_col, "found.spans")


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts redacted; all rows and columns stay."""
    return docs.withColumn(text_col, F.coalesce(scan_secrets(text_col)["redacted"], F.col(text_col)))
