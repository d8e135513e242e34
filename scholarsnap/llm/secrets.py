"""Secrets in texts: patterns, and encoded keys confirmed by their structure.

Patterns give assignments to password-like names, access key IDs and long hex
strings. Longer base64 and hex strings are decoded besides, and reported only
if the bytes parse: a private key whose nested lengths fill it exactly, or a
signed token whose header names its algorithm. Keys may span lines, with line
ends as they are or escaped, as in JSON and environment files.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPAN = "array<struct<kind: string, start: long, stop: long>>"
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = 32  # characters of the shortest string that is looked into
# Tried at the beginning of a run only, so that long words take no longer.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*+")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{60,}={0,2}")
_ESCAPED = re.compile(r"\\+(?:u00([0-9a-fA-F]{2})|([nrt/]))")
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+(?:u00[0-9a-fA-F]{2}|[nrt/]))*+)-----END \1-----"
)
# Long encoded lines and the one that ends them.
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{32,}+(?:\s|\\+[nrt])++)+[A-Za-z0-9+/_-]+={0,2}")
_LINE = re.compile(r"(?:\\+[nrt])|([A-Za-z0-9+/_-]+={0,2})")
# How a key's first bytes look in base64 and in hex.
_KEY_STARTS = ("M", "b3BlbnNzaC", "30", "6f70656e", "6F70656E")


def _unescaped(text: str) -> str:
    """Escaped line ends as spaces, other escaped characters as they are."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)) if m[1] else "/" if m[2] == "/" else " ", text)


def _decoded(text: str) -> bytes:
    """Bytes of a hex or base64 string; none if it is neither."""
    text = "".join(text.split())
    try:
        if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
            return bytes.fromhex(text)
        text = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _is_private_key(data: bytes) -> bool:
    """PKCS#1, PKCS#8 and SEC 1 keys, and keys in the OpenSSH format."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 64
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:1] != [0x02]:
        return False
    if tags[1:3] == [0x30, 0x04]:
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[1:2] == [0x04] and inner[0][1] == b"\x01" or len(tags) >= 6 and set(tags) == {0x02}


def _key_length(text: str, at: int) -> int:
    """Characters of the key that begins at ``at``, padding left out, by the
    lengths that it states; 0 if none begins there."""
    in_hex = text[at] in "36"

    def number(start: int, stop: int) -> int:
        if in_hex:
            return int.from_bytes(_decoded(text[at + 2 * start : at + 2 * stop]), "big")
        first = start // 3
        part = text[at + 4 * first : at + 4 * -(-stop // 3)].replace("-", "+").replace("_", "/")
        part = base64.b64decode(part + "A" * (-len(part) % 4))
        return int.from_bytes(part[start - 3 * first : stop - 3 * first], "big")

    if number(0, 15) == int.from_bytes(b"openssh-key-v1\0", "big"):
        size = 15
        for _ in range(3):  # cipher, key derivation and its options
            size += 4 + number(size, size + 4)
        keys, size = number(size, size + 4), size + 4
        if not 1 <= keys <= 64:
            return 0
        for _ in range(keys + 1):  # public keys, then the private ones together
            size += 4 + number(size, size + 4)
    elif number(0, 1) == 0x30:
        length = number(1, 2)
        width = length & 0x7F if length & 0x80 else 0
        if width > 4:
            return 0
        size = 2 + width + (number(2, 2 + width) if width else length)
    else:
        return 0
    return 2 * size if in_hex else -(-4 * size // 3)


def _keys_over_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and stop of keys that begin and end with a line."""
    for run in _LINES.finditer(text):
        lines = [m.span(1) for m in _LINE.finditer(text, *run.span()) if m[1]]
        parts = [text[i:j].rstrip("=") for i, j in lines]
        joined, ends = "".join(parts), list(accumulate(map(len, parts)))
        free = 0
        for n, end in enumerate(ends):
            begin = end - len(parts[n])
            if n < free or not joined.startswith(_KEY_STARTS, begin):
                continue
            stop = begin + _key_length(joined, begin)
            last = bisect_left(ends, stop)
            if n < last < len(ends) and ends[last] == stop and _is_private_key(_decoded(joined[begin:stop])):
                yield lines[n][0], lines[last][1]
                free = last + 1


def _is_signed_token(text: str) -> bool:
    try:
        header, claims = (json.loads(_decoded(part) or b"0") for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _long_strings(text: str) -> Iterator[tuple[int, str]]:
    at = 0
    for string in text.split():
        if len(string) >= _LONG:
            at = text.index(string, at)
            yield at, string
            at += len(string)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and stop of all spans, by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(name in lower for name in _NAMES):
            spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    for at, string in _long_strings(text):
        spans += [("hex", at + m.start(), at + m.end()) for m in _HEX.finditer(string)]
        tokens = [m for m in _TOKEN.finditer(string) if _is_signed_token(m[0])]
        spans += [("signed_token", at + m.start(), at + m.end()) for m in tokens]
        keys = [m for m in _ENCODED.finditer(string) if _is_private_key(_decoded(m[0]))]
        spans += [("private_key", at + m.start(), at + m.end()) for m in keys]
    whole = list(_keys_over_lines(text))
    if "-----BEGIN " in text:
        armoured = [m for m in _ARMOUR.finditer(text) if _is_private_key(_decoded(_unescaped(m[2])))]
        inside = [m.span() for m in armoured]
        whole = [k for k in whole if not any(i <= k[0] < j for i, j in inside)] + inside
    if whole:
        spans = [s for s in spans if s[0] != "private_key" or not any(i <= s[1] < j for i, j in whole)]
        spans += [("private_key", i, j) for i, j in whole]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: Column) -> Column:
    """Spans of secrets in a text column, in characters. Null has none; the
    time a text takes grows with its length, also for words of any length."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    @F.arrow_udf(SPAN)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (find_secrets(t.as_py() or "") for t in texts)
            yield pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in row] for row in found], kind)

    return spans(text)
