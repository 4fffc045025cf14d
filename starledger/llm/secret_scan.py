"""Secrets in documents: fixed patterns, also inside URL, Unicode, base64 and compressed layers, however nested."""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Unpacked bytes that are scanned at a time, how many of them the next piece repeats, and packed bytes read at a time.
PIECE, OVERLAP, READ = 16 << 20, 4096, 1 << 16

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: A run of base64; full lines of it may follow each other.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{60,}+(?:\r?\n[A-Za-z0-9+/_-]++)++|[A-Za-z0-9+/_-]{16,}+")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f]")
#: What gzip and zlib data begin with.
PACKED = ("\x1f\x8b\x08", "x\x01", "x^", "x\x9c", "x\xda")
PACKED_START, PACKED_BYTES = re.compile("|".join(map(re.escape, PACKED))), tuple(start.encode("latin-1") for start in PACKED)


def pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns find; of assignments, the whole of name, sign and value."""
    low = text.lower()
    if any(name in low for name in NAMES):
        yield from ((0, m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12)
    if "AKIA" in text:
        yield from ((1, m.start(), m.end()) for m in ACCESS.finditer(text))
    yield from ((2, m.start(), m.end()) for m in HEX.finditer(text))


@dataclass
class Layer:
    """A text, and for each of its characters where that comes from in the document; none for the document itself.

    Decoded bytes stand as one character each.  Secrets are ASCII, so
    characters of several bytes need not be put together.
    """

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origins(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end, in the document, of the characters at these places."""
        return (at, at + 1) if self.starts is None else (self.starts[at], self.ends[at])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Start and end, in the document, of a span of this layer."""
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


def without_escapes(layer: Layer) -> Iterator[Layer]:
    """The layer with every URL and Unicode escape replaced by its character, if it has any."""
    if not any(sign in layer.text for sign in ("%", "\\", "&#")):
        return
    places = [m.span() for m in ESCAPE.finditer(layer.text)]
    if places:
        first, last = np.array(places).T
        starts, ends = layer.origins(np.arange(len(layer.text)))
        ends = ends.copy()
        ends[first] = ends[last - 1]
        inside = np.zeros(len(layer.text) + 1, dtype=np.int32)
        inside[first + 1] += 1
        inside[last] -= 1
        stay = np.cumsum(inside[:-1]) == 0
        code = lambda m: int(m[m.lastindex], 10 if m.lastindex == 6 else 16)
        yield Layer(ESCAPE.sub(lambda m: chr(min(code(m), 0x10FFFF)), layer.text), starts[stay], ends[stay])


def from_base64(layer: Layer) -> Iterator[Layer]:
    """What the layer's runs of base64 hold, where that is text or compressed data."""
    for run in BASE64.finditer(layer.text):
        lines = [m.span() for m in LINE.finditer(layer.text, *run.span())]
        whole = [decoded_lines(layer, lines)]
        yield from filter(None, whole if whole[0] or len(lines) == 1 else (decoded_lines(layer, [line]) for line in lines))


def decoded_lines(layer: Layer, lines: list[tuple[int, int]]) -> Layer | None:
    """The text, or compressed data, that these lines of base64 hold together; else nothing."""
    held = "".join(layer.text[a:b] for a, b in lines)
    held = held[: len(held) - (len(held) % 4 == 1)].replace("-", "+").replace("_", "/")
    data = binascii.a2b_base64(held + "=" * (-len(held) % 4))
    if not data.startswith(PACKED_BYTES):
        try:
            data.decode("utf-8")
        except UnicodeDecodeError:
            return None
        if CONTROL.search(data):
            return None
    at, bits = np.concatenate([np.arange(a, b) for a, b in lines]), 8 * np.arange(len(data))
    return Layer(data.decode("latin-1"), layer.origins(at[bits // 6])[0], layer.origins(at[(bits + 7) // 6])[1])


def inflated(text: str, start: int) -> Iterator[tuple[bytes, int]]:
    """What the compressed data from this place on holds, bit by bit, each with the place up to which it was read."""
    unpack, at, read = zlib.decompressobj(47), start, b""
    while not unpack.eof:
        if not read:
            read = text[at : at + READ].encode("latin-1", "replace")
            at += len(read)
        try:
            part = unpack.decompress(read, PIECE)
        except zlib.error:
            return
        if not part and not read:
            return
        read = unpack.unconsumed_tail
        yield part, at - len(read) - len(unpack.unused_data)


def unpacked(layer: Layer) -> Iterator[Layer]:
    """What the layer's compressed data holds; all of it comes from the whole of that data.

    Very long data comes in pieces that overlap, so memory stays bounded.
    What follows a fault in the data is lost.
    """
    at = 0
    while any(start in layer.text for start in PACKED) and (found := PACKED_START.search(layer.text, at)):
        at = max((end for _, end in inflated(layer.text, found.start())), default=found.start()) or 1
        start, end = layer.origin(found.start(), max(at, found.end()))
        held = bytearray()
        whole = lambda: Layer(held.decode("latin-1"), np.full(len(held), start), np.full(len(held), end))
        for part, _ in inflated(layer.text, found.start()):
            held += part
            if len(held) >= PIECE:
                yield whole()
                held = held[-OVERLAP:]
        yield whole()
        at = max(at, found.end())


def find_secrets(text: str) -> list[dict]:
    """All secrets of a text, in order; see with_secrets.

    A worklist of layers: each is scanned, and what its encoded parts hold
    joins the list, until nothing new turns up.  A layer with the same text from
    the same place as an earlier one is left out, so data that unpacks to
    itself ends the search too.
    """
    fixed = sorted(set(pattern_spans(text)))
    added, pending, seen = set(), [Layer(text)], set()
    while pending:
        layer = pending.pop()
        if layer.starts is not None:
            added.update((kind, *layer.origin(a, b)) for kind, a, b in pattern_spans(layer.text))
        for decode in (without_escapes, from_base64, unpacked):
            for inner in decode(layer):
                if inner.text:
                    known = blake2b(inner.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), inner.origin(0, len(inner.text))
                    if known not in seen:
                        seen.add(known)
                        pending.append(inner)
    spans = [(a, kind, b, True) for kind, a, b in fixed]
    reach = dict.fromkeys(range(len(KINDS)), -1)
    for kind, a, last, is_added in sorted([(k, a, -b, False) for k, a, b in fixed] + [(k, a, -b, True) for k, a, b in added]):
        if is_added and -last > reach[kind]:
            spans.append((a, kind, -last, False))
        reach[kind] = max(reach[kind], -last)
    return [{"start": a, "end": b, "kind": KINDS[kind], "pattern": base} for a, kind, b, base in sorted(spans)]


def with_secrets(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """The documents with a column of secrets: start, end (in code points), kind and pattern of each span.

    Kinds are assign (a value of 12 or more characters given to a password,
    secret, token or API key), access (access key ids) and hex (16 or more hex
    digits).  Spans with pattern true stand openly in the text.  The others were
    found after decoding, and cover the encoded characters that hold them; one
    within another span of its kind is left out.  Null and empty texts have
    none.  A column named like the new one is replaced.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string, pattern: boolean>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(t) if t else [] for t in texts], dtype=object)

    return documents.withColumn(into, scanned(text))
