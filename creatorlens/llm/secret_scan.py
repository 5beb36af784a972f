"""Secrets in text: keyword assignments, access keys, hex runs, and keys or
tokens whose encoding is confirmed by decoding it.

A candidate in base64 or hex is reported as a key only when it decodes to a
complete private-key structure: nested lengths that fill each other exactly and
the fields such a key starts with.  A signed token needs a decodable header that
names its algorithm.  Random text of the right alphabet fails both."""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import ship_package

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Where base64 of a structure, or of the text key format, may start.
_SEQUENCE_START = re.compile(r"M[A-I](?=[A-Za-z0-9+/]{30})")
_TEXT_KEY_START = re.compile(r"b3BlbnNzaC1rZXktdjEA(?=[A-Za-z0-9+/]{30})")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
#: Between the lines of a key: breaks, also escaped ones as in JSON, with indentation and the quotes of a string a line.
_BREAK = re.compile(r"""(?:[\x20\t"',]*(?:[\r\n]|\\+[rn]))+[\x20\t"',]*""")
_PADDING = re.compile("={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9a-f]{2}){30,}(?![0-9A-Fa-f])", re.I | re.A)

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("private_key", "signed_token")


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the encoded element at ``at``."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one whole private key: a sequence of a small version
    number and key fields that fill it exactly, or the text key format."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    fields, at = [], outer[1]
    while at < outer[2]:
        field = _element(data, at)
        if not field:
            return False
        fields.append((field[0], data[field[1]:field[2]]))
        at = field[2]
    if len(fields) < 3 or fields[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in fields[1:]]
    wrapped = tags[:2] == [0x30, 0x04] and fields[1][1][:1] == b"\x06"
    return wrapped or tags[0] == 0x04 or len(tags) >= 5 and set(tags) == {2}


def is_signed_token(text: str) -> bool:
    """Whether a dotted token's first part is a JSON header naming an algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, binascii.Error):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(body: str) -> bytes:
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


class _Encoded:
    """The base64 characters from a place in a text on, joined over line breaks.  They are
    gathered once for all keys that may start in them, and decoded only where asked."""

    def __init__(self, text: str, start: int):
        parts, self.offsets, self.places, size = [], [], [], 0
        self.end = start
        while part := _BASE64.match(text, start):
            parts.append(part[0])
            self.offsets.append(size)
            self.places.append(start)
            size, self.end = size + len(part[0]), part.end()
            pause = _BREAK.match(text, self.end)
            start = pause.end() if pause else self.end
        self.body = "".join(parts)

    def offset(self, place: int) -> int:
        """Where the character at a place in the text stands among the joined ones."""
        line = bisect_right(self.places, place) - 1
        return self.offsets[line] + place - self.places[line]

    def place(self, offset: int) -> int:
        """The end in the text of the first ``offset`` joined characters."""
        line = bisect_left(self.offsets, offset) - 1
        return self.places[line] + offset - self.offsets[line]

    def read(self, start: int, at: int, size: int) -> bytes:
        """Bytes ``at`` to ``at + size`` of what is encoded from offset ``start`` on."""
        skip = at % 3
        return _decoded(self.body[start + at // 3 * 4:start - (at + size) // -3 * 4])[skip:skip + size]


def _sequence_size(read: Callable[[int, int], bytes], most: int) -> int:
    """Bytes of the structure that ``read(at, size)`` gives parts of; 0 if it is no private key
    or longer than ``most``.  Only the heads of its fields are read."""
    def element(at: int) -> tuple[int, int, int]:
        head = read(at, 6)
        size = head[1] & 0x7F if len(head) > 1 and head[1] & 0x80 else 0
        if len(head) < 2 + size or size > 4 or head[1] == 0x80:
            return 0, at, most + 1
        return head[0], at + 2 + size, at + 2 + size + (int.from_bytes(head[2:2 + size], "big") if size else head[1])

    _, at, whole = element(0)
    if whole > most or read(at, 3) not in (b"\2\1\0", b"\2\1\1"):
        return 0
    at, first = at + 3, 0
    while at < whole:
        tag, _, at = element(at)
        first = first or tag
        if first not in (0x02, 0x04, 0x30) or first == 0x02 != tag:
            return 0
    return whole if at == whole else 0


def _text_key_size(read: Callable[[int, int], bytes], most: int) -> int:
    """Bytes of a key in the text format; 0 if it is cut off."""
    def number():
        return int.from_bytes(read(at, 4), "big")

    at = 15
    for _ in range(3):  # names of the methods and their options
        at += 4 + number()
    parts, at = number() + 1, at + 4  # the public keys and the private part
    while parts and at < most:
        parts, at = parts - 1, at + 4 + number()
    return 0 if parts or at > most else at


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64.  Its decoded length says where it
    ends, whatever follows it."""
    for pattern, measure in ((_SEQUENCE_START, _sequence_size), (_TEXT_KEY_START, _text_key_size)):
        done, encoded = 0, None
        for start in (m.start() for m in pattern.finditer(text)):
            if start < done:
                continue
            if encoded is None or start >= encoded.end:
                encoded = _Encoded(text, start)
            first = encoded.offset(start)
            size = measure(partial(encoded.read, first), (len(encoded.body) - first) * 3 // 4)
            last = first - 4 * size // -3
            if size and is_private_key(_decoded(encoded.body[first:last])):
                done = _PADDING.match(text, encoded.place(last)).end()
                yield start, done
            elif pattern is _TEXT_KEY_START:  # a key that is cut off takes all that follows it
                done = _PADDING.match(text, encoded.end).end()
                yield start, done


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret value) of every secret, by start
    and then kind; positions count code points."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    found += [(start, end, "private_key", start) for start, end in _base64_keys(text)]
    found += [(m.start(), m.end(), "private_key", m.start()) for m in _HEX_KEY.finditer(text)
              if is_private_key(bytes.fromhex(m[0]))]
    found += [(m.start(), m.end(), "signed_token", m.start()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask_secrets(text: str, mask: str = "[removed]") -> str:
    """The text with every secret value replaced by ``mask``."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, end, _, value in find_secrets(text)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _scan(batches):
    for batch in batches:
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k, _ in find_secrets(text or "")]
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, _SPANS)], ["id", "spans"])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and its secrets as an array of (start, end, kind).

    One row comes out for each that goes in, repeated ids included.  Null and
    empty texts have no secrets.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"id {kind}, spans array<struct<start: long, end: long, kind: string>>"
    ).withColumnRenamed("id", id_col)


def _mask(batches):
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [text if text is None else mask_secrets(text) for text in batch.column(at).to_pylist()]
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def remove_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret value in the text masked.
    Null texts stay null."""
    ship_package(docs.sparkSession)
    plain = docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(docs.columns) if c != text_col}) \
        .withColumnRenamed(text_col, "text")
    return plain.mapInArrow(_mask, plain.schema).toDF(*docs.columns)


def listed(spans, kinds=KINDS):
    """Spans of some kinds as text: kind:start:end, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
