"""Web pages as WARC archives: a writer that stores equal payloads once, and a
reader that goes on after damage.

Archives are written and read through Spark's own file sources, so they can lie on
any storage, and a repeated or lost task leaves no half-written file.  Each record
is a compressed member of its own."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.session import materialize, ship_package

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
#: Up to so many groups of equal payloads are broadcast (about 60 bytes each); more are joined by shuffle.
BROADCAST_GROUPS = 500_000
RECORDS_PER_FILE = 20_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBER, _VERSION = b"\x1f\x8b\x08", re.compile(rb"WARC/\d\.\d\r?\n")
_ALGORITHMS = frozenset(("md5", "sha1", "sha224", "sha256", "sha384", "sha512"))
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    name = hashlib.sha1(f"{row['id']} {row['url']} {digest}".encode()).hexdigest()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{name[:8]}-{name[8:12]}-5{name[13:16]}-a{name[17:20]}-{name[20:32]}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank"),
        "WARC-Payload-Digest": digest,
        "Page-ID": row["id"],
        "WARC-Profile": _PROFILE if revisit else None,
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(date: str):
    def run(batches):
        for batch in batches:
            members = []
            for row in batch.to_pylist():
                member = gzip.compress(_record(row, date), 6, mtime=0)
                # A member ends with its length; the writer puts the last byte, a zero, between rows.
                members.append((member if member.endswith(b"\0") else member + _EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])
    return run


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record a row below ``path``, which must not exist yet.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    largest id holds the payload and the others refer to it.  Null pages have empty
    payloads; rows with a null id, or that repeat the holder's id, hold their own."""
    ship_package(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    long_enough = F.length("payload") >= LEAST_SHARED
    groups = materialize(
        pages.where(long_enough).groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "holder"), "payload_groups")
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    rows = pages.join(groups, F.when(long_enough, F.sha1("payload")) == F.col("digest"), "left").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("holder"), F.col("holder")).alias("refers_to"))
    (rows.mapInArrow(_members(date), "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the compressed member at ``at`` and where it ends."""
    member, out = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("member is cut off")
        part = data[at:at + 65536]
        out.append(member.decompress(part))
        at += len(part) - len(member.unused_data)
    return b"".join(out), at


def _parse(data: bytes | memoryview, at: int) -> tuple[dict, bytes, int]:
    """Header fields (lower-case names), block and end of the record at ``at``."""
    start = _VERSION.match(data, at)
    if not start:
        raise ValueError("no version line")
    end = re.compile(rb"\r?\n\r?\n").search(data, start.end() - 1)
    if not end:
        raise ValueError("header is cut off")
    lines = bytes(data[start.end():end.start()]).decode("utf-8", "replace").splitlines()
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = head.get("content-length", "")
    if not size.isdigit():
        raise ValueError("no content length")
    stop = end.end() + int(size)
    if bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        raise ValueError("length doesn't lead to the end of the record")
    return head, bytes(data[end.end():stop]), stop + 4


def _digest(named: str) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest in hex, base32 or base64; None if it can't be read."""
    algorithm, _, code = named.rpartition(":")
    algorithm, code = algorithm.lower().replace("-", "") or "sha1", code.rstrip("=")
    if algorithm not in _ALGORITHMS:
        return None
    size = hashlib.new(algorithm).digest_size
    try:
        if len(code) == 2 * size:
            return algorithm, bytes.fromhex(code)
        if len(code) == -(-8 * size // 5):
            return algorithm, base64.b32decode(code + "=" * (-len(code) % 8), casefold=True)
        if len(code) == -(-4 * size // 3):
            return algorithm, base64.b64decode(code + "=" * (-len(code) % 4), b"-_" if re.search("[-_]", code) else None)
    except ValueError:
        pass
    return None


def _checked(head: dict, block: bytes) -> dict:
    """A record's fields; raises ValueError where the payload isn't the one named.
    Digests of unknown algorithms and encodings aren't checked."""
    http, _, payload = block.partition(b"\r\n\r\n")
    named = _digest(head.get("warc-payload-digest", ""))
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    if head.get("warc-type") == "response":
        if named and hashlib.new(named[0], payload).digest() != named[1]:
            raise ValueError("payload digest differs")
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    else:
        digest, length = named[1].hex() if named else None, int(size[1]) if size else None
    return {"kind": head.get("warc-type"), "id": head.get("page-id"), "url": head.get("warc-target-uri"),
            "refers_to": head.get("refers-to-page-id"), "digest": digest, "length": length, "payload": payload}


def _records(content: bytes) -> list[dict]:
    """The records of a member, and gaps between them; raises ValueError if it has none."""
    head, block, end = _parse(content, 0)
    if end == len(content):
        return [_checked(head, block)]
    rows = list(salvage(content))
    if all(row["kind"] == "gap" for row in rows):
        raise ValueError(rows[0]["reason"])
    return rows


def salvage(data: bytes) -> Iterator[dict]:
    """Every record that passes its checks, compressed or plain, in order, and a row
    of kind ``gap`` with the reason for each stretch of bytes between them that
    doesn't.  Empty members count as part of the record before.  Rows from a member
    of several records all have its start and stop."""
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                content, stop = _inflate(view, at)
                if not content:
                    at = stop
                    continue
                found = _records(content)
            else:
                head, block, stop = _parse(view, at)
                found = [_checked(head, block)]
        except (ValueError, zlib.error) as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            later = _VERSION.search(data, at + 1)
            places = [p for p in (data.find(_MEMBER, at + 1), later.start() if later else -1) if p >= 0]
            at = min(places, default=len(data))
            continue
        if gap is not None:
            yield {"kind": "gap", "start": gap, "stop": at, "reason": reason}
            gap = None
        for row in found:
            yield row | {"start": at, "stop": stop}
        at = stop
    if gap is not None:
        yield {"kind": "gap", "start": gap, "stop": at, "reason": reason}


_FIELDS = [("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("reason", pa.string()),
           ("id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
           ("length", pa.int64()), ("payload", pa.binary())]


def _read(with_payload: bool):
    schema = pa.schema(_FIELDS if with_payload else _FIELDS[:-1])

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"file": file})
                    size += len(row.get("payload") or b"") if with_payload else 100
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each record of the archives below ``path``: file, start, stop,
    kind, id, url, refers_to, digest (hex) and length of the full payload, and the
    payload itself.  Damaged stretches are rows of kind ``gap`` with a reason."""
    ship_package(spark)
    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    schema = ", ".join(f"{n} {types[t]}" for n, t in (_FIELDS if with_payload else _FIELDS[:-1]))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read(with_payload), schema)
