"""WARC archives: write pages as compressed records with revisits, and read archives that may be damaged.

The reader checks every record (gzip checksum, version line, lengths, payload digest). After a failed check
it searches for the next gzip member or version line that starts a valid record, goes on from there, and
reports the bytes between as a gap, so one bad stretch costs only the records in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.arrow import Rows
from demandcast.llm.stores import Stretch, create
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

_GZIP, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
_CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)
_RECORDS_ARROW = pa.schema(
    [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
     ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
     ("payload", pa.binary()), ("problem", pa.string())]
)


class Damaged(ValueError):
    """A stretch of an archive that holds no valid record."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": _PROFILE if refers_to else None,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _END


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _plain_record(read, at: int) -> tuple[bytes, int]:
    """The uncompressed record at a position, and its end."""
    head = read(at, _CHUNK)
    split = head.find(_END)
    if not head.startswith(_VERSION) or split < 0:
        raise Damaged("no version line")
    length = _fields(head[:split]).get("content-length", "")
    if not length.isdigit():
        raise Damaged("no content length")
    end = at + split + 4 + int(length) + 4
    return read(at, end - at), end


def _member(read, at: int) -> tuple[bytes, int]:
    """The unpacked gzip member at a position, and its end."""
    unpack, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            chunk = read(end, _CHUNK)
            if not chunk:
                raise Damaged("member is cut off")
            parts.append(unpack.decompress(chunk))
            end += len(chunk)
            if parts and not parts[0].startswith(_VERSION[: len(parts[0])]):
                raise Damaged("member is no record")
    except zlib.error as e:
        raise Damaged(f"bad gzip member: {str(e)[:80]}") from e
    return b"".join(parts), end - len(unpack.unused_data)


def _parse(raw: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Fields, payload length and payload (None for a revisit) of a whole record, checked."""
    head, split, rest = raw.partition(_END)
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not head.startswith(_VERSION) or not split or not length.isdigit():
        raise Damaged("no record header")
    block = rest[: int(length)]
    if len(block) < int(length) or rest[int(length) :] != _END:
        raise Damaged("record length does not fit")
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, split, payload = block.partition(_END)
        if fields.get("warc-type") == "revisit":
            stated = _fields(http).get("content-length", "")
            return fields, int(stated) if stated.isdigit() else 0, None
    digest = fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and fields.get("warc-type") == "response" and digest[5:] != payload_digest(payload):
        raise Damaged("payload digest differs")
    return fields, len(payload), payload


def _next_start(read, at: int) -> int:
    """The next position from ``at`` on with a gzip or version mark; -1 if there is none."""
    keep = len(_VERSION) - 1
    while chunk := read(at, _CHUNK):
        found = re.search(re.escape(_GZIP) + b"|" + re.escape(_VERSION), chunk)
        if found:
            return at + found.start()
        if len(chunk) <= keep:
            break
        at += len(chunk) - keep
    return -1


def salvage(read, size: int) -> Iterator[tuple]:
    """(offset, end, fields, payload length, payload, problem) of all records and gaps of an archive.

    ``read(at, length)`` gives bytes of it. A gap has a problem and no fields; together, records and gaps
    cover every byte. An empty archive has neither.
    """
    at, gap, problem = 0, None, ""
    while 0 <= at < size:
        try:
            mark = read(at, len(_GZIP))
            raw, end = _member(read, at) if mark == _GZIP else _plain_record(read, at)
            fields, length, payload = _parse(raw)
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            at = _next_start(read, at + 1)
            continue
        if gap is not None:
            yield gap, at, None, None, None, problem
            gap = None
        yield at, end, fields, length, payload, None
        at = end
    if gap is not None:
        yield gap, size, None, None, None, problem


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0, file_bytes: int = 256 << 20) -> list[str]:
    """Write a record for every row of ``pages`` (``page_id, url, html``); returns the paths of the archives.

    Of payloads that are equal and have at least ``min_revisit_bytes`` bytes, the one with the smallest
    ``page_id`` is a response and the others refer to it; of rows that share this id one is the response.
    Null html is an empty payload. Record ids are ``urn:page:<page_id>:<sha1>:<copy>``; copies are rows that share
    both id and payload.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        # A name for the page that is never null, so that join and numbering share one shuffle.
        "*", F.sha1("payload").alias("sha1"), F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    )
    # Which page shows a payload first is settled without the payloads, so that a common one is no hot key.
    shown = keyed.where(F.length("payload") >= min_revisit_bytes).select("sha1", "page", "page_id").distinct()
    shown = materialise(shown, fresh_folder(spark, "payload-pages"))
    firsts = (
        shown.groupBy("sha1").agg(F.count("*").alias("n"), F.min(F.struct(F.col("page_id").isNull(), "page_id", "page")).alias("first"))
        .where("n > 1").select("sha1", F.col("first.page").alias("first_page"))
    )
    later = shown.join(firsts, "sha1").where("page != first_page").select("sha1", "page", "first_page")
    same_page = Window.partitionBy("sha1", "page").orderBy("url")
    rows = keyed.join(later, ["sha1", "page"], "left").withColumn("copy", F.row_number().over(same_page) - 1)
    name = lambda page, copy: F.concat_ws(":", F.lit("urn:page"), page, "sha1", copy)
    repeated = F.col("first_page").isNotNull() | ((F.col("copy") > 0) & (F.length("payload") >= min_revisit_bytes))
    refers = F.when(repeated, name(F.coalesce("first_page", "page"), F.lit("0")))

    def write(batches) -> Iterator[pa.RecordBatch]:
        stream, paths, written = None, [], 0
        for batch in batches:
            for record_id, url, refers_to, raw in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                if stream is None or written >= file_bytes:
                    if stream is not None:
                        stream.close()
                    stream, path = create(folder, ".warc.gz")
                    paths.append(path)
                    written = 0
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = pack.compress(record(record_id, url, raw.as_py(), refers_to, date)) + pack.flush()
                stream.write(member)
                written += len(member)
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": paths})

    written = rows.select(name(F.col("page"), F.col("copy")).alias("record_id"), "url", refers.alias("refers_to"), "payload").mapInArrow(write, "path string")
    return [r["path"] for r in written.collect()]


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All records and gaps of archives, as ``RECORDS``; one task reads an archive.

    A gap has a ``problem``, its ``offset`` and ``length`` in bytes, and no record fields. ``payload_bytes``
    and ``payload_digest`` are those of the full payload, for revisits as their header states them.
    """

    def plain(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    def read(batches) -> Iterator[pa.RecordBatch]:
        out = Rows(_RECORDS_ARROW)
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            archive = Stretch(path)
            for at, end, fields, length, payload, problem in salvage(archive.read, archive.size):
                f = fields or {}
                digest = f.get("warc-payload-digest")
                out.add((path, at, end - at, f.get("warc-type"), plain(f.get("warc-record-id")), f.get("warc-target-uri"),
                         plain(f.get("warc-refers-to")), digest and digest.removeprefix("sha1:"), length, payload, problem), len(payload or b""))
                if out.full():
                    yield from out.take()
            archive.close()
        yield from out.take()

    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths))).mapInArrow(read, RECORDS)
