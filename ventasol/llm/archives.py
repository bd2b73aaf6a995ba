"""Web archives: WARC records packaged in ZIP files, and a reader that fetches single records by byte range.

Each archive holds ``archive/data.warc.gz`` (one gzip member per record) and ``indexes/index.cdx`` (offset and length
of every record), both stored without further compression. A reader parses the central directory, finds the two
members, and reads any record straight from its place; nothing is extracted.

Pages with equal payloads are written once. The page with the smallest id becomes a ``response`` record, the others
``revisit`` records that refer to it and carry the payload's digest and size but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored
from ventasol.llm.text import chunks
from ventasol.session import checkpoint_root

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
# Compressed bytes of neighbouring records that one read fetches.
SPAN = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    """A record id that holds the page id: the lower half of a UUID, with an upper half of 1, or of 0 for no id."""
    return f"<urn:uuid:{uuid.UUID(int=0 if page is None else 1 << 64 | page & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int | None:
    number = uuid.UUID(record_id[10:-1]).int
    low = number & (1 << 64) - 1
    return None if not number >> 64 else low - (1 << 64) if low >> 63 else low


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit without the payload."""
    body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            + (payload if refers_to is None else b""))
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers, HTTP headers and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return {"warc": warc, "http": fields(http), "payload": payload}


def read_range(uri: str, start: int, size: int | None = None, total: bool = False):
    """``size`` bytes from ``start`` of a file (to its end by default); a negative start counts from the end."""
    system, path = FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        length = file.size()
        at = max(0, length + start) if start < 0 else start
        data = file.read_at(length - at if size is None else size, at)
    return (data, at) if total else data


def members(uri: str) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member of a ZIP file, from its central directory (ZIP64 included)."""
    tail, at = read_range(uri, -(22 + 20 + (1 << 16)), total=True)
    end = tail.rindex(b"PK\5\6")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end - 16] == b"PK\6\7":
        record = struct.unpack_from("<Q", tail, end - 12)[0]
        count, size, start = struct.unpack_from("<QQQ", read_range(uri, record, 56), 32)
    directory, out, here = read_range(uri, start, size), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, here + 20)
        local, = struct.unpack_from("<I", directory, here + 42)
        label = directory[here + 46:here + 46 + name].decode()
        field, stop = here + 46 + name, here + 46 + name + extra
        while field + 4 <= stop:
            kind, length = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # 64-bit values, only for those that don't fit into 32 bits
                wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, field + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            field += 4 + length
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read_range(uri, local + 26, 4))
            out[label] = local + 30 + own_name + own_extra, packed
        here = stop + comment
    return out


def write_archives(pages: DataFrame, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in the shared folder, one per partition.

    Returns their paths. Pages with equal payloads of at least ``least`` bytes are stored once. A null html is an empty
    payload. A repeated task writes an archive of its own; only the archives of finished tasks are listed.
    """
    folder = f"{checkpoint_root(pages.sparkSession)}/corpus/archives-{uuid.uuid4().hex}"
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = pages.where(F.octet_length("html") >= least).select("page_id", F.sha1("html").alias("digest"))
    first = payload.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = stored(payload.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, lines, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        system, path = FileSystem.from_uri(uri)
        with system.open_output_stream(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for part in chunks(batches, "html"):
                    for row in part.to_pylist():
                        pack = zlib.compressobj(1, wbits=31)
                        record = warc_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                        record = pack.compress(record) + pack.flush()
                        data.write(record)
                        lines.append(f"{at} {len(record)}\n")
                        at += len(record)
            archive.writestr(INDEX, "".join(lines))
        yield pa.RecordBatch.from_pydict({"path": [uri], "records": [len(lines)]})

    return stored(pages.join(again, "page_id", "left").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Each archive's index is cut into spans of neighbouring records, which are dealt out and read by byte range.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for part in batches for uri in part.column("path").to_pylist()):
            found = members(uri)
            out = []
            for line in read_range(uri, *found[INDEX]).decode().splitlines():
                at, size = map(int, line.split())
                if out and found[DATA][0] + at - out[-1]["start"] < SPAN:
                    out[-1]["sizes"].append(size)
                else:
                    out.append({"path": uri, "start": found[DATA][0] + at, "sizes": [size]})
            yield pa.RecordBatch.from_pylist(out, _SPAN)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (row for part in batches for row in part.to_pylist()):
            data, at, rows = read_range(span["path"], span["start"], sum(span["sizes"])), 0, []
            for size in span["sizes"]:
                record = parse_record(zlib.decompress(data[at:at + size], wbits=31))
                at, warc = at + size, record["warc"]
                whole = warc["WARC-Type"] == "response"
                rows.append({
                    "page_id": _page_id(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
                    "payload_bytes": int(record["http"]["Content-Length"]),
                    "payload_digest": payload_digest(record["payload"]) if whole else warc["WARC-Payload-Digest"][5:],
                    "record_type": warc["WARC-Type"], "refers_to": None if whole else _page_id(warc["WARC-Refers-To"]),
                    "payload": record["payload"] if whole else None})
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    shuffled = archives.select("path").mapInArrow(spans, "path string, start long, sizes array<long>").repartition("path", "start")
    return shuffled.mapInArrow(records, "page_id long, url string, payload_bytes long, payload_digest string, "
                                        "record_type string, refers_to long, payload binary")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
_SPAN = pa.schema([("path", pa.string()), ("start", pa.int64()), ("sizes", pa.list_(pa.int64()))])
