"""WARC archives: a writer with one gzip member per record, and a splittable reader.

The reader cuts large archives into byte ranges. A task looks in its range for
gzip's magic bytes, takes a place for a record only if the member there decodes
to a WARC header, and owns every record that starts inside its range; the last
one may end beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                      ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, record_id: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Adds `refers_to`: of rows with equal payloads of at least min_bytes, all but that with the largest id refer to it.

    Rows that repeat id and payload are all responses. A row without an id refers
    to an equal one that has an id, if there is any. Equal payloads are
    counted before they are shuffled, so a payload that fills a third of the
    table is no hot group; the join back can be split.
    """
    key = F.sha1(F.col(payload))
    groups = (pages.where(F.octet_length(payload) >= min_bytes).groupBy(key.alias("_digest"))
              .agg(F.max(record_id).alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    joined = pages.withColumn("_digest", key).join(groups, "_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("_last").eqNullSafe(F.col(record_id)), F.col("_last"))).drop("_digest", "_last")


def _record(record_id: str, refers_to: str | None, uri: str | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + quote(uri, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> list[str]:
    """Writes records (record_id, refers_to, target_uri, payload; all strings, payload binary) and returns the archives' paths.

    The folder must be shared by all executors. Each task attempt writes a file
    of its own, and only the files of attempts that succeeded are returned, so
    a lost executor leaves no record out and none twice. A null payload is
    written as an empty one.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(n) for n in ("record_id", "refers_to", "target_uri", "payload"))):
                    record_id, refers_to, uri, payload = (x.as_py() for x in row)
                    size += out.write(_record(record_id, refers_to, uri, payload or b"")) or 0
        yield pa.RecordBatch.from_pydict({"path": [path]})

    chosen = records.select("record_id", "refers_to", "target_uri", "payload")
    return [row.path for row in chosen.mapInArrow(write, "path string").collect()]


class _Window:
    """A file read in steps, seen from a start that moves on."""

    def __init__(self, file, start: int):
        self.file, self.start, self.held = file, start, b""

    def more(self) -> bool:
        self.file.seek(self.start + len(self.held))
        read = self.file.read(_READ)
        self.held += read
        return bool(read)

    def drop(self, n: int) -> None:
        self.start, self.held = self.start + n, self.held[n:]


def _member(window: _Window, header_only: bool = False) -> tuple[bytes, int] | None:
    """The content of the gzip member at the window's start and its packed length; None if there is none."""
    unpack, parts, seen = zlib.decompressobj(31), [], 0
    while True:
        if seen == len(window.held) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.held[seen:], 64 if header_only else 0))
        except zlib.error:
            return None
        seen = len(window.held)
        if header_only and sum(map(len, parts)) >= 5:
            return b"".join(parts), 0
        if unpack.eof:
            return b"".join(parts), seen - len(unpack.unused_data)


def _parse(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    out = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
           "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None, "payload": block}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, out["payload"] = block.partition(b"\r\n\r\n")
        sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        out["payload_bytes"] = int(sizes[0]) if sizes else len(out["payload"])
    if out["record_type"] == "revisit":
        out["payload"] = None
    else:
        out |= {"payload_bytes": len(out["payload"]), "payload_digest": digest(out["payload"])}
    return out


def records_in_range(file, start: int, end: int) -> Iterator[dict]:
    """The records whose first byte lies in [start, end) of an open archive."""
    window, synced = _Window(file, start), False
    while window.start < end:
        if not synced:
            at = window.held.find(_MAGIC)
            if at < 0:
                window.drop(max(0, len(window.held) - 2))
                if not window.more():
                    return
                continue
            window.drop(at)
            if window.start >= end:
                return
            found = _member(window, header_only=True)
            if not found or not found[0].startswith(b"WARC/"):
                window.drop(1)
                continue
        found = _member(window)
        if not found or not found[0].startswith(b"WARC/"):
            if not window.held:
                return
            window.drop(1)
            synced = False
            continue
        window.drop(found[1])
        synced = True
        yield _parse(found[0])


def read_warc(spark: SparkSession, paths: list[str], folder: str, range_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """The records of archives in the file store that `folder` names, with digest and length of each full payload.

    A revisit holds no payload; its length and digest are those its headers state.
    """
    store, _ = fs.FileSystem.from_uri(folder)
    sizes = [(info.path, info.size) for info in store.get_file_info(paths)] if paths else []
    ranges = [(path, at, min(at + range_bytes, size)) for path, size in sizes for at in range(0, size, range_bytes)]
    tasks = spark.createDataFrame(ranges, "path string, start bigint, end bigint").repartition(max(1, len(ranges)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for task in batch.to_pylist():
                rows, held = [], 0
                with store.open_input_file(task["path"]) as file:
                    for record in records_in_range(file, task["start"], task["end"]):
                        if not with_payload:
                            record["payload"] = None
                        held += len(record["payload"] or b"") + 300
                        rows.append(record)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return tasks.mapInArrow(read, "record_id string, record_type string, target_uri string, refers_to string, "
                                  "payload_digest string, payload_bytes bigint, payload binary")
