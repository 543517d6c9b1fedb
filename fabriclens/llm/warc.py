"""Writing web archives and reading them back in parallel.

Archives hold one gzip member per record. A member can start at any byte, so a
reader that is given a byte range looks for the gzip magic, unpacks a little to
see whether a record header follows, and then owns every record that starts
inside its range. Large archives are thus read by many tasks.

Pages with equal payloads are stored once, as a response; the others are revisit
records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.staging import new_folder, staged

GZIP_MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20
#: Beyond so many ranges, a task reads several.
MOST_TASKS = 10_000
RECORD_TYPE = ("page_id bigint, url string, record_type string, refers_to bigint, "
               "payload_bytes bigint, payload_digest string, payload binary")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if page_id is not None:
        head["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        head |= {"WARC-Profile": _REVISIT_PROFILE, "X-Refers-To-Page-ID": str(refers_to)}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task into ``folder``; returns ``path, bytes`` of each.

    ``pages`` has ``page_id, url, html``; null html is an empty payload. Of rows
    with equal payloads the one with the largest ``page_id`` is the response,
    one of them if that id repeats; null ids come last. ``pages`` must give its rows
    in the same order whenever it is read, as stored tables do. The list of archives
    is stored, and names only files of tasks that finished.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", F.sha1("html"))
    repeated = staged(rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("page_id", "row")).alias("stored"))
        .where("n > 1").select("digest", "stored"), "repeated-payloads")
    refers = F.when(F.col("stored.row") != F.col("row"), F.col("stored.page_id"))
    ready = rows.join(repeated, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        path, size, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or files.open_output_stream(f"{base}/{path}", compression=None)
                member = _record(page_id, url, html.encode(), refers_to)
                out.write(member)
                size += len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size]})
    return staged(ready.mapInArrow(write, "path string, bytes bigint"), "archives")


class _Window:
    """Bytes of a file from some position on, read as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        fresh = self.file.read(READ_BYTES)
        self.data += fresh
        return bool(fresh)

    def drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _starts_record(window: _Window, at: int) -> bool:
    while len(window.data) < at + 512 and window.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(window.data[at:at + 512], 5) == b"WARC/"
    except zlib.error:
        return False


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records whose first byte lies in ``start`` to ``end``."""
    window = _Window(file, start)
    while True:
        found = window.data.find(GZIP_MAGIC)
        if found < 0:
            window.drop(max(0, len(window.data) - len(GZIP_MAGIC) + 1))
            if window.at >= end or not window.more():
                return
        elif window.at + found >= end:
            return
        elif _starts_record(window, found):
            window.drop(found)
            break
        else:
            window.drop(found + 1)
    while window.at < end and (window.data or window.more()):
        unpacker, parts = zlib.decompressobj(31), []
        position = window.at
        while not unpacker.eof:
            if not window.data and not window.more():
                raise ValueError(f"the record at byte {position} is cut off")
            parts.append(unpacker.decompress(window.data))
            window.drop(len(window.data) - len(unpacker.unused_data))
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = {k: int(fields[k]) if k in fields else None for k in ("X-Page-ID", "X-Refers-To-Page-ID")}
    return (number["X-Page-ID"], fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number["X-Refers-To-Page-ID"], size, digest, payload if fields["WARC-Type"] == "response" else None)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives listed as ``path, bytes``; see ``RECORD_TYPE``.

    A revisit has no payload of its own; size and digest are those of the page.
    """
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # With a number given, Spark doesn't merge these tiny rows into one task.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    ranges = ranges.repartition(tasks).select(
        "path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    names = [field.split()[0] for field in RECORD_TYPE.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                files, at = pafs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(at) as file:
                    for record in _members(file, start, end):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > 1 << 24:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)
    return ranges.mapInArrow(read, RECORD_TYPE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` and list the records that the archives hold."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), new_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                          "refers_to", "url")
