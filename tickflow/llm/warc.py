"""Web archives as seekable Zstandard bundles.

A bundle is a file of WARC records. Records are grouped into frames that can be
decompressed by themselves, and a seek table at the end lists the frames' sizes.
An index maps each record to its file, frame and place in the frame, so one record
costs one small read. Any Zstandard tool reads a bundle as one stream, since the
seek table is a frame that decoders skip.

Equal payloads are stored once: the page with the largest id holds the payload,
the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Bytes of records that a frame holds, before compression, and compressed bytes after which a bundle ends.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
#: Magic numbers of a skippable frame and of a seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "page_id long, file string, frame_start long, frame_bytes long, record_start long, record_bytes long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path there; the same for every machine."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def warc_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page: int | None, row: int) -> str:
    return f"<urn:page:{'' if page is None else page}:{row}>"


def _page(name: str) -> int | None:
    found = name.split(":")[2]
    return int(found) if found else None


def record(page: int | None, row: int, url: str | None, payload: bytes, keep_page: int | None, keep_row: int, date: str) -> bytes:
    """A WARC record: the payload itself, or a reference to the record that has it."""
    response = row == keep_row
    fields = {"WARC-Type": "response" if response else "revisit", "WARC-Record-ID": _name(page, row), "WARC-Date": date,
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{warc_digest(payload)}", "X-Payload-Length": len(payload)}
    if not response:
        fields |= {"WARC-Refers-To": _name(keep_page, keep_row), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = payload if response else b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists (compressed, decompressed) sizes of the frames before it."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def _write(folder: str, date: str, frame_bytes: int, bundle_bytes: int):
    """Task function: writes the partition's records to bundles and yields their index."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        compress = zstandard.ZstdCompressor(level=3).compress
        task = TaskContext.get()
        out, name, at, frames = None, "", 0, []
        held: list[bytes] = []
        places: list[tuple] = []
        size = 0

        def frame():
            """Writes what is held as one frame; a bundle that is large enough ends after it."""
            nonlocal out, name, at, frames, held, places, size
            if out is None:
                # An attempt that fails leaves a file that no index names.
                name, at, frames = f"pages-{task.partitionId():05d}-{uuid.uuid4().hex}.warc.zst", 0, []
                out = system.open_output_stream(f"{base}/{name}", compression=None)
            data = compress(b"".join(held))
            out.write(data)
            index = [(page, name, at, len(data), start, length) for page, start, length in places]
            frames.append((len(data), size))
            at += len(data)
            held, places, size = [], [], 0
            if at >= bundle_bytes:
                close()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index, strict=True), [pa.int64(), pa.string(), *[pa.int64()] * 4], strict=True)], names=[c.split()[0] for c in _INDEX.split(", ")])

        def close():
            nonlocal out
            out.write(seek_table(frames))
            out.close()
            out = None

        for batch in batches:
            for page, row, url, payload, keep_page, keep_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = record(page, row, url, payload, keep_page, keep_row, date)
                places.append((page, size, len(data)))
                held.append(data)
                size += len(data)
                if size >= frame_bytes:
                    yield from frame()
        if held:
            yield from frame()
        if out is not None:
            close()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0,
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES, date: datetime | None = None) -> DataFrame:
    """Writes a WARC record for each page to bundles in ``folder`` and returns their index.

    ``folder`` must exist in storage that all machines share. Payloads of at least
    ``least_bytes`` bytes are stored once, by the page with the largest id; of
    equal ids, the last row. The index has ``page_id``, ``file``, ``frame_start``
    and ``frame_bytes`` (place in the file), ``record_start`` and ``record_bytes``
    (place in the decompressed frame).

    Null pages are empty payloads, null urls empty ones. A null id comes before all
    others. Repeated rows get a record each. No rows give no file.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.monotonically_increasing_id().alias("row"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    # Few bytes for each payload go through the count; a payload that many pages share is one row of it.
    first = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("keep"))
    chosen = rows.join(first, "digest", "left").select("page_id", "row", "url", "payload", F.when(F.col("keep").isNull(), F.col("page_id")).otherwise(F.col("keep.page_id")).alias("keep_page"),
                                                       F.coalesce("keep.row", "row").alias("keep_row"))
    return stored(chosen.mapInArrow(_write(folder, when, frame_bytes, bundle_bytes), _INDEX), "archive-index")


def _read(folder: str, with_payload: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        names = [c.split()[0] for c in _RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        at, frame, source = None, b"", None
        for batch in batches:
            out, size = [], 0
            for name, start, length, begin, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (name, start):
                    if at is None or at[0] != name:
                        source = system.open_input_file(f"{base}/{name}")
                    source.seek(start)
                    frame, at = zstandard.ZstdDecompressor().decompress(source.read(length)), (name, start)
                fields, block = parse_record(frame[begin:begin + count])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = fields["WARC-Type"] == "response"
                if response and (warc_digest(block) != digest or len(block) != int(fields["X-Payload-Length"])):
                    raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                out.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], None if response else _page(fields["WARC-Refers-To"]),
                            int(fields["X-Payload-Length"]), digest, block if with_payload and response else None))
                size += len(block) * with_payload
                if size > 32 << 20:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)
                    out, size = [], 0
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return run


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, read from the bundles in ``folder``.

    Each payload is checked against its digest. Revisit records have no payload of
    their own; ``refers_to`` is the page that has it.
    """
    places = index.select("file", "frame_start", "frame_bytes", "record_start", "record_bytes")
    return places.repartition("file", "frame_start").sortWithinPartitions("file", "frame_start", "record_start").mapInArrow(_read(folder, with_payload), _RECORD)


def archive_folder(spark: SparkSession, folder: str) -> str:
    """``folder``, created if it doesn't exist."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    return folder
