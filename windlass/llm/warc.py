"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into independent frames of a few hundred kilobytes. A
bundle ends with a seek table of its frames (the public seekable format, a
frame that plain decoders skip), and an index maps each record to its bundle,
frame and offset within the frame. One record costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.session import new_work_dir
from windlass.sources.tables import read_table

FRAME_BYTES = 256 << 10
#: Bytes of records, before packing, that one task reads back.
READ_BYTES = 16 << 20
BUNDLE_FRAMES = 256
#: Marks of the seekable format: the skippable frame and the end of its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, offset int, size int"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def shared_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` as tasks must name it: with the scheme of Spark's default storage if it has none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.toUri().getScheme() is None:
        path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    scheme, _, rest = path.toString().partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest.removeprefix('//')}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the payload's length and digest but not its bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(url.split()) if url else f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict[str, object]:
    """Read one record back; a response's length and digest come from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields[name].strip("<>").rpartition(":")[2]
        return None if number == "None" else int(number)

    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "payload": None if revisit else payload,
    }


class BundleWriter:
    """Writes one bundle; ``add`` returns a record's frame and offset."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.frames, self.open = stream, [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, raw: bytes) -> tuple[int, int]:
        if self.open and len(self.open) + len(raw) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), len(self.open)
        self.open += raw
        return place

    def flush(self) -> None:
        if self.open:
            frame = self.packer.compress(bytes(self.open))
            self.stream.write(frame)
            self.frames.append((len(frame), len(self.open)))
            self.open = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, size = file, file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError("the bundle has no seek table")
        table = file.read_at(8 * count, size - 9 - 8 * count)
        self.starts, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, size = self.starts[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page below ``folder`` and return the index of records.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is written whole and the others refer to it; repeated rows
    of that page are each written whole. A null html is an empty payload.
    ``folder`` must be on storage that all executors share.
    """
    folder = shared_folder(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    copies = stored(
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("kept_page"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "kept_page"),
        "archives",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept_page")), F.col("kept_page"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, bundle, count, places = "", None, 0, []

        def out() -> Iterator[pa.RecordBatch]:
            columns = zip(*places) if places else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                ["page_id", "bundle", "frame", "offset", "size"],
            )
            places.clear()

        for batch in batches:
            for page, url, text, target in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if bundle is None:
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{count}.warc.zst"
                    bundle, count = BundleWriter(store.open_output_stream(f"{base}/{name}", compression=None)), count + 1
                page, target = page.as_py(), target.as_py()
                raw = record(page, url.as_py(), text.as_py().encode(), target, target is not None, date)
                places.append((page, name, *bundle.add(raw), len(raw)))
                if len(bundle.frames) >= BUNDLE_FRAMES:
                    bundle.close()
                    bundle = None
            yield from out()
        if bundle is not None:
            bundle.close()

    joined = rows.join(copies, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    return stored(joined.mapInArrow(write, INDEX), "archives")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, frame by frame, in as many tasks as their bytes need."""
    folder = shared_folder(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{base}/{part['bundle']}") as file:
                    frame = BundleReader(file).frame(part["frame"])
                rows = [parsed(frame[x["offset"]:x["offset"] + x["size"]]) for x in part["records"]]
                for row in rows if not with_payload else []:
                    row["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "size")).alias("records"))
    total = index.agg(F.sum("size")).first()[0] or 0
    return frames.repartition(1 + total // READ_BYTES, "bundle", "frame").mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then describe each record as read back from the archives."""
    folder = new_work_dir(spark, "web-archives")
    index = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(index, folder, with_payload=False).drop("payload")
