"""Archive web pages as dictionary-compressed WARC files and read them back.

Each worker writes its own files. A file opens with a skippable frame that holds a
Zstandard dictionary built from the file's first records; every record follows as
a frame of its own, compressed with that dictionary, so a reader can start at any
record once it has the dictionary. Pages whose payload another page has already
are archived as revisit records without the payload.

Null payloads count as empty, null addresses come back as null, and blanks and control
characters in addresses as percent codes. Of pages with equal
payloads of at least ``MIN_REVISIT`` bytes the one with the largest id holds the
payload; rows that repeat that id all do, and so do rows without an id.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored
from dockflow.session import scratch_dir

#: Shorter payloads are always stored in full.
MIN_REVISIT = 1000
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of a dictionary, and of the first records it is built from.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
#: A file is closed once it has this many bytes.
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary, archive string")


def open_file(path: str, mode: str):
    """A binary stream in any store that the folder's address names."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        fs.LocalFileSystem(), path)
    return store.open_output_stream(inner) if mode == "w" else store.open_input_stream(inner)


def record_id(page_id: int | None) -> str:
    name = uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}")
    return f"<urn:uuid:{name}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One WARC record; a revisit keeps the response's headers and leaves out its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "about:blank" if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "Refers-To-Page": str(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if page_id is not None:
        fields["Page"] = str(page_id)
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    url, response = fields["WARC-Target-URI"], fields["WARC-Type"] == "response"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if response and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("Page"), None if url == "about:blank" else url, fields["WARC-Type"],
            number("Refers-To-Page"), size, digest.hex(), payload if response else None)


def build_dictionary(records: list[bytes]):
    """A Zstandard dictionary of the records' common parts, or None if they are too few for one."""
    import zstandard

    samples = [record[at:at + 4096] for record in records for at in range(0, min(len(record), 64 << 10), 4096)]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < 16 or size < 1024:
        return None
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:  # nothing recurs in them
        return None


class ArchiveWriter:
    """Writes records to one file, the dictionary first."""

    def __init__(self, path: str):
        self.path, self.waiting, self.held, self.size, self.compressor = path, [], 0, 0, None
        self.out = open_file(path, "w")

    def _start(self) -> None:
        import zstandard

        dictionary = build_dictionary(self.waiting)
        if dictionary is not None:
            data = dictionary.as_bytes()
            self.out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self._write(record)
        self.waiting = []

    def _write(self, record: bytes) -> None:
        frame = self.compressor.compress(record)
        self.out.write(frame)
        self.size += len(frame)

    def add(self, record: bytes) -> None:
        if self.compressor:
            self._write(record)
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= SAMPLE_BYTES:
            self._start()

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.out.close()


def read_archive(path: str) -> Iterator[bytes]:
    """The records of one file, in order."""
    import zstandard

    with open_file(path, "r") as source:
        data, dictionary = source.read(8), None
        if data[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
            dictionary = zstandard.ZstdCompressionDict(source.read(int.from_bytes(data[4:], "little")))
            data = b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while data := data or source.read(READ_BYTES):
            frame, record = decompressor.decompressobj(), io.BytesIO()
            while not frame.eof:
                if not data and not (data := source.read(READ_BYTES)):
                    raise EOFError(f"{path} ends within a record")
                record.write(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
            yield record.getvalue()


def _write_files(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    writer, written = None, []
    for batch in batches:
        for page_id, url, html, refers_to in zip(batch["page_id"].astype(object), batch["url"], batch["html"],
                                                 batch["refers_to"].astype(object)):
            if writer is None:  # a repeated attempt writes files of its own, and only those it reports count
                writer = ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
            payload = (html or "").encode()
            writer.add(build_record(None if pd.isna(page_id) else int(page_id), url, payload,
                                    hashlib.sha1(payload).digest(),
                                    None if pd.isna(refers_to) else int(refers_to), date))
            if writer.size >= FILE_BYTES:
                writer.close()
                written, writer = [*written, writer.path], None
    if writer:
        writer.close()
        written.append(writer.path)
    if written:
        yield pd.DataFrame({"archive": written}, dtype=object)


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages (page_id, url, html) below ``folder`` and return the files' paths.

    The folder must be one that all workers and the reader share; by default it is a new one on the shared storage.
    """
    spark = pages.sparkSession
    folder = folder or scratch_dir(spark, "archives")
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    originals = (digests.filter(F.col("size") >= MIN_REVISIT).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    originals = stored(originals.select(F.col("digest").alias("of"), "original"), "payload-originals")
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    plan = (pages.select("page_id", "url", "html").join(originals, F.sha1(html.cast("binary")) == F.col("of"), "left")
            .select("page_id", "url", "html", refers_to.alias("refers_to")))
    return stored(plan.mapInPandas(lambda b: _write_files(b, folder, date), "archive string"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the given files, with or without the payloads."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for path in (path for batch in batches for path in batch["archive"]):
            rows, size = [], 0
            for record in read_archive(path):
                rows.append((*parse_record(record), path))
                if not payloads:
                    rows[-1] = (*rows[-1][:6], None, path)
                size += len(record)
                if size >= 16 * READ_BYTES:
                    yield _frame(rows, names)
                    rows, size = [], 0
            if rows:
                yield _frame(rows, names)

    files = archives.count()
    return archives.repartition(max(files, 1)).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})
