"""Writing pages to WARC archives, and normalising archives that are one gzip stream.

Crawl archives should hold each record as a gzip member of its own, so that a reader can
jump to it. Many don't: the whole file is one stream. ``normalise`` inflates such a stream
once, in blocks, rewrites every record as its own member and notes each member's place in
a sidecar index. Reading a record then takes one seek.

Pages are written one archive per task, payloads that repeat as revisit records. Files go
to shared storage through Arrow's file systems (local, HDFS, S3 and others), under a name
of their own for each attempt of a task. Only the attempts that Spark accepted are listed
in the stored manifest, so a lost executor leaves at most an unused file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import shared_dir, store
from custlens.sources.tables import read_table

BLOCK = 1 << 20
LEVEL = 5
GZIP = 16 + zlib.MAX_WBITS
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit (``refers_to`` set) keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
            ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        head[2:2] = [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", PROFILE)]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's headers, and what its HTTP header says of the payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number("WARC-Refers-To"),
            "payload": payload[:size] if fields["WARC-Type"] == "response" else None}


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The decompressed blocks of a gzip file of one or more members."""
    unzip = zlib.decompressobj(GZIP)
    while data := source.read(BLOCK):
        while data:
            yield unzip.decompress(data, BLOCK)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(GZIP)
    yield unzip.flush()


def records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC data into records by their stated lengths."""
    buffer = bytearray()
    need = 0
    for block in blocks:
        buffer += block
        while len(buffer) >= max(need, 1):
            if not need:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = next(int(line[15:]) for line in bytes(buffer[:end]).split(b"\r\n")
                              if line.lower().startswith(b"content-length:"))
                need = end + 4 + length + 4
                continue
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError(f"the archive ends within a record ({len(buffer)} bytes left)")


def normalise(source: BinaryIO, target: BinaryIO) -> list[tuple[int, int]]:
    """Rewrite a gzip archive with one member per record; returns each member's offset and length."""
    index, at = [], 0
    for record in records(_inflated(source)):
        zipper = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
        member = zipper.compress(record) + zipper.flush()
        target.write(member)
        index.append((at, len(member)))
        at += len(member)
    return index


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as archives in ``folder``: one gzip stream per task.

    Returns the manifest: ``path, records`` of each archive.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, n, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        zipper = zlib.compressobj(1, zlib.DEFLATED, GZIP)
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                whole = lambda x: None if pd.isna(x) else int(x)
                out.write(zipper.compress(format_record(
                    whole(page_id), url, payload, payload_digest(payload), whole(refers_to))))
                n += 1
        if out:
            out.write(zipper.flush())
            out.close()
            yield pd.DataFrame({"path": [name], "records": [n]})

    return store(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "path string, records long"), "warc-manifest")


def normalise_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive of the manifest, beside it; writes ``<name>.idx`` and returns ``path, records``."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                with files.open_input_stream(f"{root}/{path}", compression=None) as source, \
                        files.open_output_stream(f"{root}/{name}", compression=None) as target:
                    index = normalise(source, target)
                with files.open_output_stream(f"{root}/{name}.idx", compression=None) as sidecar:
                    sidecar.write("".join(f"{json.dumps({'offset': o, 'length': n})}\n" for o, n in index).encode())
                yield pd.DataFrame({"path": [name], "records": [len(index)]})

    spread = manifest.repartition(max(1, manifest.count()), "path")
    return store(spread.mapInPandas(rewrite, "path string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every record by its index: ``page_id, payload_bytes, payload_digest, record_type, refers_to, html``.

    A payload that doesn't match its digest raises an error. ``html`` is null for revisits.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                with files.open_input_stream(f"{root}/{path}.idx", compression=None) as sidecar:
                    index = [json.loads(line) for line in io.BytesIO(sidecar.read())]
                with files.open_input_file(f"{root}/{path}") as archive:
                    for i in range(0, len(index), 256):
                        rows = []
                        for entry in index[i:i + 256]:
                            member = archive.read_at(entry["length"], entry["offset"])
                            row = parse_record(zlib.decompress(member, GZIP))
                            payload = row.pop("payload")
                            if payload is not None and payload_digest(payload) != row["payload_digest"]:
                                raise ValueError(f"{path}: the payload of page {row['page_id']} is damaged")
                            rows.append(row | {"html": None if payload is None else payload.decode()})
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    spread = manifest.repartition(max(1, manifest.count()), "path")
    return spread.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, html string")


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive all pages in ``folder`` and read them back from the normalised archives.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is
    stored; the others become revisits of it. A null html counts as empty, null ids stay null
    and are never referred to, rows that share the smallest id are all stored, and other
    columns are ignored.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html")).withColumn("_sha1", F.sha1("html"))
    first = (pages.where(F.octet_length("html") >= least_bytes).groupBy("_sha1")
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    pages = pages.join(first, "_sha1", "left").withColumn(
        "refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("_first")), F.col("_first")))
    return read_archives(normalise_archives(write_archives(pages, folder), folder), folder)


def run_page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and list their records."""
    return archive_pages(read_table(spark, source_dir, "pages"), shared_dir(spark, "warc")).drop("html")
