"""WARC archives of crawled pages that can be read record by record.

Crawlers often write an archive as one gzip stream, which must be read from its start to reach any
record. `write_streams` writes pages that way. `normalise` inflates each such file once, writes
every record as a gzip member of its own, turns repeats of a payload into revisit records, and
writes an index of the members' places beside the archive. `read_archives` then reads any record
by its place.

Files are written by the tasks themselves, under names that no other attempt uses, and only those
of finished attempts are listed in the results. Null pages are written with an empty payload, and
null addresses as the record's own id. Rows that repeat a page id are records of their own.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.groups import add_group_facts, frequent_keys
from ratingsmith.llm.tables import keep
from ratingsmith.session import fresh_path
from ratingsmith.sources.tables import read_table

#: A new archive begins once one holds this many bytes of payload.
ARCHIVE_BYTES = 128 << 20
#: Shorter payloads are stored again instead of revisited.
PARTITIONS_PER_ARCHIVE = 4
LEAST_REVISIT_BYTES = 100
#: Payload bytes that one batch of read records holds, about.
READ_BYTES = 4 << 20
DATE = "1970-01-01T00:00:00Z"


class Record(NamedTuple):
    headers: dict[str, str]
    http: bytes
    payload: bytes


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def record_bytes(headers: dict[str, str], http: bytes, payload: bytes) -> bytes:
    """One WARC record; its length is that of the HTTP head and payload."""
    lines = [f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": len(http) + len(payload)}.items()]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> Record | None:
    """The next record of an uncompressed stream, or None at its end."""
    if not stream.readline():
        return None
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers.pop("Content-Length")))
    stream.read(4)
    head, end, payload = block.partition(b"\r\n\r\n")
    return Record(headers, head + end, payload)


def page_record(page_id: int | None, url: str | None, payload: bytes) -> tuple[bytes, str]:
    """A response record and the payload's digest."""
    digest = hashlib.sha256(payload).hexdigest()
    name = f"urn:page:{'' if page_id is None else page_id}"
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE,
               "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name,
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes(headers, http.encode(), payload), digest


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Writes each partition's pages as whole-file gzip archives; returns where each record is."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        raw = stream = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if stream is None:
                    name, place, size = f"{uuid.uuid4().hex}.stream.warc.gz", 0, 0
                    raw = store.open_output_stream(f"{root}/{name}", compression=None)
                    stream = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, filename="", mtime=0)
                payload = (page["html"] or "").encode()
                record, digest = page_record(page["page_id"], page["url"], payload)
                stream.write(record)
                rows.append((name, place, page["page_id"], len(payload), digest))
                place, size = place + 1, size + len(payload)
                if size >= ARCHIVE_BYTES:
                    stream.close(), raw.close()
                    stream = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)
        if stream is not None:
            stream.close(), raw.close()

    names = ["archive", "place", "page_id", "payload_bytes", "payload_digest"]
    return keep(pages.select("page_id", "url", F.col("html")).mapInArrow(
        write, "archive string, place long, page_id long, payload_bytes long, payload_digest string"), "archive-records")


def find_revisits(records: DataFrame) -> DataFrame:
    """`records` with `original`: the smallest page id of an equal payload, null where it is stored."""
    long_enough = F.col("payload_bytes") >= LEAST_REVISIT_BYTES
    facts = {"first": F.min("page_id")}
    repeated = records.filter(long_enough)
    marked = add_group_facts(repeated, "payload_digest", facts, frequent_keys(repeated, "payload_digest", facts))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    stored = records.filter(~long_enough).withColumn("original", F.lit(None).cast("long"))
    return marked.withColumn("original", original).drop("first").unionByName(stored)


def normalise(records: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrites each archive of `records` member by member; returns (archive, index) file names."""

    def rewrite(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        originals = dict(zip(rows["place"].to_pylist(), rows["original"].to_pylist(), strict=True))
        (store, root), (to_store, to) = open_store(folder), open_store(target)
        to_store.create_dir(to, recursive=True)
        name, offset, place = uuid.uuid4().hex, 0, 0
        with (store.open_input_stream(f"{root}/{key[0].as_py()}", compression=None) as raw,
              gzip.GzipFile(fileobj=raw) as stream,
              to_store.open_output_stream(f"{to}/{name}.warc.gz", compression=None) as archive,
              to_store.open_output_stream(f"{to}/{name}.index.jsonl", compression=None) as index):
            while record := read_record(stream):
                headers, http, payload = record
                if originals[place] is not None:
                    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{originals[place]}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    payload = b""
                member = gzip.compress(record_bytes(headers, http, payload), mtime=0)
                archive.write(member)
                entry = {"offset": offset, "length": len(member), "id": headers["WARC-Record-ID"],
                         "url": headers["WARC-Target-URI"]}
                index.write(json.dumps(entry).encode() + b"\n")
                offset, place = offset + len(member), place + 1
        return pa.table({"archive": [f"{name}.warc.gz"], "index": [f"{name}.index.jsonl"]})

    # An explicit number of partitions, since record numbers are so small that Spark would put all archives into one.
    archives = records.select("archive").distinct().count()
    dealt = records.select("archive", "place", "original").repartition(max(1, PARTITIONS_PER_ARCHIVE * archives), "archive")
    return keep(dealt.groupBy("archive").applyInArrow(
        rewrite, "archive string, index string"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """headers, http and payload of every record, each read by its place in the index."""

    def batch_of(records: list[Record]) -> pa.RecordBatch:
        headers, http, payloads = zip(*records, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([list(h.items()) for h in headers], pa.map_(pa.string(), pa.string())),
             pa.array(http, pa.binary()), pa.array(payloads, pa.binary())], ["headers", "http", "payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for files in batch.to_pylist():
                with (store.open_input_stream(f"{root}/{files['index']}", compression=None) as index,
                      store.open_input_file(f"{root}/{files['archive']}") as archive):
                    records, size = [], 0
                    for entry in map(json.loads, index.read().splitlines()):
                        member = archive.read_at(entry["length"], entry["offset"])
                        records.append(read_record(io.BytesIO(gzip.decompress(member))))
                        size += len(records[-1].payload)
                        if size >= READ_BYTES or len(records) >= 1000:
                            yield batch_of(records)
                            records, size = [], 0
                    if records:
                        yield batch_of(records)

    files = max(1, archives.count())
    return archives.repartition(files).mapInArrow(read, "headers map<string,string>, http binary, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, then tells from the archives what is stored of it.

    Stored payloads are measured as they are read back; of revisits only the headers tell.
    """
    streams, target = fresh_path(spark, "warc-streams"), fresh_path(spark, "warc")
    records = write_streams(read_table(spark, tables_dir, "pages"), streams)
    found = read_archives(normalise(find_revisits(records), streams, target), target)

    def page(header: str):
        return F.regexp_extract(F.col("headers")[header], r"^<urn:page:(\d+)>$", 1).try_cast("long")

    full = F.regexp_extract(F.decode("http", "UTF-8"), r"\r\nContent-Length: (\d+)", 1).cast("long")
    digest = F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1)
    revisit = F.col("headers")["WARC-Type"] == "revisit"
    return found.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, full).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, digest).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
