"""Web archives with one gzip member per record and an offset index.

Pages are first written as plain gzip streams over whole files, as crawlers
and export jobs often leave them. The normaliser inflates each stream once,
rewrites every record as a gzip member of its own, and notes where it lies,
so that readers can fetch single records. Spark writes and reads all files,
so they can lie in any storage it knows.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.staging import staged
from skyrate.session import run_folder

RECORD_END = "\r\n\r\n"
#: A gzip member of no bytes. It stands between records, since Spark's text writer ends each row with a separator.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")
FILE_BYTES = 64 << 20  # of pages in a file, on average
MANY_COPIES = 10_000
CHUNK = 1 << 20


def page_facts(pages: DataFrame) -> DataFrame:
    """Of each page its ``row`` in the table, page_id, payload digest and size, without the payload."""
    payload = F.coalesce("html", F.lit(""))
    return pages.select(F.monotonically_increasing_id().alias("row"), "page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))


def find_copies(facts: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``facts`` with ``first``: the row and page_id of the smallest page_id with an equal payload of at least ``min_bytes``.

    A payload with very many copies would fill one task, so such payloads are
    broadcast. There is at most one for every ``MANY_COPIES`` pages.
    """
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")
    first = staged(facts.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies")), "payloads")
    many = F.broadcast(first.where(F.col("copies") >= MANY_COPIES).drop("copies"))
    few = first.where(F.col("copies") < MANY_COPIES).drop("copies")
    return facts.join(many, "digest").unionByName(facts.join(many, "digest", "left_anti").join(few, "digest", "left"))


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The ``record`` (text) of each row of ``(page_id, url, html)``, in partitions of about ``FILE_BYTES``.

    Of pages with equal payloads of at least ``min_bytes`` the smallest
    page_id becomes the response, the others revisits that refer to it. A
    null html is an empty payload, a null url is left out, a null id comes
    after all others. Of repeated rows one is the response. ``pages`` is read
    twice and must give the same rows in the same partitions both times, as
    stored tables do; if it doesn't, the job fails.
    """
    facts = staged(page_facts(pages), "page_facts")
    files = (facts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // FILE_BYTES) + 1
    payload = F.coalesce("html", F.lit(""))
    texts = pages.select(F.monotonically_increasing_id().alias("row"), "url", payload.alias("payload")).repartition(files, "row")
    copies = find_copies(facts, min_bytes).repartition(files, "row")
    joined = texts.join(copies, "row", "left")  # the payloads are shuffled here, and nowhere else
    same = F.coalesce(F.octet_length("payload") == F.col("size"), F.lit(False))
    joined = joined.withColumn("payload", F.when(same, F.col("payload")).otherwise(F.raise_error(F.lit("the pages changed between two reads; store them first"))))
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def header(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    def identifier(row: str, page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(row).cast("string"), F.lit(":"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", identifier("row", "page_id")),
        header("WARC-Date", now),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, identifier("first.row", "first.page_id"))),
        header("Payload-Length", F.col("size")),
        header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"), body,
    )
    return joined.select(record.alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write each partition's records as one gzip stream over the whole file."""
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def split_stream(data: bytes) -> Iterator[bytes]:
    """The records of a gzip stream, inflated piece by piece."""
    inflater, held = zlib.decompressobj(31), bytearray()
    view = memoryview(data)
    at = 0
    while at < len(view) or held:
        if at < len(view):
            held += inflater.decompress(view[at : at + CHUNK])
            at += CHUNK
            while inflater.eof and (inflater.unused_data or at < len(view)):  # further members, if any
                rest = inflater.unused_data
                inflater = zlib.decompressobj(31)
                held += inflater.decompress(rest + bytes(view[at : at + CHUNK]))
                at += CHUNK
        start = 0
        while True:
            head = held.find(b"\r\n\r\n", start)
            if head < 0:
                break
            length = int(held[start:head].rpartition(b"Content-Length: ")[2])
            end = head + 4 + length + len(RECORD_END)
            if end > len(held):
                break
            yield bytes(held[start:end])
            start = end
        del held[:start]
        if at >= len(view) and held:
            raise ValueError("the stream ends inside a record")


def normalise(spark: SparkSession, source: str, archive: str, index: str) -> None:
    """Rewrite the gzip streams in ``source`` to ``archive``, one member a record, and write the offset index to ``index``.

    Members are written by the task that makes them. The index has file (its
    name), offset, length and id (the record's identifier).
    """
    streams = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                members: list[bytes] = []
                for record in split_stream(content.as_buffer()):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    members.append(packer.compress(record) + packer.flush())
                    if len(members) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])
                        members = []
                if members:
                    yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = streams.select("content").mapInArrow(rewrite, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").text(archive)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content")):
                found = [(offset, length, dict(read_headers(record))["WARC-Record-ID"]) for offset, length, record in walk_members(content.as_buffer())]
                for k in range(0, len(found), 10_000):
                    part = list(zip(*found[k : k + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(part[0])), *map(pa.array, part)], ["file", "offset", "length", "id"])

    archive_files(spark, archive).mapInArrow(locate, "file string, offset long, length long, id string").write.parquet(index)


def archive_files(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.format("binaryFile").load(archive).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def walk_members(data, step: int = 1 << 14) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and inflated content of each gzip member that holds anything."""
    view, at = memoryview(data), 0
    while at < len(view):
        inflater, parts, end = zlib.decompressobj(31), [], at
        while not inflater.eof:
            if end >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(view[end : end + step]))
            end += step
        end = min(end, len(view)) - len(inflater.unused_data)
        record = b"".join(parts)
        if record:
            yield at, end - at, record
        at = end


def read_headers(record: bytes) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in record.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]]


RECORD = "headers map<string, string>, payload binary"


def record_batches(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """Headers and payload of records, in batches of a few megabytes."""
    heads, bodies, size = [], [], 0
    for record in records:
        heads.append(read_headers(record))
        bodies.append(record.partition(b"\r\n\r\n")[2][: -len(RECORD_END)])
        size += len(bodies[-1])
        if size > 4 << 20 or len(heads) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(heads, pa.map_(pa.string(), pa.string())), pa.array(bodies, pa.binary())], ["headers", "payload"])
            heads, bodies, size = [], [], 0
    if heads:
        yield pa.RecordBatch.from_arrays([pa.array(heads, pa.map_(pa.string(), pa.string())), pa.array(bodies, pa.binary())], ["headers", "payload"])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The headers and the payload of every record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(record for batch in batches for content in batch.column("content") for _, _, record in walk_members(content.as_buffer()))

    return archive_files(spark, archive).select("content").mapInArrow(read, RECORD)


def read_records(spark: SparkSession, archive: str, index: str, ids: list[str]) -> DataFrame:
    """The records with these identifiers. Only files that hold one are opened, and only its own member is inflated."""
    places = spark.read.parquet(index).where(F.col("id").isin(ids)).groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    places = {r.file: [tuple(p) for p in r.places] for r in places.collect()}  # no more than were asked for

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for name, content in zip(batch.column("file"), batch.column("content")):
                    data = memoryview(content.as_buffer())
                    yield from (zlib.decompress(data[offset : offset + length], 31) for offset, length in places[name.as_py()])

        return record_batches(records())

    return archive_files(spark, archive).where(F.col("file").isin(list(places))).mapInArrow(fetch, RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as streams, normalise them and return the records as read back."""
    write_streams(page_records(pages), f"{folder}/streams")
    normalise(spark, f"{folder}/streams", f"{folder}/archive", f"{folder}/index")
    return read_archive(spark, f"{folder}/archive")


def base32(hexadecimal: pd.Series) -> pd.Series:
    """Digests in upper-case base 32."""
    return hexadecimal.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())


def archive_table(spark: SparkSession, input_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page and report each record: its payload's size and digest, and what a revisit refers to."""
    pages = spark.read.parquet(f"{input_dir}/pages.parquet")
    records = archive_pages(spark, pages, folder or run_folder(spark, "warc"))
    revisit = F.col("headers")["WARC-Type"] == "revisit"

    def number(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"<urn:page:\d+:(.*)>", 1).try_cast(pages.schema["page_id"].dataType)

    digest = F.when(revisit, F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1)).otherwise(F.sha1("payload"))
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.col("headers")["Payload-Length"].cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.pandas_udf(base32, "string")(digest).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"),
        F.when(revisit, number("WARC-Refers-To")).alias("refers_to"),
    )
