"""Write pages as web archives in which repeated payloads are stored once.

Records follow WARC 1.1, each a gzip member of its own, so that readers can
start at any record. A page whose payload another record holds already becomes
a revisit record, which names that record instead of repeating it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from pagepulse.llm.storage import scratch_folder, small_side, stored

#: Shorter payloads are always written out: a revisit's headers would be longer.
MIN_PAYLOAD = 100
RECORDS_PER_ARCHIVE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_COLUMNS = (
    "page_id long, record_type string, record_id string, refers_to_id string, payload_bytes long, payload_digest string"
)


@dataclass
class WrittenArchives(WriterCommitMessage):
    """The archives that one task wrote, still under temporary names."""

    names: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Writes a column of whole records as archives, each record compressed by itself.

    Archives get their final names when the whole job has succeeded, so those
    of lost or repeated tasks are never read.
    """

    def __init__(self, folder: str, records: int):
        self.folder = folder
        self.records = records

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenArchives:
        files, folder = self._open()
        names, archive, room = [], None, 0
        try:
            for batch in batches:
                for record in batch.column(0):
                    if not room:
                        if archive:
                            archive.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        archive, room = files.open_output_stream(f"{folder}/{names[-1]}.part", compression=None), self.records
                    archive.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
                    room -= 1
        finally:
            if archive:
                archive.close()
        return WrittenArchives(names)

    def commit(self, messages: list[WrittenArchives | None]) -> None:
        files, folder = self._open()
        for name in (name for message in messages if message for name in message.names):
            files.move(f"{folder}/{name}.part", f"{folder}/{name}")

    def abort(self, messages: list[WrittenArchives | None]) -> None:
        files, folder = self._open()
        for name in (name for message in messages if message for name in message.names):
            files.delete_file(f"{folder}/{name}.part")


class Archives(DataSource):
    """Sink for a binary column of WARC records.

    ``path`` is an existing folder of a file system that Arrow can open, and
    ``records`` the number of records in an archive.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"], int(self.options["records"]))


def resolve_revisits(headers: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """Match pages (``page_id``, ``bytes``, ``digest``) with the page that holds their payload.

    Of equal payloads the smallest id holds it. Returns page_id and refers_to
    for the others, one row per id and digest. Only sums per digest are
    shuffled, so a payload may belong to any share of the pages.
    """
    originals = (
        headers.where(F.col("bytes") >= min_payload)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        headers.join(originals, "digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def _record_id(page_id: Column) -> Column:
    """A URN made from the page's id, so that a rerun task writes the same record."""
    key = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("none"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, min_payload: int = MIN_PAYLOAD, records_per_archive: int = RECORDS_PER_ARCHIVE
) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as one record of ``.warc.gz`` archives.

    A null html is an empty payload. A page without an id is always a response.
    Control characters and blanks in a url are percent-encoded; a page without
    a url gets ``urn:page:`` and its id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    headers = stored(
        pages.select("page_id", F.unhex("digest").alias("digest"), F.octet_length("html").alias("bytes")), "payload-headers"
    )
    revisits = stored(resolve_revisits(headers, min_payload), "revisits").withColumn("digest", F.lower(F.hex("digest")))

    is_revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    url = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1f\x7f]", "%0A"), " ", "%20")
    block = F.concat(F.lit(HTTP), F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.coalesce(url, F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(is_revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", _record_id(F.col("refers_to"))))).otherwise(""),
        F.coalesce(line("Page-ID", F.col("page_id").cast("string")), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r\n"),
    )
    spark = pages.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    spark.dataSource.register(Archives)
    records = pages.join(small_side(revisits, 120), ["page_id", "digest"], "left").select(record.cast("binary").alias("record"))
    records.write.format("warc").option("records", records_per_archive).mode("append").save(path)


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record, read by content length."""
    while line := archive.readline():
        if line == b"\r\n":
            continue
        fields = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read back the records of ``write_archives``, with revisits resolved.

    Returns page_id, payload_bytes and payload_digest of the full payload,
    record_type, and refers_to, the page that holds a revisit's payload.
    Responses are measured and hashed from their stored payload.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    payload = block.partition(b"\r\n\r\n")[2]
                    own = fields["warc-type"] == "response"
                    rows.append(
                        (
                            int(fields["page-id"]) if "page-id" in fields else None,
                            fields["warc-type"],
                            fields["warc-record-id"],
                            fields.get("warc-refers-to"),
                            len(payload) if own else None,
                            hashlib.sha256(payload).hexdigest() if own else fields["warc-payload-digest"].removeprefix("sha256:"),
                        )
                    )
                columns = ["page_id", "record_type", "record_id", "refers_to_id", "payload_bytes", "payload_digest"]
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("content")
    records = stored(files.mapInPandas(parse, READ_COLUMNS), "archive-records")
    revisits = records.where("record_type = 'revisit'")
    originals = (
        records.where("record_type = 'response'")
        .join(revisits.select(F.col("refers_to_id").alias("record_id")).distinct(), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_id"), "payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("full_bytes"))
    )
    return records.join(originals, ["refers_to_id", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
