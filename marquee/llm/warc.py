"""Web pages in WARC archives, and reads of selected records by byte range.

Every task writes its pages as separately compressed records to an archive of its
own and returns an index row for each: archive, offset, length, URL and digest.
The index is stored before anything is read. A task that is lost leaves an
archive that no index row names, and its successor writes another. Reads take
selected index rows in the order of archive and offset, and fetch neighbouring
records in one request.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are read in one request, up to REQUEST_BYTES.
GAP_BYTES = 64 << 10
REQUEST_BYTES = 8 << 20


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page: dict, date: str) -> bytes:
    """One compressed WARC record: a response with the page's payload, or a revisit without it."""
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    block = b"" if revisit else HTTP_HEAD + (page["html"] or "").encode("utf-8", "replace")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else re.sub(r"[\x00-\x1f]", lambda m: quote(m[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_name(page["refers_to"]) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """A record's type, names, digest and payload; a revisit has no payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": None if revisit else block.partition(b"\r\n\r\n")[2],
    }


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with their payload's digest, and in ``refers_to`` the page that a copy repeats.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is the original.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.sha1(html).alias("payload_digest"),
        F.octet_length(html).alias("_bytes"),
    )
    originals = (
        pages.where(F.col("_bytes") >= min_bytes)
        .groupBy("payload_digest", "_bytes")
        .agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    copy = ~F.col("page_id").eqNullSafe(F.col("_original"))
    return pages.join(originals, ["payload_digest", "_bytes"], "left").select(
        "page_id", "url", "html", "payload_digest", F.when(copy, F.col("_original")).alias("refers_to")
    )


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to archives in ``folder``; returns their stored index.

    ``folder`` is a path or URI that all executors reach. A null page is an empty
    payload. Copies are written as revisits (see ``with_originals``); rows that
    repeat the original's id are responses too, and a payload that only rows without an id have
    is always written. Other columns are left out. An empty table gives an empty index.
    """
    schema = to_arrow_schema(T._parse_datatype_string(INDEX))
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(archives)
        files.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    data = record_bytes(page, date)
                    out.write(data)
                    index.append(
                        {k: page[k] for k in ("page_id", "url", "payload_digest")}
                        | {"archive": name, "offset": offset, "length": len(data)}
                    )
                    offset += len(data)
                yield _rows(index, schema)
        finally:
            if out is not None:
                out.close()

    with_originals(pages, min_bytes).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of ``folder`` that the rows of ``index`` name, with their payloads."""
    schema = to_arrow_schema(T._parse_datatype_string(RECORD))
    archives = f"{folder}/archives"

    def fetched(files: FileSystem, root: str, ranges: list[dict]) -> pa.RecordBatch:
        begin, last = ranges[0]["offset"], ranges[-1]
        with files.open_input_file(f"{root}/{last['archive']}") as archive:
            data = archive.read_at(last["offset"] + last["length"] - begin, begin)
        starts = [(r["offset"] - begin, r["length"]) for r in ranges]
        return _rows([parse_record(data[start : start + length]) for start, length in starts], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(archives)
        ranges: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if ranges and (
                    row["archive"] != ranges[-1]["archive"]
                    or row["offset"] > ranges[-1]["offset"] + ranges[-1]["length"] + GAP_BYTES
                    or row["offset"] + row["length"] > ranges[0]["offset"] + REQUEST_BYTES
                ):
                    yield fetched(files, root, ranges)
                    ranges = []
                ranges.append(row)
        if ranges:
            yield fetched(files, root, ranges)

    order = ["archive", "offset"]
    # Tasks are counted by the bytes they fetch: the index rows are tiny beside the records.
    fetch = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-fetch // ARCHIVE_BYTES))
    return (
        index.select(*order, "length")
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(read, RECORD)
    )


def read_digests(index: DataFrame, folder: str) -> DataFrame:
    """What the archives hold for each page: size and digest of the full payload, and the record's type.

    A revisit's payload is that of the response that it refers to.
    """
    records = (
        read_records(index, folder)
        .select(
            "page_id",
            "record_type",
            "refers_to",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
        .checkpoint()
    )
    responses = (
        records.where("record_type = 'response' and page_id is not null")
        .groupBy(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("_digest"))
        .agg(F.first("payload_bytes").alias("_bytes"))
    )
    # Only revisits need the join. A response refers to nothing, and rows without a key would all meet in one task.
    revisits = (
        records.where("refers_to is not null")
        .join(responses, "refers_to", "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
        .withColumn("payload_digest", F.coalesce("payload_digest", "_digest"))
    )
    found = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("refers_to is null").select(*found).unionByName(revisits.select(*found))
