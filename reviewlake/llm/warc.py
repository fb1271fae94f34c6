"""Write, normalise and read WARC archives of web pages.

Many tools compress an archive as one gzip stream, which can only be read from its
beginning. `normalise_archives` inflates each such stream once, writes every record as a
gzip member of its own, and keeps an index of where each one lies. Readers then fetch any
record by itself, and a large archive is read by many tasks.

Tasks write archives under names of their own. Only those named by the index count, so
what a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE, GAP = "\r\n", "\r\n\r\n"  # the gap ends a record's headers and the record itself
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

CHUNK = 1 << 20
TASK_BYTES = 32 << 20  # of archives that one task reads by their index
INDEX = "archive string, offset long, length long, record_id string, record_type string, refers_to string, target_uri string"
RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"


def _records(pages: DataFrame, min_bytes: int, date: str) -> DataFrame:
    """Each page as the text of a WARC record, without the gap at its end."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    # Only payloads that occur again are looked up; Spark splits the rows of a frequent one.
    copies = (known.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = known.join(copies, "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "size", F.lit(GAP))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    headers = F.concat_ws(  # leaves out headers without a value
        LINE, F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("page_id"))), F.lit(f"WARC-Date: {date}"), header("WARC-Target-URI", url),
        F.when(revisit, header("WARC-Refers-To", urn(F.col("original")))), F.when(revisit, f"WARC-Profile: {IDENTICAL_PAYLOAD}"),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response"), header("Content-Length", F.octet_length(block).cast("string")))
    return rows.select(F.concat(headers, F.lit(GAP), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as archives under `folder`, each one gzip stream.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest page_id is
    stored; the others become revisit records that refer to it. NULL html is an empty payload,
    a NULL url gives no address. Rows that repeat the stored page_id are stored too; a page
    without an id is never referred to. `date` is the time of capture of all pages.
    """
    _records(pages, min_bytes, date).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _headers(lines: list[bytes]) -> dict[str, str]:
    named = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def _parts(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """For each record its headers and its bytes, in chunks that must be used before the next record."""
    def content(head: bytes, left: int) -> Iterator[bytes]:
        yield head
        while left:
            chunk = stream.read(min(left, CHUNK))
            if not chunk:
                raise ValueError("the archive ends within a record")
            left -= len(chunk)
            yield chunk
        yield GAP.encode()

    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        headers = _headers(head[1:])
        yield headers, content(b"".join(head) + line, int(headers["content-length"]))


def _plain(uri: str | None) -> str | None:
    return uri.strip("<>") if uri else None


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under `source` with a gzip member for each record; return the index.

    The new archives and the index, a Parquet table, lie under `target`, which every machine
    must reach. The index has one row for each record: `archive`, `offset` and `length` of its
    member, `record_id`, `record_type`, `refers_to` and `target_uri`. A record is never held in
    memory whole. An archive that ends within a record is an error.
    """
    archives = f"{target.rstrip('/')}/archives"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            name, rows, offset = f"{archives}/{uuid.uuid4().hex}.warc.gz", [], 0
            (files, path), (new_files, new_path) = _open(uri), _open(name)
            new_files.create_dir(new_path.rpartition("/")[0])
            with (files.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
                  new_files.open_output_stream(new_path, compression=None) as out):
                for headers, content in _parts(stream):
                    member, length = zlib.compressobj(wbits=31), 0
                    for chunk in content:
                        length += out.write(member.compress(chunk))
                    length += out.write(member.flush())
                    rows.append((name, offset, length, _plain(headers.get("warc-record-id")), headers.get("warc-type"),
                                 _plain(headers.get("warc-refers-to")), headers.get("warc-target-uri")))
                    offset += length
            names = [field.split()[0] for field in INDEX.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=pa.schema(
                [(n, pa.int64() if n in ("offset", "length") else pa.string()) for n in names]))

    # The scan lists the files and deals them out by size; their content is not read.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    index = f"{target.rstrip('/')}/index"
    files.mapInArrow(rewrite, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that rows of an index name, each by itself.

    Returns `record_id`, `record_type`, `refers_to`, `target_uri`, and `payload_bytes`,
    `payload_digest` (SHA-1, hexadecimal) and `payload` of the HTTP response. A revisit has no
    payload; its size and digest are those of the payload that it refers to.
    """
    kept = [field.split()[0] for field in RECORD.split(", ")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in kept])
        opened, archive, rows, size = None, None, [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["archive"] != opened:
                files, path = _open(row["archive"])
                opened, archive = row["archive"], files.open_input_file(path)
            archive.seek(row["offset"])
            head, _, block = zlib.decompress(archive.read(row["length"]), 31).partition(GAP.encode())
            headers = _headers(head.split(LINE.encode())[1:])
            http, _, payload = block[:int(headers["content-length"])].partition(GAP.encode())
            if row["record_type"] == "revisit":
                payload = None
                length = _headers(http.split(LINE.encode())[1:]).get("content-length")
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            else:
                length, digest = len(payload), hashlib.sha1(payload).hexdigest()
            rows.append({**{n: row.get(n) for n in kept}, "payload_bytes": length and int(length), "payload_digest": digest,
                         "payload": payload})
            size += len(payload or b"")
            if size > CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # An index is far smaller than its archives, so tasks are counted by what they will read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    tasks = max(tasks, index.sparkSession.sparkContext.defaultParallelism)
    return index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD)


def page_of(record_id: Column) -> Column:
    """The page_id in a record id that `write_archives` gave; NULL if the page had none."""
    return F.nullif(F.replace(record_id, F.lit(PAGE_URN), F.lit("")), F.lit("")).cast("long")
