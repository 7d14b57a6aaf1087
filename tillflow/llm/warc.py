"""Web archives: writes pages as WARC records, reads them back and merges the captures into one index.

A payload that several pages share is stored once, with the newest of them; the others become
revisit records that refer to it. Every record is a gzip member of its own, and its capture names the
archive, offset and length, so that one page can be fetched without reading the rest of its archive.
Reading gives one run of captures per archive, sorted by address
and time. The runs are cut into ranges of the whole order, and each range merges its parts of
the runs with a tree of losers, so the index as a whole lists every address's captures in order.

Pages carry no capture time; their number stands in for it, as seconds, up to the last second of the
year 9999.

Defined results: a page without a number is stored whole and sorts before the others of its address.
A null payload is empty. A null address is empty, and line breaks in an address
are left out of its record. Without pages there are no archives and no captures.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import run_folder

SHARED_BYTES = 1_000
# An archive, which is read back as a whole, is closed at the first record that fills it.
ARCHIVE_BYTES = 32_000_000
# Captures that one task merges.
RANGE_CAPTURES = 500_000
# Compressed bytes handed over at once; what lies behind the end of a record is handed over again.
PIECE_BYTES = 16_384
LAST_SECOND = 253_402_300_799
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURE = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
CAPTURE_TYPES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long, length long"
)


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def archives_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of ``batches``, compressed one by one and joined into archives."""

    def closed(members: list[bytes]) -> pa.RecordBatch:
        # The text writer ends each file with a zero byte. A member ends with one too, the highest of
        # its size, unless it has 16 MiB or more; then the byte is padding, which gzip allows.
        return pa.RecordBatch.from_pydict({"archive": [b"".join(members).removesuffix(b"\0")]})

    members, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            members.append(gzip.compress(record.as_py().encode(), mtime=0))
            size += len(members[-1])
            if size >= ARCHIVE_BYTES:
                yield closed(members)
                members, size = [], 0
    if members:
        yield closed(members)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into compressed archives in ``folder``."""
    payload = F.coalesce("html", F.lit(""))
    measured = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(F.coalesce("url", F.lit("")), "\r\n", "").alias("url"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).cast("long").alias("bytes"),
    )
    shared = (
        measured.where(F.col("bytes") >= SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "newest")
    )
    shared.write.parquet(f"{folder}/shared")
    shared = pages.sparkSession.read.parquet(f"{folder}/shared")

    revisit = F.coalesce(F.col("newest") != F.col("page_id"), F.lit(False))
    block_bytes = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("bytes"))
    second = F.least(F.greatest(F.coalesce("page_id", F.lit(0)), F.lit(0)), F.lit(LAST_SECOND))
    when = F.date_format(F.timestamp_seconds(second), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), when),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("newest")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes),
    )
    body = F.when(revisit, "").otherwise(F.col("payload"))
    (
        measured.join(shared, "digest", "left")
        .select(F.concat(head, F.lit("\r\n\r\n" + HTTP_HEAD), body, F.lit("\r\n\r\n")).alias("record"))
        .mapInArrow(archives_of, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", 1)
        .text(f"{folder}/archives")
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and uncompressed bytes of each record in an archive."""
    start, left = 0, memoryview(archive)
    while start < len(left) and left[start]:
        member = zlib.decompressobj(wbits=31)
        parts, end = [], start
        while not member.eof:
            piece = left[end : end + PIECE_BYTES]
            if not piece:
                raise ValueError(f"the record at {start} is cut off")
            parts.append(member.decompress(piece))
            end += len(piece)
        end -= len(member.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def url_key(url: str) -> str:
    """``url`` with its host's labels reversed, so that the pages of a domain sort together."""
    rest = url.partition("://")[2].partition("#")[0].lower()
    cut = min((at for at in map(rest.find, "/?") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].split("."))) + ")" + rest[cut:]


def page_number(identifier: str | None) -> int | None:
    number = (identifier or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def place(row: Sequence) -> tuple:
    """The order of captures: address, time and page number, none first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of the index, without its place; a stored payload is measured and digested anew."""
    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (
        url_key(fields.get("WARC-Target-URI", "")),
        fields["WARC-Date"],
        page_number(fields["WARC-Record-ID"]),
        size,
        digest,
        fields["WARC-Type"],
        page_number(fields.get("WARC-Refers-To")),
    )


def batch_of(rows: Sequence[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in CAPTURE]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, CAPTURE, strict=True)], schema=CAPTURE
    )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of the archives in ``folder``, those of each archive in order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, archive in zip(*batch.columns, strict=True):
                run = (
                    (*capture(*parse_record(record)), name.as_py(), offset, length)
                    for offset, length, record in records(archive.as_py())
                )
                yield batch_of(sorted(run, key=place))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/archives")
    return files.select("path", "content").mapInArrow(read, CAPTURE_TYPES)


def merged(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """The rows of sorted ``runs`` in one order, by a tree of losers.

    Each inner node of the tree keeps the run that lost there. When the winner's next row enters,
    it only meets the losers on its way to the top.
    """
    end = (1,)
    k = len(runs)
    rest = [iter(run) for run in runs]

    def key(run: int) -> tuple:
        return end if heads[run] is None else (0, *place(heads[run]), run)

    heads = [next(r, None) for r in rest]
    losers, winners = [0] * max(k, 1), [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if key(left) <= key(right) else (right, left)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = next(rest[top], None)
        node = (top + k) // 2
        while node:
            if key(losers[node]) < key(top):
                losers[node], top = top, losers[node]
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures of ``runs`` ordered by address, time and page, over partitions and within them.

    Ranges are drawn over all three columns, so a much captured address is spread like any other.
    What a task receives of a run is in order; wherever a row is smaller than the one before it,
    the next run begins.
    """
    ranges = max(1, -(-runs.count() // RANGE_CAPTURES))
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        breaks = [at for at, (a, b) in enumerate(pairwise(rows), 1) if place(b) < place(a)]
        parts = [rows[a:b] for a, b in pairwise([0, *breaks, len(rows)])]
        held = []
        for row in merged(parts):
            held.append(row)
            if len(held) == 10_000:
                yield batch_of(held)
                held = []
        yield batch_of(held)

    return runs.repartitionByRange(ranges, *order).mapInArrow(merge, CAPTURE_TYPES)


def capture_index(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder, read them back and return the merged index."""
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder)
    read_runs(spark, folder).write.parquet(f"{folder}/runs")
    return merge_runs(spark.read.schema(CAPTURE_TYPES).parquet(f"{folder}/runs"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its archive gives it back: payload size and digest, record type and reference."""
    index = capture_index(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
