"""Web archive (WARC 1.0) files: writing pages, and reading archives in parallel.

Record lengths are only in the headers, so a task that starts in the middle of
a file cannot know which ``WARC/1.0`` begins a record: payloads may hold the
same bytes. Each task therefore reports, for every place that looks like a
record, where the next one would start. Following these links from the start
of the file reaches exactly the true records. The links are followed by pointer
jumping, which doubles the distance in each step.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.store import file_system, new_folder, staged

MAGIC, GAP = b"WARC/1.0\r\n", b"\r\n\r\n"
#: What every record's header begins with: the version and a field's name.
_BEGINS = re.compile(rb"WARC/1\.0\r\n[^\s:]+[ \t]*:")
#: Bytes of a header that are read first; a longer one is read on.
HEADER_BYTES = 1 << 16
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data) -> F.Column:
    """SHA-1 of a binary column in upper-case base32, as archives write it."""
    hexed = F.sha1(data)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archive(pages: DataFrame, revisit_bytes: int = 0) -> str:
    """Writes one record per row of ``pages`` (page_id, url, html) and returns the folder.

    The payload is the html in UTF-8, empty for null. Among records with equal
    payloads of at least ``revisit_bytes`` bytes, the one with the largest
    page_id holds the payload; the others are revisits that refer to it. Rows
    that repeat the largest page_id are all written with their payload. A row
    without page_id is never a revisit's target unless all equal ones lack it.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", "html", base32_sha1(body).alias("digest"), F.octet_length(body).alias("bytes"))
    equal = own.filter(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("target"), F.count("*").alias("n"))
    shared = staged(equal.filter("n > 1").select(F.col("digest").alias("of"), "target"), "equal_payloads")
    # Only digests that repeat are looked up, so where few do, no page is moved.
    page = own.join(shared, (F.col("digest") == F.col("of")) & (F.col("bytes") >= revisit_bytes), "left")
    revisit = F.col("target").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("target"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("target"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    )
    folder = new_folder(pages.sparkSession, "warc")
    page.select(record.alias("record")).write.option("lineSep", "\r\n\r\n").text(folder)
    return folder


def _header(f, at: int) -> tuple[dict[bytes, bytes], int, int] | None:
    """Fields of the record that starts at ``at``, where its block starts, and where the next record would."""
    f.seek(at)
    data = f.read(HEADER_BYTES)
    while (stop := data.find(GAP)) < 0:
        more = f.read(len(data)) if _BEGINS.match(data) else b""
        if not more:
            return None
        data += more
    head = data[:stop]
    if not _BEGINS.match(head):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    length = fields.get(b"content-length", b"")
    if not length.isdigit():
        return None
    start = at + len(head) + len(GAP)
    return fields, start, start + int(length) + len(GAP)


def _links(f, start: int, end: int) -> list[tuple[int, int]]:
    """Every place in [start, end) that looks like a record, and where its chain leaves these bytes.

    Chains that break off inside, as most that begin in a payload do, are left out.
    """
    f.seek(start)
    data = f.read(end - start + len(MAGIC) - 1)
    leaves: dict[int, int] = {}
    for found in reversed([start + m.start() for m in re.finditer(re.escape(MAGIC), data)]):
        record = _header(f, found)
        if record:
            after = record[2] if record[2] >= end else leaves.get(record[2])
            if after is not None:
                leaves[found] = after
    return list(leaves.items())


def _ranges(files: DataFrame, block_bytes: int) -> DataFrame:
    cuts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.filter("length > 0").select("path", cuts.alias("from")).repartition(tasks, "path", "from")


def record_starts(files: DataFrame, block_bytes: int) -> DataFrame:
    """(path, from, entry): for each block of ``block_bytes`` bytes, where its first true record starts.

    ``files`` has path and length. Blocks in which no record starts have no row.
    """

    def links(batches):
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("from").to_pylist(), strict=True):
                system, own = file_system(path)
                with system.open_input_file(own) as f:
                    found = _links(f, at, at + block_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(found), pa.string()), pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())],
                    names=["path", "entry", "next"],
                )

    jump = staged(_ranges(files, block_bytes).mapInArrow(links, "path string, entry long, next long"), "record_links")
    reached = files.filter("length > 0").select("path", F.lit(0).cast("long").alias("entry"))
    longest = files.agg(F.max("length")).first()[0] or 0
    for _ in range((max(longest - 1, 0) // block_bytes).bit_length()):
        step = reached.join(jump, ["path", "entry"]).select("path", F.col("next").alias("entry"))
        reached = staged(reached.union(step).distinct(), "records_reached")
        far = jump.select("path", F.col("entry").alias("next"), F.col("next").alias("far"))
        jump = staged(jump.join(far, ["path", "next"]).select("path", "entry", F.col("far").alias("next")), "record_links")
    begins = F.col("entry") - F.col("entry") % block_bytes
    return reached.select("path", begins.alias("from"), "entry")


def read_archive(spark: SparkSession, folder: str, block_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the uncompressed archives in ``folder``, read in blocks by many tasks.

    Columns: page_id, record_type, refers_to, url, payload_digest, payload_bytes
    (both of the full payload, also for revisits) and payload (null for
    revisits). An empty folder or file gives no rows. A file that does not
    consist of whole records up to its end is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "length")

    def number(field: bytes | None) -> int | None:
        digits = re.fullmatch(rb"<urn:page:(-?\d+)>", field or b"")
        return int(digits[1]) if digits else None

    def read(batches):
        for batch in batches:
            for path, start, at in zip(*(batch.column(c).to_pylist() for c in ("path", "from", "entry")), strict=True):
                system, own = file_system(path)
                rows, held = [], 0
                with system.open_input_file(own) as f:
                    length = f.size()
                    while at < min(start + block_bytes, length):
                        record = _header(f, at)
                        if record is None or record[2] > length:
                            raise ValueError(f"{path}: no whole record at byte {at} of {length}")
                        fields, begins, at = record
                        f.seek(begins)
                        http, _, payload = f.read(at - len(GAP) - begins).partition(GAP)
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                        revisit = fields[b"warc-type"] == b"revisit"
                        rows.append({
                            "page_id": number(fields[b"warc-record-id"]), "record_type": fields[b"warc-type"].decode(),
                            "refers_to": number(fields.get(b"warc-refers-to")), "url": fields[b"warc-target-uri"].decode(errors="replace"),
                            "payload_digest": fields[b"warc-payload-digest"].decode().removeprefix("sha1:"),
                            "payload_bytes": size, "payload": None if revisit else payload,
                        })
                        held += len(payload)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = record_starts(files, block_bytes).repartition(tasks, "path", "from")
    return entries.mapInArrow(read, "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all ``pages`` and describes each record as read back; digests of held payloads are computed anew."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    held = F.col("payload").isNotNull()
    return read_archive(pages.sparkSession, write_archive(pages)).select(
        "page_id",
        F.when(held, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "url",
    )
