"""Web archives: writing pages as WARC records, reading archives, and assembling transactions.

A capture is stored as several records: the response (or a *revisit* where an
earlier response had the same payload), the request and its metadata. They
name each other in ``WARC-Concurrent-To``. ``assemble_captures`` joins them
into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import column_index
from forcelab.sinks.storage import locate, publishing

MAIN_TYPES = ("response", "revisit")
CRLF = b"\r\n"


def record_id(*parts) -> str:
    """A record id that is the same whenever the record is written again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, own_id: str, headers: dict[str, str], block: bytes, level: int = 3) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Record-ID": own_id, **headers, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    pack = zlib.compressobj(level, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines + CRLF + block + CRLF + CRLF) + pack.flush()


def write_pages(pages: DataFrame, folder: str, captured_at: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write each row of ``page_id``, ``url``, ``html`` as response or revisit, request and metadata.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest ``page_id`` is a response and the others revisit it. A null
    ``html`` is an empty payload, a null ``url`` an empty address. Repeated rows
    become repeated captures. Returns ``path`` and ``n_captures`` per archive;
    ``folder`` must be visible to every executor.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = rows.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).filter(F.col("size") >= min_revisit_bytes)
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("last > refers_to")
    revisits = keys.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    marked = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")

    def write(batches):
        first = next(batches, None)
        if first is None:
            return
        task, n = TaskContext.get().partitionId(), 0
        path = f"{folder}/pages-{task:06d}.warc.gz"
        with publishing(path) as stream:
            for batch in (b for part in ([first], batches) for b in part):
                for row in batch.to_pylist():
                    for data in capture_records(row, f"{task}/{n}", captured_at):
                        stream.write(data)
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "n_captures": [n]})

    return stored(marked.mapInArrow(write, "path string, n_captures bigint"), "archives")


def capture_records(row: dict, place: str, captured_at: str) -> Iterator[bytes]:
    """The records of one capture; ``place`` tells repeated rows apart."""
    page, url, payload, refers_to = row["page_id"], " ".join(row["url"].split()), row["payload"], row["refers_to"]
    main, digest = record_id("main", page, place), payload_digest(payload)
    common = {"WARC-Target-URI": url, "WARC-Date": captured_at}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    described = {**common, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    fields = f"page: {page}\r\n"
    if refers_to is None:
        yield record("response", main, described, http + payload)
    else:
        described["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record("revisit", main, described, http)
        fields += f"refers-to-page: {refers_to}\r\n"
    linked = {**common, "WARC-Concurrent-To": main}
    yield record("request", record_id("request", page, place), {**linked, "Content-Type": "application/http;msgtype=request"},
                 f"GET {url} HTTP/1.1\r\n\r\n".encode())
    yield record("metadata", record_id("metadata", page, place), {**linked, "Content-Type": "application/warc-fields"}, fields.encode())


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (by lower-case name) and block of each record of an uncompressed archive."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        size = int(headers["content-length"][0])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield headers, block


RECORD = ("record_id string, type string, concurrent_to array<string>, target_uri string, date string, "
          "payload_digest string, payload_bytes bigint, http_head string, payload binary")


def _row(headers: dict[str, list[str]], block: bytes) -> dict:
    one = {k: v[0] for k, v in headers.items()}
    kind, head, payload = one.get("warc-type"), "", block
    if one.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        head = head.decode("latin-1")
    size = len(payload)
    if kind == "revisit":
        lengths = [line.split(":", 1)[1] for line in head.split("\r\n") if line.lower().startswith("content-length:")]
        size, payload = int(lengths[0]) if lengths else None, None
    digest = one["warc-payload-digest"].rpartition(":")[2] if kind == "revisit" and "warc-payload-digest" in one else payload_digest(payload or b"")
    return {"record_id": one.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to", []),
            "target_uri": one.get("warc-target-uri"), "date": one.get("warc-date"), "payload_digest": digest, "payload_bytes": size,
            "http_head": head, "payload": payload}


def read_records(archives: DataFrame, batch_bytes: int = 4 << 20) -> DataFrame:
    """One row per record of the archives listed in ``path``, gzip-compressed or not.

    Digest and length are those of the full payload: computed for stored
    payloads, taken from the record's headers for revisits.
    """
    at = column_index(archives, "path")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 3, pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def run(batches):
        for batch in batches:
            for path in batch.column(at).to_pylist():
                system, name = locate(path)
                with system.open_input_file(name) as raw:
                    packed = raw.read(2) == b"\x1f\x8b"
                    raw.seek(0)
                    rows, held = [], 0
                    for headers, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 20)):
                        rows.append(_row(headers, block))
                        held += len(block)
                        if held >= batch_bytes or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(tasks, "path").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit), ``requests`` and ``metadata`` records.

    Records belong together when either names the other as concurrent. A
    request or metadata record without a response is a capture of its own, so no
    record is lost.
    """
    body = F.struct("record_id", "type", "target_uri", "date", "payload_digest", "payload_bytes", "http_head", "payload")
    is_main = F.col("type").isin(*MAIN_TYPES)
    main = records.filter(is_main).select(F.col("record_id").alias("capture"), body.alias("response"))
    others = records.filter(~is_main | F.col("type").isNull()).select("record_id", "type", "concurrent_to", body.alias("record"))
    named = records.filter(is_main).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("by"))
    named = named.groupBy("record_id").agg(F.min("by").alias("by"))
    linked = others.join(named, "record_id", "left").withColumn("capture", F.coalesce("by", F.get("concurrent_to", F.lit(0)), "record_id"))
    sides = linked.groupBy("capture").agg(
        F.collect_list(F.when(F.col("type") == "request", F.col("record"))).alias("requests"),
        F.collect_list(F.when(~F.col("type").eqNullSafe("request"), F.col("record"))).alias("metadata"))
    return main.join(sides, "capture", "full_outer").select("capture", "response", "requests", "metadata")
