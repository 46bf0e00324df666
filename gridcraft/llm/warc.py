"""Web pages as WARC archives with a merged capture index.

Each task writes its pages to gzip-compressed archives, one member per record, so a record
can be read by its offset alone.  A page whose content another page already holds is
written as a revisit record without it.

Every archive has an index run, sorted by URL key, capture time and page.  The runs are cut
into ranges of the whole index, and each range merges its stretches of all runs with a loser
tree, so the parts of the index follow each other and a URL's captures stand together in
time order.  A range holds a bounded number of captures whatever the crawl's size, as times
and pages divide even a single URL.

A null page counts as empty.  Contents under ``min_bytes`` are always written out.  Among
equal contents the smallest page id has the response record; if that id is repeated, each of
its rows has one.  A page without an id is never referred to unless no page with an id has
its content.  A null URL is written as an empty one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.session import new_work_dir

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256_000_000
#: Captures that one task merges.
RANGE_CAPTURES = 500_000
COMPRESSION = 1

INDEX = "url_key string, captured_at timestamp, page_id bigint, archive string, byte_offset bigint, record_bytes bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)


def url_key(url: str) -> str:
    """The URL with its host turned round, so that pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        return url


def _page_urn(page: int | None) -> str:
    return f"urn:page:{'' if page is None else page}"


def record(page: dict, captured_at: str) -> bytes:
    """One archive record: the WARC fields, the HTTP fields and, for a response, the page."""
    payload = b"" if page["record_type"] == "revisit" else (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = [f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <{_page_urn(page['page_id'])}>", f"WARC-Date: {captured_at}",
              f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{page['payload_digest']}"]
    if page["record_type"] == "revisit":
        fields += [f"WARC-Refers-To: <{_page_urn(page['refers_to'])}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + http + payload + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """What an archive record says, with size and digest taken from a response's page."""
    head, _, block = data.partition(b"\r\n\r\n")
    warc = {k.lower().decode(): v.decode() for k, v in _FIELD.findall(head)}
    block = block[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda urn: int(n) if (n := urn.strip("<>").rpartition(":")[2]) else None
    found = {"page_id": number(warc["warc-record-id"]), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
             "refers_to": number(warc.get("warc-refers-to", ":"))}
    if found["record_type"] == "response":
        return found | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    size = {k.lower(): v for k, v in _FIELD.findall(http)}[b"content-length"]
    return found | {"payload_bytes": int(size), "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:")}


def plan_records(pages: DataFrame, page_id: str, url: str, html: str, min_bytes: int) -> DataFrame:
    """Pages with their digest, record type and the page that a revisit refers to.

    Equal contents are found on digests alone; only contents that occur more than once are
    looked up again, and their table is written first so that its size is known.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                         F.octet_length(body).cast("bigint").alias("payload_bytes"), F.sha2(body, 256).alias("payload_digest"))
    path = new_work_dir(spark, "shared-pages")
    (pages.where(F.col("payload_bytes") >= min_bytes).groupBy(F.col("payload_digest").alias("digest"))
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").write.parquet(path))
    shared = spark.read.parquet(path)
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (pages.join(shared, pages["payload_digest"] == shared["digest"], "left")
            .select(*pages.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("first_id")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, captured_at: datetime, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = MIN_REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page below ``folder`` and return the archives' index runs.

    An archive belongs to one attempt of a task; those of failed attempts are in no run.
    """
    date = captured_at.astimezone(timezone.utc)
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        out, run, archive, offset = None, [], "", 0

        def finish() -> pa.RecordBatch:
            out.close()
            run.sort(key=lambda entry: (entry["url_key"], entry["page_id"] is None, entry["page_id"] or 0))
            return pa.RecordBatch.from_pylist(run, schema)

        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    archive, run, offset = f"pages-{uuid.uuid4().hex}.warc.gz", [], 0
                    out = store.open_output_stream(f"{path}/{archive}", compression=None)
                packer = zlib.compressobj(COMPRESSION, wbits=31)
                data = packer.compress(record(page, stamp)) + packer.flush()
                out.write(data)
                run.append({"url_key": url_key(page["url"] or ""), "captured_at": date, "page_id": page["page_id"],
                            "archive": archive, "byte_offset": offset, "record_bytes": len(data)})
                offset += len(data)
                if offset >= archive_bytes:
                    yield finish()
                    out = None
        if out:
            yield finish()

    schema = pa.schema([("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()),
                        ("archive", pa.string()), ("byte_offset", pa.int64()), ("record_bytes", pa.int64())])
    return plan_records(pages, page_id, url, html, min_bytes).mapInArrow(write, INDEX)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there,
    so the next entry costs one comparison per level."""
    size = len(runs)
    heads = [next(run, None) for run in runs]
    losers = [-1] * size

    def ahead(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] <= heads[b])

    winner = 0
    for run in range(size):
        winner, node = run, (run + size) // 2
        while node and losers[node] >= 0:
            if ahead(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        if node:
            losers[node] = winner
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            if ahead(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(runs: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """All captures in order of URL key, time and page: ``index_part`` and ``position`` in it
    number them, and the columns of the runs follow.  ``runs`` must be a written table."""
    ranges = -(-runs.count() // range_captures) or 1
    order = ["url_key", "captured_at", "page_id", "archive", "byte_offset"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        part = pa.Table.from_batches(batches)
        archives = part.column("archive").to_pylist()
        borders = [0, *(i for i in range(1, len(archives)) if archives[i] != archives[i - 1]), len(archives)]

        def run(start: int, stop: int) -> Iterator[tuple]:
            for entry in part.slice(start, stop - start).to_batches(max_chunksize=1000):
                columns = [entry.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")]
                for n, (key, time, page) in enumerate(zip(*columns), start):
                    yield key, time, page is not None, page or 0, n
                start += entry.num_rows

        merged = [entry[-1] for entry in merge_runs([run(a, b) for a, b in zip(borders, borders[1:])])]
        yield from part.take(merged).append_column("position", pa.array(range(len(merged)), pa.int64())).to_batches(max_chunksize=10_000)

    dealt = runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", "url_key", "captured_at", "page_id", "byte_offset")
    return (dealt.mapInArrow(merge, f"{INDEX}, position bigint")
            .select(F.spark_partition_id().alias("index_part"), "position", *runs.columns))


def read_archives(captures: DataFrame, folder: str) -> DataFrame:
    """The records of an index, read from their archives: the columns of ``captures``
    and a struct ``record``.  Captures of one archive are read in the order they stand."""
    @F.arrow_udf(f"struct<{RECORDS.replace(' ', ': ').replace(',:', ',')}>")
    def read(archives: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        file, name, found = None, None, []
        for archive, offset, size in zip(archives.to_pylist(), offsets.to_pylist(), sizes.to_pylist()):
            if archive != name:
                if file:
                    file.close()
                file, name = store.open_input_file(f"{path}/{archive}"), archive
            found.append(read_record(zlib.decompress(file.read_at(size, offset), wbits=31)))
        if file:
            file.close()
        return pa.array(found, kind)

    kind = pa.struct([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64())])
    return (captures.repartition("archive", F.floor(F.col("byte_offset") / 16_000_000)).sortWithinPartitions("archive", "byte_offset")
            .withColumn("record", read(F.col("archive"), F.col("byte_offset"), F.col("record_bytes"))))
