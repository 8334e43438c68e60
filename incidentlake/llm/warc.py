"""Web pages as WARC archives: written in parallel, the same files on every run.

Records are sorted by page id and cut into files wherever the running total of
their compressed sizes passes a limit, so the cut depends on the pages alone.
Each file has one writer.  Files are written under temporary names, renamed when
all are complete, and listed in a manifest that is written last: readers only
see what a manifest names, and a run that broke off leaves none.
"""

from __future__ import annotations

import hashlib
import json
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators.ordering import running_total_before

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = "manifest.json"
LINE = "\r\n"
#: Ends every record; Spark's text writer puts it after each value.
RECORD_END = LINE * 2
ID_PREFIX = "urn:page:"
#: About what a record's header lines take when compressed.
HEADER_BYTES = 300
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("string")


def _packed(payload: Column) -> Column:
    """The payload compressed: pages travel between tasks in this form."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([zlib.compress(p) for p in batch], dtype=object)

    return pack(payload.cast("binary"))


def _unpacked(packed: Column) -> Column:
    @F.pandas_udf("string")
    def unpack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if p is None else zlib.decompress(p).decode() for p in batch], dtype=object)

    return unpack(packed)


def _record() -> Column:
    """Header lines, HTTP lines and payload of one record; revisits carry no payload."""
    revisit = F.col("refers_to_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(LINE * 2))
    body = F.when(revisit, F.lit("")).otherwise(_payload())
    url = F.translate(F.coalesce(F.col("url").cast("string"), F.lit("")), "\r\n", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("captured")),
        F.when(url != "", F.concat(F.lit("WARC-Target-URI: "), url)),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("refers_to_id").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), http, body)


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = 16 << 20, revisit_from: int = 100,
                   captured: str = "1970-01-01T00:00:00Z") -> list[dict]:
    """Write every row of ``pages`` (page_id, url, html) as a record below ``folder``.

    A new file starts when the compressed size of the records before passes a
    multiple of ``roll_bytes``.  Of pages with equal payloads of at least
    ``revisit_from`` bytes, the one with the smallest page_id is written whole
    and the others refer to it.  ``captured`` is the date in all headers.

    A null html is an empty payload, a null url leaves out its header line, a
    page without an id is written whole with an empty id.  Rows that share a
    page_id each give a record.  Returns the manifest: name and bytes of each
    file; an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    digest = F.sha2(_payload().cast("binary"), 256)
    sizes = pages.select("page_id", digest.alias("payload_digest"),
                         F.octet_length(_payload()).cast("long").alias("payload_bytes"),
                         (F.octet_length(_packed(_payload())) + HEADER_BYTES).cast("long").alias("packed"))
    # One row for each page and payload, so that joining it back repeats nothing.
    once = sizes.groupBy("page_id", "payload_digest", "payload_bytes").agg(F.sum("packed").alias("packed"))
    placed = running_total_before(once, ["page_id", "payload_digest"], "packed", "before")
    first = (placed.where(F.col("payload_bytes") >= revisit_from).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    plan = (placed.join(first, "payload_digest", "left")
            .select(F.col("page_id").alias("own_id"), "payload_digest", "payload_bytes",
                    F.floor(F.col("before") / roll_bytes).alias("file"),
                    F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to_id")))
    records = (pages.select("page_id", "url", _packed(_payload()).alias("packed"), digest.alias("own_digest"))
               .join(plan, F.col("page_id").eqNullSafe(F.col("own_id"))
                     & (F.col("own_digest") == F.col("payload_digest")))
               .withColumn("packed", F.when(F.col("refers_to_id").isNull(), F.col("packed"))))
    lines = (records.repartition("file")
             .withColumns({"html": _unpacked(F.col("packed")), "captured": F.lit(captured)})
             .select("file", "page_id", _record().alias("value"))
             .sortWithinPartitions("file", "page_id").select("file", "value"))
    partial = f"{folder}/_writing"
    (lines.write.partitionBy("file").option("compression", "gzip").option("lineSep", RECORD_END).text(partial))
    return _commit(spark, partial, folder)


def _commit(spark: SparkSession, partial: str, folder: str) -> list[dict]:
    """Give complete files their names, then write the manifest."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    manifest = []
    for shard in store.listStatus(path(partial)):
        if shard.isDirectory() and "=" in shard.getPath().getName():
            number = int(shard.getPath().getName().split("=")[1])
            for k, part in enumerate(store.listStatus(shard.getPath())):
                name = f"pages-{number:08d}-{k:03d}.warc.gz"
                if not store.rename(part.getPath(), path(f"{folder}/{name}")):
                    raise OSError(f"could not name {name} in {folder}")
                manifest.append({"name": name, "bytes": part.getLen()})
    manifest.sort(key=lambda f: f["name"])
    out = store.create(path(f"{folder}/_{MANIFEST}"), False)
    out.write(json.dumps(manifest).encode())
    out.close()
    if not store.rename(path(f"{folder}/_{MANIFEST}"), path(f"{folder}/{MANIFEST}")):
        raise OSError(f"could not write the manifest of {folder}")
    return manifest


def parse_records(packed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header lines (lower-case names) and block of each record of a gzip file, one at a time."""
    stream = zlib.decompressobj(31)
    held, rest = bytearray(), memoryview(packed)

    def fill(size: int) -> bool:
        nonlocal stream, rest
        while len(held) < size and (len(rest) or stream.unconsumed_tail):
            held.extend(stream.decompress(stream.unconsumed_tail or rest[:1 << 16], 1 << 20))
            if not stream.unconsumed_tail:
                rest = rest[1 << 16:]
            if stream.eof:  # files may be made of several gzip members
                rest = memoryview(stream.unused_data + bytes(rest))
                stream = zlib.decompressobj(31)
        return len(held) >= size

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("a record's header lines break off")
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split(LINE)[1:])
        headers = {k.lower(): v for k, v in headers.items()}
        size = int(headers["content-length"])
        if not fill(end + 4 + size + 4):
            raise ValueError("a record's block breaks off")
        yield headers, bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size + 4]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records that the manifest of ``folder`` names.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and html (null for revisits).  A payload that does not match its digest
    stops the job.
    """
    names = [f["name"] for f in json.loads(spark.read.text(f"{folder}/{MANIFEST}", wholetext=True).first()[0])]
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, html string")
    if not names:
        return spark.createDataFrame([], schema)

    def number(value: str | None) -> int | None:
        digits = (value or "").strip("<>").removeprefix(ID_PREFIX)
        return int(digits) if digits else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in schema.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for head, block in parse_records(content):
                    lines, _, payload = block.partition(b"\r\n\r\n")
                    length = int(lines.rsplit(b"Content-Length: ", 1)[1])
                    expected, kind = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != expected:
                        raise ValueError(f"damaged payload in record {head['warc-record-id']}")
                    rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), length, expected, kind,
                                 number(head.get("warc-refers-to")), payload.decode() if kind == "response" else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    files = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names])
    return files.select("content").mapInPandas(records, schema)
