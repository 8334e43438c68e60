"""Streams over several micro-batches and a restart equal the batch jobs."""

import os

import pyarrow.parquet as pq

from incidentlake.config import RunFolder
from incidentlake.operators import cache, documents, reports
from incidentlake.plans import stream_jobs
from incidentlake.schemas import LOOKUPS_SCHEMA
from incidentlake.streaming.runner import run_available, stream_files, stream_table
from tests.helpers import rows_of


def _land(table_file: str, folder: str, order: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in ``order`` (arrival order)."""
    data = pq.read_table(table_file).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * step, step), name)
        names.append(name)
    return names


def _staged(table_file, scratch, order, parts=6, first=3):
    """Land the first files now and return a callable landing the rest."""
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    files = _land(table_file, staging, order, parts)
    for age, f in enumerate(reversed(files)):  # files of the same millisecond would arrive in any order
        written = os.stat(f).st_mtime - age
        os.utime(f, (written, written))
    os.makedirs(landing)
    for f in files[:first]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))

    def rest():
        for f in files[first:]:
            os.rename(f, os.path.join(landing, os.path.basename(f)))
    return landing, rest


def test_flags_survive_restart_and_late_rows(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    landing, rest = _staged(f"{root}/lookups.parquet", scratch, "request_id")
    run = RunFolder(spark, "flags-test", scratch)

    def drain():
        stream = stream_files(spark, landing, "*.parquet", LOOKUPS_SCHEMA, max_files_per_trigger=1)
        return stream_jobs.flag_stream(spark, stream, run)

    drain()
    rest()
    flags = drain()
    batch = cache.flag_repeats(spark.read.parquet(f"{root}/lookups.parquet"), 60)
    cols = ["request_id", "key", "ms", "hit", "expires_ms"]
    assert rows_of(flags.select(*cols).collect()) == rows_of(batch.select(*cols).collect())
    rate = cache.overall_hit_rate(flags).first()
    expected = cache.overall_hit_rate(batch).first()
    assert (rate.requests, rate.misses) == (expected.requests, expected.misses)


def test_late_request_reflags_later_ones(spark, scratch):
    first = os.path.join(scratch, "in")
    os.makedirs(first)
    import pyarrow as pa

    def put(name, rows):
        pq.write_table(pa.table({"request_id": [r[0] for r in rows], "key": ["k"] * len(rows),
                                 "ms": [r[1] for r in rows]}), os.path.join(first, name))

    run = RunFolder(spark, "late-test", scratch)
    t0 = 1_770_000_000_000
    put("a.parquet", [(1, t0), (2, t0 + 100_000), (3, t0 + 150_000)])
    stream_jobs.flag_stream(spark, stream_files(spark, first, "*.parquet", LOOKUPS_SCHEMA), run)
    put("b.parquet", [(4, t0 + 70_000)])
    flags = stream_jobs.flag_stream(spark, stream_files(spark, first, "*.parquet", LOOKUPS_SCHEMA), run)
    got = {r.request_id: (r.hit, r.expires_ms - t0) for r in flags.collect()}
    assert got == {1: (False, 60_000), 4: (False, 130_000), 2: (True, 130_000), 3: (False, 210_000)}


def test_ingest_stream_restart_has_no_loss_or_repeats(spark, data_root, scratch):
    from incidentlake.schemas import FEED_POLLS_SCHEMA
    from incidentlake.streaming.ingest import ingest_documents

    root = os.path.join(data_root, "sf0.01")
    landing, rest = _staged(f"{root}/feed_polls.parquet", scratch, "poll_id")
    run = RunFolder(spark, "ingest-test", scratch)

    def drain():
        polls = stream_files(spark, landing, "*.parquet", FEED_POLLS_SCHEMA, max_files_per_trigger=1)
        return stream_jobs.ingest_feed_stream(spark, polls, run)

    drain()
    rest()
    store = drain()
    expected = ingest_documents(spark.read.parquet(f"{root}/feed_polls.parquet"))
    assert rows_of(store.select("_id", "_seq", "doc").collect()) == rows_of(
        expected.select("_id", "_seq", "doc").collect())


def test_ingest_stream_takes_every_poll_id_and_numbers_by_arrival(spark, scratch):
    from incidentlake.schemas import FEED_POLLS_SCHEMA

    # Made-up polls: the smallest and largest possible ids, and the first that needs more than 32 bits.
    arrivals = [[1 << 32, 7], [(1 << 63) - 1], [], [-(1 << 63)]]
    landing, run = os.path.join(scratch, "in"), RunFolder(spark, "ingest-ids", scratch)
    for ids in arrivals:  # every turn restarts the stream
        polls = [(i, 0, "http://feed/georss", 200, None, '{"alerts": [{"a": 1, "comments": []}, 2]}') for i in ids]
        polls.append((5, 0, "http://feed/georss", 500, None, None))
        spark.createDataFrame(polls, FEED_POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        store = stream_jobs.ingest_feed_stream(spark, stream_files(spark, landing, "*.parquet", FEED_POLLS_SCHEMA), run)
    rows = store.orderBy("_seq").collect()
    assert [(r.poll_id, r.pos, r.doc) for r in rows] == [
        (i, pos, doc) for ids in arrivals for i in ids for pos, doc in enumerate(['{"a":1}', "2"])]
    assert len({r._seq for r in rows}) == len({r._id for r in rows}) == len(rows)


def test_log_shipping_restart_ships_each_line_once(spark, data_root, scratch):
    from incidentlake.operators.logs import shipped_events
    from incidentlake.schemas import LOG_LINES_SCHEMA
    from incidentlake.streaming.logs import ship_writer

    root = os.path.join(data_root, "sf0.01")
    landing, rest = _staged(f"{root}/log_lines.parquet", scratch, "ts")
    containers = spark.read.parquet(f"{root}/containers.parquet")
    out, checkpoint = os.path.join(scratch, "events"), os.path.join(scratch, "checkpoint")

    def drain():
        lines = stream_files(spark, landing, "*.parquet", LOG_LINES_SCHEMA, max_files_per_trigger=1)
        run_available(ship_writer(lines, containers, out), checkpoint)

    drain()
    rest()
    drain()
    cols = ["index", "path", "line_no", "ts", "container_id", "message", "name", "image", "host"]
    batch = shipped_events(spark.read.parquet(f"{root}/log_lines.parquet"), containers)
    assert rows_of(spark.read.parquet(out).select(*cols).collect()) == rows_of(batch.select(*cols).collect())


def test_stream_job_resumes_from_its_folder(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    folder = os.path.join(scratch, "reports-run")
    first = rows_of(stream_jobs.stream_incident_reports(spark, root, folder=folder).collect())
    again = rows_of(stream_jobs.stream_incident_reports(spark, root, folder=folder).collect())
    assert first == again and len(first) > 0


def test_flag_tables_compact_without_changing_results(spark, data_root, scratch):
    from incidentlake.streaming.cache import flag_table, flag_writer

    root = os.path.join(data_root, "sf0.01")
    landing, rest = _staged(f"{root}/lookups.parquet", scratch, "request_id")
    table = flag_table(spark, os.path.join(scratch, "flags"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def drain():
        stream = stream_files(spark, landing, "*.parquet", LOOKUPS_SCHEMA, max_files_per_trigger=1)
        run_available(flag_writer(stream, table, compact_every=2), checkpoint)

    drain()
    rest()
    drain()
    assert table.latest_base() == 4
    flags = table.read()
    batch = cache.flag_repeats(spark.read.parquet(f"{root}/lookups.parquet"), 60)
    cols = ["request_id", "key", "ms", "hit", "expires_ms"]
    assert rows_of(flags.select(*cols).collect()) == rows_of(batch.select(*cols).collect())
    rate = cache.overall_hit_rate(flags).first()
    expected = cache.overall_hit_rate(batch).first()
    assert (rate.requests, rate.misses) == (expected.requests, expected.misses)


def test_a_table_streams_whole_as_a_file_and_as_a_folder(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    _land(f"{root}/lookups.parquet", f"{scratch}/parts/lookups.parquet", "request_id", 3)
    expected = spark.read.parquet(f"{root}/lookups.parquet").count()
    for name, source in (("file", root), ("folder", f"{scratch}/parts")):
        stream = stream_table(spark, source, "lookups", LOOKUPS_SCHEMA)
        out = f"{scratch}/{name}"
        run_available(stream.writeStream.format("parquet").option("path", f"{out}/rows"), f"{out}/checkpoint")
        assert spark.read.parquet(f"{out}/rows").count() == expected
