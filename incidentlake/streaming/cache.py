"""Fill-on-miss flags of a request stream, kept current in Spark's keyed state.

A hit depends on the last miss of its key, so a request that arrives late can
change the flags of all later ones.  Spark therefore keeps every key's requests
as state; a micro-batch replays the keys that it touches and emits the requests
whose flag is new or has changed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incidentlake.operators.replay import misses
from incidentlake.sources.keyed_table import KeyedTable
from incidentlake.streaming.tables import COMPACT_EVERY, upsert_each_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLAGS = "request_id long, key string, ms long, hit boolean, expires_ms long"
#: Each a packed array with one entry for every request; a miss expires a lifetime after itself.
STATE = "request_ids binary, times binary, expiries binary"


def _replay_key(ttl_s: int) -> Callable:
    def replay(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [np.frombuffer(part, np.int64) for part in state.get] if state.exists else [np.empty(0, np.int64)] * 3
        new = pd.concat(list(batches))
        ids = np.concatenate([known[0], new["request_id"].to_numpy(np.int64)])
        ms = np.concatenate([known[1], new["ms"].to_numpy(np.int64)])
        before = np.concatenate([known[2], np.full(len(new), -1)])  # -1: not flagged yet
        order = np.lexsort((ids, ms))
        ids, ms, before = ids[order], ms[order], before[order]
        missed = misses(ms, np.full(len(ms), ttl_s * 1000), np.zeros(len(ms), np.int64), np.full(len(ms), np.nan))
        expiries = ms[np.maximum.accumulate(np.where(missed, np.arange(len(ms)), 0))] + ttl_s * 1000
        state.update((ids.tobytes(), ms.tobytes(), expiries.tobytes()))
        # A request keeps its flag if it keeps its expiry, unless another one of that moment now misses first.
        changed = (expiries != before) | np.isin(ms, new["ms"])
        yield pd.DataFrame({"request_id": ids, "key": key[0], "ms": ms, "hit": ~missed, "expires_ms": expiries})[changed]

    return replay


def flag_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of current flags, one row for each request."""
    return KeyedTable(spark, path, ["request_id"], FLAGS)


def flag_writer(lookups: DataFrame, table: KeyedTable, ttl_s: int = 60,
                compact_every: int = COMPACT_EVERY) -> DataStreamWriter:
    """The writer that keeps ``table`` current with a stream of ``lookups`` (request_id, key, ms)."""
    flags = lookups.select("request_id", "key", "ms").groupBy("key").applyInPandasWithState(
        _replay_key(ttl_s), FLAGS, STATE, "update", GroupStateTimeout.NoTimeout)
    return flags.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table, compact_every=compact_every))
