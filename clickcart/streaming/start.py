"""Starting a stream whose micro-batches are merged into a result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(stream: DataFrame, merge: Callable[[DataFrame, int], None], out_dir: str,
          mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start (or resume) ``stream``; with ``available_now`` it stops when caught up.

    State is kept in RocksDB, on disk, as it holds a row for every session ever
    read. A stream takes the setting when it starts, so the session's own value
    is put back afterwards. A stream that resumes keeps the store it began with.
    """
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        writer = (stream.writeStream.outputMode(mode).foreachBatch(merge)
                  .option("checkpointLocation", f"{out_dir}/checkpoint"))
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)
    if available_now:
        query.awaitTermination()
    return query
