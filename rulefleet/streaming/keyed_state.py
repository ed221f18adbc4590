"""Streams that keep state per key in Spark's state store and append to Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# What such a stream takes over from the session when it starts.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",  # timers run without new rows
}


def start_appending(rows: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append the rows of a stream to ``out_dir``, each exactly once, also over restarts.

    Session settings are as before once the stream has started.
    """
    conf = rows.sparkSession.conf
    before = {key: conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        conf.set(key, value)
    try:
        w = rows.writeStream.format("parquet").option("path", out_dir) \
            .option("checkpointLocation", checkpoint_dir)
        return (w.trigger(availableNow=True) if available_now
                else w.trigger(processingTime="30 seconds")).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
