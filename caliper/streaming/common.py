"""Shared streaming helpers: run to completion, and take rows in exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed everything."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def idempotent_batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``, overwriting.

    Re-running batch N after a failure replaces its own output, so results count every row once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id:012d}")
    return write


def collected(rows: DataFrame, path: str) -> DataFrame:
    """Take in what is new in the stream ``rows`` and return all rows taken in so far, as a plain table.

    For results that depend on other tables or on the whole history (outcomes that arrive late,
    later deliveries of a patient, quantiles, bin edges, a model fitted anew): these are worked out
    when the rows are read, not when they arrive.
    """
    run_available(rows.writeStream.foreachBatch(idempotent_batch_writer(path + "/rows")), path + "/seen")
    return rows.sparkSession.read.schema(rows.schema).parquet(path + "/rows/batch_id=*")
