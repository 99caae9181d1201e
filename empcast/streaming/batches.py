"""Count-or-time batching on a live topic, with per-partition state that survives restarts.

The stateful step is ``applyInPandasWithState`` keyed by topic partition. Its state is the open
batch number, its row count and the last close time, plus the last offset seen (so a message
captured twice is dropped) and the rows seen so far (for running totals). Each micro-batch's rows
of one partition are labelled by the same vectorised kernel as the table job, so a stream split
into any micro-batches gives the same labels as one pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from empcast import schemas
from empcast.operators import batching as BT

STATE_SCHEMA = "batch long, count long, last_close long, last_offset long, rows long"
LABEL_SCHEMA = "partition int, offset long, batch_id int, closes_batch boolean, ordinal long"
PROGRESS_SCHEMA = "partition int, batch_id int, n_rows long, running_rows long, closed boolean"


def _prepare(messages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    return messages.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                           F.unix_micros("timestamp").alias("_t"), *(carry or []))


def _advance(key, pdfs: Iterator[pd.DataFrame], state: GroupState, batch_size: int, interval: int,
             limit: int | None, carry: list[str] | None = None):
    """Label one partition's new rows; return (labels frame, rows in open batch before, state)."""
    frames = [p for p in pdfs if not p.empty]
    if state.exists:
        batch, count, last, last_off, rows = state.get
    else:
        batch, count, last, last_off, rows = 1, 0, None, None, 0
    if not frames:
        return None, count, (batch, count, last, last_off, rows)
    pdf = pd.concat(frames).drop_duplicates("offset").sort_values("offset")
    if last_off is not None:
        pdf = pdf[pdf["offset"] > last_off]
    if pdf.empty:
        return None, count, (batch, count, last, last_off, rows)
    t = pdf["_t"].to_numpy(dtype=np.int64)
    if last is None:
        last = int(t[0])
    flags = BT.close_flags(t, int(count), int(last), batch_size, interval)
    ids = batch + np.cumsum(flags) - flags
    ordinal = rows + np.arange(1, len(t) + 1, dtype=np.int64)
    open_before = count
    closes = np.flatnonzero(flags)
    if len(closes):
        q = int(closes[-1])
        count, last = len(t) - 1 - q, int(t[q])
    else:
        count += len(t)
    new_state = (int(batch + len(closes)), int(count), int(last), int(pdf["offset"].iloc[-1]), int(rows + len(t)))
    out = pd.DataFrame({
        "partition": np.full(len(t), int(key[0]), dtype=np.int32),
        "offset": pdf["offset"].to_numpy(dtype=np.int64),
        "batch_id": ids.astype(np.int32),
        "closes_batch": flags,
        "ordinal": ordinal,
    })
    for c in carry or []:
        out[c] = pdf[c].to_numpy()
    if limit is not None:
        out = out[out["batch_id"] <= limit]
    return out, open_before, new_state


def label_stream(messages: DataFrame, batch_size: int = schemas.BATCH_SIZE,
                 interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS, limit: int | None = None,
                 carry: list[str] | None = None) -> DataFrame:
    """Streaming ``(partition, offset, batch_id, closes_batch, ordinal, *carry)``; each row emitted once.

    ``carry`` names string columns passed through with each row (for example the record fields).
    With ``limit``, rows of batches past it are dropped.
    """
    interval = int(round(interval_seconds * 1_000_000))
    schema = LABEL_SCHEMA + "".join(f", {c} string" for c in carry or [])

    def fn(key, pdfs, state: GroupState):
        out, _, new_state = _advance(key, pdfs, state, batch_size, interval, limit, carry)
        state.update(new_state)
        if out is not None and not out.empty:
            yield out

    return _prepare(messages, carry).groupBy("partition").applyInPandasWithState(
        fn, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def progress_stream(messages: DataFrame, batch_size: int = schemas.BATCH_SIZE,
                    interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Streaming report rows ``(partition, batch_id, n_rows, running_rows, closed)``.

    Every micro-batch emits the current figures of each batch it touched; the latest row per
    (partition, batch_id), the one with the largest ``running_rows``, is the report.
    """
    interval = int(round(interval_seconds * 1_000_000))

    def fn(key, pdfs, state: GroupState):
        out, open_before, new_state = _advance(key, pdfs, state, batch_size, interval, None)
        state.update(new_state)
        if out is None or out.empty:
            return
        first = int(out["batch_id"].iloc[0])
        g = out.groupby("batch_id", sort=True).agg(n=("offset", "size"), running=("ordinal", "max"),
                                                   closed=("closes_batch", "last"))
        n_rows = g["n"].to_numpy(dtype=np.int64) + np.where(g.index.to_numpy() == first, open_before, 0)
        yield pd.DataFrame({
            "partition": np.full(len(g), int(key[0]), dtype=np.int32),
            "batch_id": g.index.to_numpy(dtype=np.int32),
            "n_rows": n_rows,
            "running_rows": g["running"].to_numpy(dtype=np.int64),
            "closed": g["closed"].to_numpy(dtype=bool),
        })

    return _prepare(messages).groupBy("partition").applyInPandasWithState(
        fn, PROGRESS_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def latest_progress(report_rows: DataFrame) -> DataFrame:
    """The current report from the emitted rows: the latest figures per partition and batch."""
    return report_rows.groupBy("partition", "batch_id").agg(
        F.max("n_rows").alias("n_rows"), F.max("running_rows").alias("running_rows"),
        F.max_by("closed", "running_rows").alias("closed"))


def trigger_batches(messages: DataFrame, max_rows: int = schemas.BATCH_SIZE) -> DataFrame:
    """Batches cut by the stream's own micro-batches, at most ``max_rows`` messages per partition each.

    Each micro-batch gives every partition that received messages its next batch number (more
    than one when it holds more than ``max_rows``); the state is the batch count and last offset.
    """
    def fn(key, pdfs, state: GroupState):
        frames = [p for p in pdfs if not p.empty]
        batches, last_off = state.get if state.exists else (0, None)
        if not frames:
            return
        pdf = pd.concat(frames).drop_duplicates("offset").sort_values("offset")
        if last_off is not None:
            pdf = pdf[pdf["offset"] > last_off]
        if pdf.empty:
            return
        ids = batches + 1 + np.arange(len(pdf)) // max_rows
        state.update((int(ids[-1]), int(pdf["offset"].iloc[-1])))
        yield pd.DataFrame({"partition": np.full(len(pdf), int(key[0]), dtype=np.int32),
                            "offset": pdf["offset"].to_numpy(dtype=np.int64),
                            "batch_id": ids.astype(np.int32)})

    return (messages.select(F.col("partition").cast("int"), F.col("offset").cast("long"))
            .groupBy("partition").applyInPandasWithState(
                fn, "partition int, offset long, batch_id int", "batches long, last_offset long",
                "append", GroupStateTimeout.NoTimeout))


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """Each message once, taken per partition in offset order; the state is the last offset seen.

    A copy captured again, in the same or a later micro-batch, has an offset already passed and
    is dropped. Unlike a watermark, this never drops a message because its timestamp is old.
    """
    def fn(key, pdfs, state: GroupState):
        frames = [p for p in pdfs if not p.empty]
        last_off = state.get[0] if state.exists else None
        if not frames:
            return
        pdf = pd.concat(frames).drop_duplicates("offset").sort_values("offset")
        if last_off is not None:
            pdf = pdf[pdf["offset"] > last_off]
        if pdf.empty:
            return
        state.update((int(pdf["offset"].iloc[-1]),))
        yield pdf[["partition", "offset", "timestamp", "value"]]

    return (messages.select(F.col("partition").cast("int"), F.col("offset").cast("long"), "timestamp", "value")
            .groupBy("partition").applyInPandasWithState(
                fn, "partition int, offset long, timestamp timestamp, value string", "last_offset long",
                "append", GroupStateTimeout.NoTimeout))
