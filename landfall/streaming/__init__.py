"""Streaming jobs that incrementally update tables as new files arrive.

A job processes the available files and stops; rerunning it with the same `output_dir` resumes with
the unprocessed files. With a trigger `interval`, such as "10 minutes", it keeps running instead.

All pending files form one micro-batch, since each batch reprocesses the months it affects. The
source option `maxBytesPerTrigger` splits a backlog into smaller batches, so that an interruption
loses only the batch in progress.

Late data is always accepted and stays never expire, so there is no watermark for Spark to evict
state by. State is kept in Parquet tables instead of executor memory, and every batch is reduced
before it is shuffled. Spark may replay a batch after a restart, so every step is idempotent.
"""

from landfall.streaming.counts import (
    stream_daily_port_counts,
    stream_top_arrival_cities,
)
from landfall.streaming.ingest import stream_arrivals_ingest
from landfall.streaming.open_stays import stream_open_stays
from landfall.streaming.readings import stream_latest_city_readings

__all__ = [
    "stream_arrivals_ingest",
    "stream_daily_port_counts",
    "stream_latest_city_readings",
    "stream_open_stays",
    "stream_top_arrival_cities",
]
