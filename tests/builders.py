"""Rows that tests build for themselves."""

import datetime as dt

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

LOG_SCHEMA = (
    "log_partition int, log_offset bigint, record_ts timestamp, record_key string, payload string"
)


def log_rows(payloads, seconds=None, partition=0):
    """Envelope rows for payloads in arrival order, one second apart unless
    ``seconds`` gives each arrival time."""
    seconds = seconds or list(range(len(payloads)))
    return [
        (partition, i, BASE + dt.timedelta(seconds=s), None, p)
        for i, (p, s) in enumerate(zip(payloads, seconds))
    ]
