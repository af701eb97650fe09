"""relaykit: keyed event-log analytics on Spark.

The library turns raw exports of keyed logs (messages, user changelogs, trade
files, process steps, text lines) into decoded tables, per-key state, joins,
event-time windows and sinks. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
