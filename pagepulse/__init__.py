"""pagepulse: page-creation analytics on Spark.

Page-creation events from a family of wiki sites arrive as a server-sent-event
feed, are relayed to a message topic, parsed by a streaming ingest into an
append-only, date-partitioned fact table, and answered from there: three
rolling six-hour reports and a set of ad-hoc lookups, all as DataFrame
functions built from Spark's own expressions.

Subpackages:

* ``functions``  column expressions: time windows, JSON checks, id parsing
* ``sources``    readers of the feed, the topic and the stored tables
* ``operators``  key resolution, reports, lookups, request answering, bodies
* ``plans``      jobs that store results: report refresh, compaction, merge
* ``streaming``  Structured Streaming ingest and streaming aggregates
"""

from pagepulse.session import get_session, use_utc, work_dir

__all__ = ["get_session", "use_utc", "work_dir"]
