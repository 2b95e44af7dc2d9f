"""replyscope: support-response analytics for social channels on Spark.

Rebuilds reply threads from message archives and listening exports, measures how
long customers wait for a first brand reply and a first support reply, attributes
replies to agents and escalations, lists unanswered messages, and keeps those
reports current in batch or with Structured Streaming.

Layout:

* ``functions``  column-level helpers (time parsing, markers, links, delays)
* ``sources``    readers and writers (tables, export CSV, JSON archive, report sinks)
* ``operators``  DataFrame-to-DataFrame jobs (store, roles, chains, threads, wall, ...)
* ``plans``      end-to-end jobs taking ``(spark, base_dir)`` over the stored tables
* ``streaming``  Structured Streaming refresh jobs
"""

__version__ = "0.1.0"
