"""keytally: keyed window summaries of message topics, built on Spark.

Records are keyed JSON messages ``{"TIMESTAMP": ..., "val": ..., "key": ...}``
read from a topic or from an archive of one.  The library decodes and validates
them, summarises each key per tumbling window (count, sum, mean and the ordered
lists of values and payload times), encodes the summaries as keyed JSON
messages and writes them back out, on tables and on streams alike.  Around that
core sit the reports a team running such jobs needs: archive completeness,
producer delivery, consumer offsets, summary-feed checks and sketches.
"""

from keytally.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
