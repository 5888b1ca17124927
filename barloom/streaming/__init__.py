"""Structured Streaming jobs for ingestion, feature lookups and monitoring.

No job uses a watermark, because late data is always accepted: corrections can go back years. State
retained for that long is kept in warehouse tables, where it is partitioned and queryable, rather
than in Spark's state store. Results do not depend on micro-batch boundaries or arrival order.
"""
