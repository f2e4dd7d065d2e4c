"""ledgerline: a Spark pipeline for bank transaction events.

Events are validated, pseudonymized and written to date-partitioned bronze
NDJSON, merged insert-only into a deduplicated silver table, and rolled up
into three daily gold tables that feed dashboard cards.  Every stage is a
DataFrame transformation that runs the same way in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
