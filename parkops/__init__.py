"""parkops: DataFrame operators and Spark jobs for theme-park operations data.

Retail sales and stock, attraction maintenance, tickets, visitors and reviews are
modelled as one DataFrame per table.  Reports are declarative Spark plans,
row-level business rules become batch operators over change sets, and the stock
and alert rules also run as Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
