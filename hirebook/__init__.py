"""hirebook: equipment-rental analytics as Spark DataFrame and Structured Streaming jobs.

Every job takes whole tables (or a stream) of rentals, stock, requests and accounts and
returns the next table or a report as a lazy DataFrame. Nothing is collected to the driver
except the small stored-query metadata.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
