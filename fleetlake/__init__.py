"""Fleet position analytics on Apache Spark.

Turns landed GPS pings into a clean, deduplicated history (Silver) and a current,
enriched position per truck (Gold), incrementally with Structured Streaming, and
answers fleet questions (distance, trips, stops, lateness, audits) as Spark jobs.
"""
