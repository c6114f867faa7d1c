"""marketlake: an e-commerce real-time warehouse built from Spark DataFrame operators.

Raw topics (behaviour logs, database change records, routing-rule changes,
protobuf access logs) are cleaned, routed into facts and dimensions, joined
into wide order rows and summarised into windowed statistics. Every job is a
function from DataFrames to a DataFrame so the same logic serves batch
backfills and Structured Streaming.
"""

LOCAL_ZONE = "+08:00"
