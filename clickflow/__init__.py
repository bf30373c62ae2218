"""clickflow: clickstream analytics on Spark.

Turns the raw records of a web shop's message-log topics (key, value, topic,
partition, offset, timestamp) into decoded events, product and browser view
counts, windowed activity, de-duplicated views, catalogue-labelled reports,
periodic count snapshots and captcha alerts. Every job is a DataFrame plan
that runs the same way on a laptop and on a cluster; the streaming variants
use Structured Streaming with checkpointed state.
"""

__version__ = "0.1.0"
