"""Structured Streaming jobs over topic folders.

Each job reads a topic as a stream, keeps its state in Spark's checkpointed
state store and writes every micro-batch's output to a table folder with
``foreachBatch``. A micro-batch writes to its own ``batch_id=<n>`` folder,
replacing it when the batch is replayed after a failure, so output is exactly
once across restarts.
"""
