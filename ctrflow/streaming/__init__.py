"""Incremental versions of the counts and click histories (Structured Streaming).

Results are kept as change logs on shared storage: every micro-batch writes
its changed rows into a folder named by its batch id (overwritten if the batch
is replayed after a failure), and the current table is the latest version of
each key.  With the stream's checkpoint this makes every batch count once,
however often it is retried.
"""
