"""Structured Streaming versions of the crawl's continuous loops.

Every stream writes through ``foreachBatch`` into a folder per micro-batch,
replaced as a whole when a batch is replayed after a restart, so output is
exactly once.  Progress lives in the query's checkpoint location.
"""
