"""Readers and writers for the archive, the crawl's shards and its state logs."""
