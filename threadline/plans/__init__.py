"""Composite dataflows: crawl rounds, iterative crawls and search jobs."""
