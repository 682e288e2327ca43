"""DataFrame-to-DataFrame operators of the crawl and of search."""
