"""Readers: stored feed snapshots, crawl captures, web pages and input tables."""
