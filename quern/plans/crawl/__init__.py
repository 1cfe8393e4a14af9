"""Crawl and scrape quote sites from stored HTTP responses."""
