"""Readers and writers: declared-schema scans of the book, conformed views,
CSV export and scan, staged table replacement and partition-replacing writes."""

from loanbook.sources.book import Book, read_table

__all__ = ["Book", "read_table"]
