"""Web archive ingestion: WARC parsing and revisit resolution."""
