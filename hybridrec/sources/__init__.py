"""Readers and writers: the review feed, model tables, requests and reports."""

from hybridrec.sources.feed import (
    RAW_FEED_SCHEMA, REQUIRED_COLUMNS, read_review_feed, read_review_files, require_columns,
)
from hybridrec.sources.models import (
    read_requests, read_product_vectors, read_user_factors, read_ncf_model, NcfModel,
)
from hybridrec.sources.sinks import write_table, write_report

__all__ = [
    "RAW_FEED_SCHEMA", "REQUIRED_COLUMNS", "read_review_feed", "read_review_files", "require_columns",
    "read_requests", "read_product_vectors", "read_user_factors", "read_ncf_model", "NcfModel",
    "write_table", "write_report",
]
