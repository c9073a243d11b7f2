"""Feed schemas, feed readers and table storage."""

from basketry.sources.feeds import (
    LOAD_LOG_SCHEMA,
    PRODUCT_FEED_SCHEMA,
    RAW_PRODUCTS_SCHEMA,
    RAW_SALES_SCHEMA,
    SALES_FEED_SCHEMA,
    FeedTables,
    read_csv_feed,
    read_load_log,
    read_product_feed,
    read_sales_feed,
    tag_batch,
)
from basketry.sources.storage import Workspace, read_stored, workspace_for, write_table

__all__ = [
    "LOAD_LOG_SCHEMA",
    "PRODUCT_FEED_SCHEMA",
    "RAW_PRODUCTS_SCHEMA",
    "RAW_SALES_SCHEMA",
    "SALES_FEED_SCHEMA",
    "FeedTables",
    "Workspace",
    "read_csv_feed",
    "read_load_log",
    "read_product_feed",
    "read_sales_feed",
    "read_stored",
    "tag_batch",
    "workspace_for",
    "write_table",
]
