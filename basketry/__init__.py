"""basketry: market-basket and product-sales analytics on Spark.

The library turns two landing feeds of a retailer -- full catalog snapshots and
order lines -- into raw, clean and analytic tables, and answers three questions:
which products sell together on each weekday, which products sell slowly, and
which slow sellers can be promoted next to another product.

Sub-packages:

* ``functions``  -- column expressions shared by every job (batch dates, order
  dates, weekdays, revenue).
* ``sources``    -- declared feed schemas, feed readers and table storage.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (catalog, sales,
  mining, campaigns, quality checks, incremental helpers, approximations).
* ``plans``      -- jobs that read the feed tables of a folder and return or
  write results, plus the full refresh and its command-line entry point.
* ``streaming``  -- Structured Streaming versions of the ingest and sales jobs.
"""

__version__ = "0.1.0"
