"""Jobs over a folder of feed tables.

Each job takes a ``SparkSession`` and the folder holding the feed tables
(``product_snapshots``, ``order_lines``, ``load_log``) and returns a
DataFrame; jobs that write take their output folder from a workspace under
the session's shared checkpoint folder, or explicit paths.
"""
