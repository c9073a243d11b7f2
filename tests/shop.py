"""A hand-sized shop whose results are worked out by hand.

Its products, orders and customers are made up for the tests.

2025-01-05 is a Sunday (weekday 1) and 2025-01-06 a Monday (weekday 2).
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.feeds import PRODUCT_FEED_SCHEMA, SALES_FEED_SCHEMA, with_source

PRODUCT_FILES = {
    "landing/products/ingestion_date=2026-01-01/products.csv": [
        ("A", "Coffee", "Food", "breakfast"),
        ("B", "Bread", "Bakery", "breakfast"),
        ("C", "Jam", "Food", "breakfast"),
        ("D", "Beer", "Drinks", "party"),
        ("F", "Soap", "Hygiene", "bath"),
    ],
    "landing/products/ingestion_date=2026-02-01/products.csv": [
        ("A", "Coffee", "Food", "breakfast"),
        ("C", "Jam", "Preserves", "breakfast"),
        ("D", "Beer", "Drinks", "party"),
        ("F", "Soap", "Hygiene", "bath"),
        ("G", "Sponge", "Cleaning", "kitchen"),
    ],
}

MON = "2025-01-06"
SUN = "2025-01-05"

SALES_FILES = {
    "landing/sales/ingestion_date=2026-01-01/sales.csv": [
        ("O01", "A", "Food", 190, 8.0, MON, "C1"),
        ("O01", "B", "Bakery", 1, 4.0, MON, "C1"),
        ("O01", "C", "Food", 1, 6.5, MON, "C1"),
        ("O02", "A", "Food", 1, 8.0, MON, "C2"),
        ("O02", "B", "Bakery", 1, 4.0, MON, "C2"),
        ("O02", "C", "Food", 1, 6.5, MON, "C2"),
        ("O03", "A", "Food", 1, 8.0, MON, "C3"),
        ("O03", "B", "Bakery", 1, 4.0, MON, "C3"),
        ("O04", "A", "Food", 1, 8.0, MON, "C4"),
        ("O04", "A", "Food", 1, 8.0, MON, "C4"),
        ("O05", "A", "Food", 1, 8.0, MON, "C5"),
        ("O05", "C", "Food", 0, 6.5, MON, "C5"),
        ("O06", "D", "Drinks", 197, 3.5, MON, "C1"),
        ("O06", "E", "Food", 1, 5.0, MON, "C1"),
        ("O07", "D", "Drinks", 1, 3.5, MON, "C2"),
        ("O07", "E", "Food", 1, 5.0, MON, "C2"),
        ("O08", "D", "Drinks", 1, 3.5, MON, "C3"),
        ("O09", "F", "Hygiene", 1, 9.0, MON, "C4"),
        ("O10", "F", "Hygiene", 1, 9.0, MON, "C5"),
        ("O11", "B", "Bakery", -1, 4.0, MON, "C1"),
        ("O12", "B", "Bakery", None, 4.0, MON, "C2"),
    ],
    "landing/sales/ingestion_date=2026-02-01/sales.csv": [
        ("O13", "A", "Food", 1, 8.0, SUN, "C1"),
        ("O13", "B", "Bakery", 1, 4.0, SUN, "C1"),
        ("O14", "A", "Food", 1, 8.0, SUN, "C2"),
        ("O14", "B", "Bakery", 1, 4.0, SUN, "C2"),
        ("O15", "A", "Food", 1, 8.0, SUN, "C3"),
        ("O15", "B", "Bakery", 1, 4.0, SUN, "C3"),
        ("O16", "A", "Food", 1, 8.0, SUN, "C4"),
        ("O16", "B", "Bakery", 1, 4.0, SUN, "C4"),
        ("O17", "A", "Food", 1, 8.0, SUN, "C5"),
        ("O17", "B", "Bakery", 1, 4.0, SUN, "C5"),
        ("O18", "F", "Hygiene", 1, 9.0, SUN, "C1"),
        ("O19", "F", "Hygiene", 197, 9.0, None, "C2"),
    ],
}

# Monday rules: (antecedent, product_x_id, product_y_id, confidence, lift, support, target_category)
MONDAY_RULES = [
    (["A"], "A", "B", 3 / 5, 2.0, 3 / 10, "Bakery"),
    (["B"], "B", "A", 1.0, 2.0, 3 / 10, None),
    (["B"], "B", "C", 2 / 3, 10 / 3, 1 / 5, "Preserves"),
    (["A", "B"], "B", "C", 2 / 3, 10 / 3, 1 / 5, "Preserves"),
    (["C"], "C", "A", 1.0, 2.0, 1 / 5, None),
    (["B", "C"], "C", "A", 1.0, 2.0, 1 / 5, None),
    (["C"], "C", "B", 1.0, 10 / 3, 1 / 5, "Bakery"),
    (["A", "C"], "C", "B", 1.0, 10 / 3, 1 / 5, "Bakery"),
    (["D"], "D", "E", 2 / 3, 10 / 3, 1 / 5, None),
    (["E"], "E", "D", 1.0, 10 / 3, 1 / 5, "Drinks"),
]


def product_feed(spark: SparkSession) -> DataFrame:
    rows = [(*r, path) for path, file_rows in PRODUCT_FILES.items() for r in file_rows]
    return spark.createDataFrame(rows, with_source(PRODUCT_FEED_SCHEMA))


def sales_feed(spark: SparkSession) -> DataFrame:
    rows = [(*r, path) for path, file_rows in SALES_FILES.items() for r in file_rows]
    return spark.createDataFrame(rows, with_source(SALES_FEED_SCHEMA))


def write_csv_landing(root: str) -> tuple[str, str]:
    """Write the shop as CSV landing folders; return (products folder, sales folder)."""
    import csv
    import os

    def dump(files, header):
        for rel, rows in files.items():
            path = os.path.join(root, rel)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", newline="", encoding="utf-8") as fh:
                w = csv.writer(fh)
                w.writerow(header)
                for r in rows:
                    w.writerow(["" if v is None else v for v in r])

    dump(PRODUCT_FILES, PRODUCT_FEED_SCHEMA.fieldNames())
    dump(SALES_FILES, SALES_FEED_SCHEMA.fieldNames())
    return os.path.join(root, "landing/products"), os.path.join(root, "landing/sales")
