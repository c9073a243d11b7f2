"""Column functions against plain-Python statements of the same rules."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions.columns import batch_date, is_iso_batch_date, order_day, weekday

WHITE = " \t\n\r\f\x0b"


def python_order_day(text):
    if text is None:
        return None
    trimmed = text.strip(WHITE)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed):
        return None
    try:
        return datetime.date.fromisoformat(trimmed)
    except ValueError:
        return None


def python_batch_date(path):
    m = re.search(r"ingestion_date=([^/]*)", path)
    return m.group(1) if m else ""


dates = st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2100, 12, 31)).map(lambda d: d.isoformat())
padded = st.tuples(st.sampled_from(["", " ", "  ", "\t"]), dates, st.sampled_from(["", " ", "\n"])).map("".join)
impossible = st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)).map(
    lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
)
other = st.sampled_from(["", "n/a", "06/01/2025", "2025-1-05", "2025-01-5", "20250105", "2025-01-05T00:00", None])
order_dates = st.lists(st.one_of(dates, padded, impossible, other, st.text(max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(order_dates)
def test_order_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(order_day("s").alias("d")).collect()]
    assert got == [python_order_day(v) for v in values]


def test_order_day_takes_no_text_that_merely_reads_as_a_date(spark):
    cut = ["2025-06-1T", "2025-06-1\x01", "\x012025-6-11", "+999-06-011", "2025-06-T1", "2025-6-011", "2025---011", "2025-06-1é", "2025-06-01"]
    got = [r.d for r in spark.createDataFrame([(v,) for v in cut], "s string").select(order_day("s").alias("d")).collect()]
    assert got == [None] * 8 + [datetime.date(2025, 6, 1)]


def test_order_day_needs_no_pattern_search(spark, capsys):
    spark.createDataFrame([("2025-06-01",)], "s string").select(order_day("s")).explain()
    assert "RLIKE" not in capsys.readouterr().out


paths = st.lists(
    st.one_of(
        st.tuples(st.sampled_from(["landing/sales/", "x/", ""]), dates, st.sampled_from(["/a.csv", "", "/b/c.csv"])).map(
            lambda t: f"{t[0]}ingestion_date={t[1]}{t[2]}"
        ),
        st.sampled_from(["landing/sales/manual/adhoc.csv", "ingestion_date=/x.csv", "a/ingestion_date=junk/b.csv"]),
        st.text(alphabet="abc/=_", max_size=20),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(paths)
def test_batch_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select(batch_date("p").alias("b"), is_iso_batch_date(batch_date("p")).alias("iso")).collect()
    assert [r.b for r in rows] == [python_batch_date(v) for v in values]
    assert [bool(r.iso) for r in rows] == [python_order_day(python_batch_date(v)) is not None and python_batch_date(v) == python_batch_date(v).strip() for v in values]


def test_weekday_is_one_for_sunday(spark):
    df = spark.createDataFrame([(datetime.date(2025, 1, 5),), (datetime.date(2025, 1, 11),)], "d date")
    assert [r[0] for r in df.select(weekday("d")).collect()] == [1, 7]


def test_revenue_ignores_missing_prices(spark):
    from basketry.functions.columns import revenue_sum

    df = spark.createDataFrame([(2, 1.5), (3, None)], "quantity int, price double")
    assert df.agg(revenue_sum()).first()[0] == 3.0
    assert df.where("price IS NULL").agg(revenue_sum()).first()[0] == 0.0
    assert df.agg(F.count("*")).first()[0] == 2
