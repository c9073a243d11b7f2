"""Cutting and rearranging texts, against plain Python on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm import fill_in_middle as fim

PIECES = ["a", "word", " ", "  ", "\n", "é", "漢字", "😀", ".", "\t", "<P", ">"]


def starts(text, unit):
    if unit == "characters":
        return list(range(len(text)))
    pattern = r"[^ \t-\r]+" if unit == "words" else r"[^\n]*\n|[^\n]+"
    return [m.start() for m in re.finditer(pattern, text)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = ["".join(draw.choice(PIECES) for _ in range(draw.randint(1, 90))) for _ in range(300)]
    return [t.replace("<P>", "") for t in made] + ["x" * 300_000, "has <M> inside", "", None, " ", "\n"]


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_cuts_fall_where_units_begin(spark, texts, unit):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("units", F.lit("kept"))
    one, other, _, _ = fim.draws(F.col("doc_id"), 1)
    found = fim.fill_in_middle(docs, unit=unit).withColumn("one", one).withColumn("other", other)
    found = found.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = row.text or ""
        places = starts(text, unit)
        first, last = sorted((row.one % (len(places) + 1), row.other % (len(places) + 1)))
        a, b = (0 if n == 0 else [*places, len(text)][n] for n in (first, last))
        assert (row.cuts.units, row.cuts["first"], row.cuts.last) == (len(places), first, last)
        assert (row.cuts.first_byte, row.cuts.last_byte) == (len(text[:a].encode()), len(text[:b].encode()))
        want = {
            "plain": text,
            "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
            "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}",
        }
        assert row.output == want[row.form] and row.back == text and row["units"] == "kept"
        assert row.form == "plain" or not (text == "" or "<M>" in text)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "four")], "doc_id bigint, text string")
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
    found = [row.output for row in fim.fill_in_middle(docs, plain_percent=0).collect()]
    assert len(found) == 3 and len(set(found)) == 2
