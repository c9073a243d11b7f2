"""Benchmark passages in training texts, found by spaced seeds.

A seed is a mask over neighbouring words: words under a 1 are hashed together, words under a
0 are ignored, so a replaced word spoils only the seeds that look at it. Every place of the
benchmark items and of the documents is hashed under each mask and the hashes are joined. A
hit is then verified: item and text are aligned at the hit, and among the stretches of
``STRETCH`` item words around it (the whole item if it is shorter) one must agree in
``AGREEMENT`` of its words. The masks are chosen so that at least one of them fits between the
replaced words wherever those are, for every number of them that this test allows.

Two constant bit arrays, sized by the benchmark, keep nearly all other places out of the
join; one that a very large benchmark fills only lets more places through. Words are lower-cased and separated by
white space. Null or empty texts and items hold nothing. Short items have masks of their own,
down to a single word, and cost a further pass over the texts only if there are any. Rows
equal in id and text give the same findings once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.membership import bit_array, in_bits, words_for

# Masks by the least number of words of the items they serve. All but the last begin with two ones.
MASKS = {
    9: ("111111", "1111011", "11100111", "11011011", "110101011"),
    3: ("111", "11011"),
    2: ("11",),
    1: ("1",),
}
BROADCAST_SEEDS = 200_000  # more seeds of a benchmark are joined by a shuffle
STRETCH = 15
AGREEMENT = 0.8


def word_hashes(text: Column) -> Column:
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _start(words: Column, place: Column, masks: tuple[str, ...]) -> Column:
    """The hash of the words that every mask looks at first."""
    return F.xxhash64(*[F.get(words, place + n) for n in range(min(2, len(masks[0])))])


def _seeds(words: Column, place: Column, masks: tuple[str, ...]) -> Column:
    """The hash under each mask; null where the mask reaches beyond the last word."""

    def seed(number: int, mask: str) -> Column:
        seen = [F.get(words, place + n) for n, bit in enumerate(mask) if bit == "1"]
        return F.when(place + len(mask) <= F.size(words), F.xxhash64(F.lit(number), *seen))

    return F.array(*[seed(number, mask) for number, mask in enumerate(masks)])


def _places(words: Column, shortest: int) -> Column:
    """Every place at which a mask fits."""
    return F.when(F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest)).otherwise(F.array().cast("array<int>"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, key, item_id, agreement)`` for each benchmark item that a document holds.

    ``key`` tells documents of one id with different texts apart.
    """
    least = F.lit(0)
    for words in sorted(MASKS):
        least = F.when(F.size("item") >= words, words).otherwise(least)
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct().withColumn("least", least)
    present = {row.least for row in items.select("least").distinct().collect()}
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("key"), word_hashes(F.col(text)).alias("words"))
    found = [_find(texts, items.where(F.col("least") == n), MASKS[n]) for n in MASKS if n in present or n == max(MASKS)]
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "key", "item_id").agg(F.max("agreement").alias("agreement"))


def _find(texts: DataFrame, items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """The agreement of each place of ``texts(doc_id, key, words)`` that holds an item, found by these masks."""
    shortest = min(map(len, masks))
    items = items.select("item_id", "item", F.xxhash64("item_id", "item").alias("item_key"))
    starts = items.select("item_key", "item", F.explode(_places(F.col("item"), shortest)).alias("item_place"))
    # Seeds name their item; its words join the few hits later.
    seeds = starts.select(
        "item_key",
        "item_place",
        F.explode(_seeds(F.col("item"), F.col("item_place"), masks)).alias("hash"),
    ).where(F.col("hash").isNotNull())
    count = items.agg(F.sum(F.size("item"))).first()[0] or 0
    start_size, seed_size = words_for(count), words_for(count * len(masks))
    start_bits = bit_array(starts.select(_start(F.col("item"), F.col("item_place"), masks).alias("hash")), start_size)
    seed_bits = bit_array(seeds.select("hash"), seed_size)

    words = F.col("words")
    likely = F.filter(_places(words, shortest), lambda n: in_bits(start_bits, _start(words, n, masks), start_size))
    hashed = F.flatten(
        F.transform(likely, lambda n: F.transform(_seeds(words, n, masks), lambda h: F.struct(n.alias("place"), h.alias("hash"))))
    )
    spots = F.filter(hashed, lambda s: in_bits(seed_bits, s["hash"], seed_size))

    def around(n: Column) -> Column:
        return F.slice(words, F.greatest(n - STRETCH, F.lit(0)) + 1, F.lit(2 * STRETCH))

    hits = (
        texts.select("doc_id", "key", F.explode(F.transform(spots, lambda s: F.struct(s["hash"].alias("hash"), s["place"].alias("place"), around(s["place"]).alias("words")))).alias("spot"))
        .select("doc_id", "key", "spot.*")
    )

    # The document's word beside the item's word n lies at n - item_place + min(place, STRETCH) of the slice.
    shift = F.least("place", F.lit(STRETCH)) - F.col("item_place")
    size = F.least(F.size("item"), F.lit(STRETCH))
    first = F.greatest(F.col("item_place") + shortest - size, F.lit(0))
    last = F.least("item_place", F.size("item") - size)

    def share(start: Column) -> Column:
        same = F.filter(F.sequence(start, start + size - 1), lambda n: (n + shift >= 0) & (F.get("item", n) == F.get("words", n + shift)))
        return F.size(same) / size

    if count * len(masks) > BROADCAST_SEEDS:
        seeds = seeds.hint("merge")
    return (
        hits.join(seeds, "hash")
        .join(items, "item_key")
        .withColumn("agreement", F.array_max(F.transform(F.sequence(first, last), share)))
        .where(F.col("agreement") >= AGREEMENT)
        .select("doc_id", "key", "item_id", "agreement")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each contaminated document holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select("doc_id", "item_id", "agreement")
