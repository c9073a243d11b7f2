"""Block and allow lists for URLs: a blocked Bloom filter in front of an exact hash join.

A rule is a host and the start of a path. It fits its host and every subdomain if the URL's
path starts with the rule's path; of the rules that fit, the longest decides (of equally
long ones the last by name). A URL without
a fitting rule gets the default verdict.

Each listed key sets four bits in one 64-bit block of a filter. Every URL looks up its own
possible keys -- its host and parent domains with the path cut to each listed length -- in
that filter, which is a constant of the plan of at most ``MOST_BLOCKS`` blocks.
Only keys that may be listed go on to the join with the list, which removes the false
positives; a list too long for the filter costs more of those, never a wrong verdict.

The host is the lower-cased part between the first ``://`` and the next ``/``, ``?`` or
``#``, the path what follows up to ``?`` or ``#``. A null URL or one without ``://`` has an
empty host and path. Repeated rows each keep their verdict.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.storage import Stager

MOST_BLOCKS = 1 << 16
KEYS_PER_BLOCK = 4

ALLOW, BLOCK = "allow", "block"
RULES = [  # host, path, verdict
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    marked = F.coalesce(F.locate("://", url), F.lit(0)) > 0
    rest = F.when(marked, F.substring_index(F.substring_index(url.substr(F.locate("://", url) + 3, F.length(url)), "#", 1), "?", 1))
    host = F.substring_index(rest, "/", 1)
    path = rest.substr(F.length(host) + 1, F.length(rest))
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, picked by four parts of the key."""
    bits = F.lit(0).cast("bigint")
    for part in range(4):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(key, 40 + 6 * part).bitwiseAND(63).cast("int")))
    return bits


def bloom_filter(rules: DataFrame) -> tuple[Column, int]:
    """The blocks of the filter over the rules' keys as a constant array, and their number."""
    count = max(1, min(MOST_BLOCKS, -(-rules.count() // KEYS_PER_BLOCK)))
    keys = rules.select(_key(F.col("rule_host"), F.col("rule_path")).alias("key"))
    filled = keys.groupBy(F.pmod("key", F.lit(count)).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    blocks = [0] * count
    for row in filled.collect():
        blocks[row.block] = row.bits
    # Parsing a constant is done once, by the optimizer; a constant per block would bloat the plan.
    return F.from_json(F.lit(json.dumps(blocks)), "array<bigint>"), count


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a URL.

    ``rules`` holds ``rule_host`` (lower-case), ``rule_path`` and ``rule_verdict``.
    """
    blocks, count = bloom_filter(rules)
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().orderBy(F.length("rule_path")).collect()]
    host, path = host_and_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path})

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, n, F.size(labels))))
    starts = F.transform(
        F.filter(F.from_json(F.lit(json.dumps(lengths)), "array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    possible = F.flatten(
        F.transform(domains, lambda d: F.transform(starts, lambda s: F.struct(d.alias("rule_host"), s.alias("rule_path"))))
    )

    def listed(entry: Column) -> Column:
        key = _key(entry["rule_host"], entry["rule_path"])
        block = F.get(blocks, F.pmod(key, F.lit(count)).cast("int"))
        return block.bitwiseAND(_bits(key)) == _bits(key)

    # Each distinct address is judged once, so a host or page behind many rows is one row here.
    hits = (
        parsed.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.filter(possible, listed)).alias("entry"))
        .select("host", "path", "entry.*")
    )
    length = F.length("rule_host") + F.length("rule_path")
    judged = (
        hits.join(rules, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(length.alias("length"), F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict")).alias("__found"))
    )
    # Stored first, so that the join reads plain shuffles on both sides and an address behind many rows can be split.
    judged = Stager(pages.sparkSession, "urls")(judged, "judged")
    return parsed.join(judged, ["host", "path"], "left").withColumns(
        {"rule": F.col("__found.rule"), "verdict": F.coalesce("__found.rule_verdict", F.lit(default))}
    ).drop("__found")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL under the standing rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    columns = ("rule_host", "rule_path", "rule_verdict")
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, rule)]) for rule in RULES]))
    )
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
