"""The text and vector operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations, count, takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import byte_pair, contamination, language, learning, lines, membership, nearest, quality, similar, suffixes, toxicity, urls

WORDS = [f"w{chr(97 + n % 26)}{n}" for n in range(400)]


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(count))


def table(spark, texts):
    """Documents with odd rows: null, empty and blank texts, a repeated row, a clashing column name."""
    rows = [(n, text) for n, text in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \n "), rows[0]]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("x"))


def test_encoding_joins_halves_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = Tokenizer.from_file(path)
    codec = byte_pair.Codec(byte_pair.read_vocabulary(path))
    draw = random.Random(3)
    pieces = ["a", "the", "'s", "'re", " ", "  ", "\n", "é", "漢字", "12", "!!", "<|endoftext|>", "😀", "ab" * 40, "不" * 60]
    for leaf in (3, 17, 200):
        for _ in range(100):
            text = "".join(draw.choice(pieces) for _ in range(40))
            parts = [(part, codec.encode(part)) for part in byte_pair.halves(text, leaf)]
            ids = codec.join_all(parts)
            assert ids.tolist() == want.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == text


def test_encoding_whole_tables(spark):
    texts = [prose(1, 50), "x" * 5000, prose(2, 3000)]
    found = byte_pair.encode_texts(table(spark, texts), byte_pair.read_vocabulary(), leaf_chars=1000).collect()
    assert len(found) == 7
    assert all(row.decoded == (row.text or "") for row in found)


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(600, points[0].tolist()), (601, [0.0] * 16), (602, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").where(nearest.usable("vector"))
    index = nearest.build_index(vectors, copies=6, shard_size=200)
    queries = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    found = nearest.search_index(index, queries, 5).toPandas()
    every = np.vstack([points, points[:1]])
    hits = 0
    for query in range(0, 700, 100):
        distance = np.sqrt(((every - every[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:5]) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 35
    assert found[(found.query_id == 600) & (found["rank"] == 1)].vec_id.tolist() == [0]


def test_similar_groups_match_brute_force(spark):
    base = [prose(n, 120) for n in range(6)]
    texts = []
    for n, text in enumerate(base):
        texts.append(text)
        for copy in range(5):
            changed = text.split()
            changed[(7 * copy + n) % 120] = "changed"
            texts.append(" ".join(changed))
    texts += ["one two", "ONE two", "one"]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(table(spark, texts), 4, 85).collect()}

    def shingles(text):
        words = text.lower().split()
        size = min(4, len(words))
        return {tuple(words[n : n + size]) for n in range(len(words) - size + 1)} if words else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for n, members in enumerate(sets):
        assert found[n] == (len(members), group[n])
    assert found[900] == (0, 900) and found[901] == (0, 901) and found[902] == (0, 902)


def test_urls_follow_the_longest_rule(spark):
    pages = spark.createDataFrame(
        [("http://A.Example.NET/en/1?x",), ("http://b.net/",), ("http://b.net",), ("x.net/",), (None,), ("s://sub.example.com/de/#f",)],
        "url string",
    )
    rules = spark.createDataFrame(urls.RULES, "rule_host string, rule_path string, rule_verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got["http://A.Example.NET/en/1?x"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got["http://b.net/"] == ("b.net", "/", "net/", "block")
    assert got["http://b.net"] == ("b.net", "", None, "allow")
    assert got["x.net/"] == got[None] == ("", "", None, "allow")
    assert got["s://sub.example.com/de/#f"][2:] == ("example.com/de/", "block")


def test_repeated_line_passages_stay_once(spark):
    passage = "\n".join(prose(50 + n, 8) for n in range(12))
    texts = [prose(1, 9) + "\n" + passage, prose(2, 9) + "\n" + prose(3, 9) + "\n" + passage, prose(4, 9)]
    found = {r.doc_id: r for r in lines.dedup_lines(table(spark, texts).where("doc_id < 900 or text is null").distinct()).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2] and found[900].text is None
    assert found[1].n_removed == 12
    assert found[1].text == prose(2, 9) + "\n" + prose(3, 9)


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(5)
    short = [prose(n, 14) for n in range(30)]
    long = [prose(n, 51) for n in range(30, 36)]
    texts = ["\n".join(draw.choice(short + long) for _ in range(draw.randint(1, 12))) for _ in range(60)]
    seen, want = {}, {}
    for doc, text in enumerate(texts):
        rows = text.split("\n")
        gone = set()
        for n, row in enumerate(rows):
            for passage in [tuple(rows[n : n + 2])] * (n + 1 < len(rows)) + [(row,)] * (row in long):
                first = seen.setdefault(passage, (doc, n))
                if first != (doc, n):
                    overlaps = len(passage) == 2 and first == (doc, n - 1)
                    gone.update(range(n + overlaps, n + len(passage)))
        for n in sorted(gone):
            if n - 1 not in gone:
                run = list(takewhile(gone.__contains__, count(n)))
                if sum(len(rows[k].split()) for k in run) < lines.LEAST_WORDS:
                    gone.difference_update(run)
        want[doc] = (len(gone), "\n".join(row for n, row in enumerate(rows) if n not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: (r.n_removed, r.text) for r in lines.dedup_lines(docs).collect()} == want


def test_short_repeats_stay(spark):
    function = "def f{0}(rows):\n    for row in rows:\n        if row:\n            use(row, {0})\n        }}\n    }}\n}}"
    texts = [f"Title {n}\nYes.\nNo.\nBody {n}" for n in range(4)] + [function.format(n) for n in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: (r.n_removed, r.text) for r in lines.dedup_lines(docs).collect()} == {n: (0, t) for n, t in enumerate(texts)}


def test_blank_lines_make_no_passage(spark):
    one, two, three = prose(1, 25), prose(2, 25), prose(3, 25)
    texts = [f"{one}\n\n\n{two}", f"{three}\n\n\n{one}\n\n", f"\n\n{one}\n{two}\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.dedup_lines(docs).collect()}
    assert found == {0: (4, 0, texts[0]), 1: (6, 0, texts[1]), 2: (5, 5, "")}


def test_contamination_survives_a_replaced_word(spark):
    item = prose(77, 25)
    changed = item.split()
    changed[12] = "other"
    docs = table(spark, [prose(1, 40) + " " + " ".join(changed).upper() + " " + prose(2, 40), prose(3, 200)])
    benchmark = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, benchmark).collect()] == [(0, 5)]


def test_contamination_matches_brute_force(spark):
    """Passages cut out of random items, with words replaced, against every alignment of text and item."""
    draw = random.Random(12)
    items = [prose(1000 + n, draw.randrange(9, 45)).split() for n in range(40)]
    texts = []
    for n in range(150):
        item = draw.choice(items)
        first = draw.randrange(0, len(item) - 5)
        passage = item[first : first + draw.randrange(5, 40)]
        for _ in range(draw.randrange(0, 7)):
            passage[draw.randrange(len(passage))] = draw.choice(WORDS)
        texts.append(prose(2000 + n, draw.randrange(0, 30)).split() + passage + prose(3000 + n, draw.randrange(0, 30)).split())

    def holds(text, item):
        size = min(len(item), contamination.STRETCH)
        for shift in range(-len(item), len(text)):
            same = [0 <= n + shift < len(text) and text[n + shift] == word for n, word in enumerate(item)]
            if any(sum(same[k : k + size]) / size >= contamination.AGREEMENT for k in range(len(item) - size + 1)):
                return True
        return False

    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id bigint, text string")
    assert 20 < len(want) < 150
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, benchmark).collect()} == want


def test_arrays_keep_room_for_many_keys(spark):
    size = membership.words_for(200_000)
    keys = spark.range(200_000).select(F.xxhash64("id").alias("hash"))
    others = spark.range(10**6, 10**6 + 20_000).select(F.xxhash64("id").alias("hash"))
    bits = membership.bit_array(keys, size)
    assert keys.where(~membership.in_bits(bits, F.col("hash"), size)).isEmpty()
    assert others.where(membership.in_bits(bits, F.col("hash"), size)).count() < 2_000
    assert membership.words_for(0) == membership.WORDS and membership.words_for(10**12) == membership.MOST_WORDS


def test_masks_fit_between_all_allowed_replacements(spark):
    # Every set of replaced words that leaves a stretch in agreement, in a text of its own.
    rows, sizes = [], (1, 2, 3, 4, 5, 6, 8, 9, 10, 14, 15)
    for size in sizes:
        words = prose(size, size).split()
        most = max(n for n in range(size) if (size - n) / size >= contamination.AGREEMENT)
        for replaced in combinations(range(size), most):
            rows.append((len(rows), size, " ".join("other" if n in replaced else w for n, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, text string")
    benchmark = spark.createDataFrame([(n, prose(n, n)) for n in sizes], "item_id bigint, text string")
    found = contamination.find_contamination(docs, benchmark).select("doc_id", "item_id").collect()
    assert {tuple(row) for row in found} == {row[:2] for row in rows}


def test_repeated_strings_match_brute_force(spark):
    shared = prose(9, 200)
    texts = [prose(1, 60) + shared, prose(2, 80) + shared[100:900] + prose(3, 50), "ab" * 500, prose(4, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(9, None)], "doc_id bigint, text string")
    counts = Counter(t[n : n + 400] for t in texts for n in range(len(t) - 399))
    for row in suffixes.remove_repeats(docs).where("doc_id < 9").collect():
        text = texts[row.doc_id]
        gone = set()
        for n in range(len(text) - 399):
            if counts[text[n : n + 400]] > 1:
                gone.update(range(n, n + 400))
        kept = "".join(c for n, c in enumerate(text) if n not in gone).encode()
        assert (row.n_removed, hashlib.sha256(bytes(row.kept)).digest()) == (len(gone), hashlib.sha256(kept).digest())


def test_repeats_are_cut_out_without_handing_texts_to_python(spark):
    # Made-up texts: repeats at both ends, side by side, over a whole text and between letters of two bytes.
    one, two = prose(21, 100)[:450], prose(22, 100)[:450]
    texts = [one + "é" * 9 + two, two + one, "ü" + one, two + "end", "short", "", None]
    cut = suffixes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert "Arrow" not in cut._jdf.queryExecution().executedPlan().toString()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in cut.collect()}
    assert got == {
        0: (918, 900, 2, "é" * 9), 1: (900, 900, 1, ""), 2: (452, 450, 1, "ü"), 3: (453, 450, 1, "end"),
        4: (5, 0, 0, "short"), 5: (0, 0, 0, ""), 6: (0, 0, 0, ""),
    }


@pytest.mark.parametrize("empty", [False, True])
def test_classifiers_score_odd_and_empty_tables(spark, empty):
    # Made-up insults and noise stand for what the labels mark.
    texts = [prose(n, 60) + (" vile vile" if n % 2 else "") for n in range(60)]
    docs = table(spark, texts).where(F.lit(not empty))
    sample = docs.where("doc_id < 60").select("doc_id", "text", (F.col("doc_id") % 2).alias("target"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(sample)).collect()}
    assert len(scores) == (0 if empty else 63)
    assert all(0 <= s <= 1 for s in scores.values())
    if not empty:
        assert np.mean([scores[n] for n in range(1, 60, 2)]) > np.mean([scores[n] for n in range(0, 60, 2)]) + 0.3
    graded = quality.score_quality(docs, quality.train(sample)).collect()
    assert all(0 <= r.score <= 1 for r in graded)
    spoken = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    told = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, language.train(spoken)).collect()}
    assert empty or told[900] == told[901] == told[902] == ("und", 0.0)


def test_columns_named_like_internal_ones_pass_through(spark):
    names = ("spans", "gone", "found", "kept_by", "key", "hash", "place", "shard")
    docs = table(spark, [prose(1, 200), prose(2, 30)]).withColumns({name: F.lit(name) for name in names})
    docs = docs.withColumn("url", F.lit("http://a.net/"))
    rules = spark.createDataFrame(urls.RULES, "rule_host string, rule_path string, rule_verdict string")
    results = [
        suffixes.remove_repeats(docs),
        lines.dedup_lines(docs),
        urls.judge_urls(docs, rules),
        byte_pair.encode_texts(docs, byte_pair.read_vocabulary()),
    ]
    for result in results:
        rows = result.select("doc_id", *names).collect()
        assert len(rows) == 6 and all(tuple(row)[1:] == names for row in rows)


def test_repeated_ids_do_not_swell_a_training_sample(spark):
    docs = spark.createDataFrame([(n % 5, f"text {n}") for n in range(200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(5)] * 3, "doc_id bigint, toxic int")
    sample = learning.labelled_sample(docs, labels, "toxic", 3).collect()
    assert len(sample) <= 3 and len({row.doc_id for row in sample}) == len(sample)


def test_rare_insults_are_learnt_among_many_other_words(spark):
    # Made-up insults; each marks few texts, and every text holds many word pairs of its own.
    insults = ["vile", "rotten", "dreadful", "wretched"]
    texts = [f"{prose(n, 30)} {insults[n // 5 % 4] if n % 5 == 0 else ''} {prose(n + 9000, 30)}" for n in range(2000)]
    docs = spark.createDataFrame([(n, t, int(n % 5 == 0)) for n, t in enumerate(texts)], "doc_id bigint, text string, target int")
    model = toxicity.train(docs.where("doc_id < 1600"))
    judged = toxicity.score_toxicity(docs.where("doc_id >= 1600"), model).collect()
    caught = [row.score >= toxicity.CUT_OFF for row in judged if row.target]
    alarms = [row.score >= toxicity.CUT_OFF for row in judged if not row.target]
    assert np.mean(caught) >= 0.9 and np.mean(alarms) <= 0.05


@pytest.mark.parametrize("count", [5, 10])
def test_every_language_is_learnt(spark, count):
    # Made-up languages, each with letters of its own.
    draw = random.Random(8)
    rows = []
    for n in range(40 * count):
        letters = [chr(0x0431 + 3 * (n % count) + k) for k in range(3)]
        rows.append((n, " ".join("".join(draw.choices(letters, k=4)) for _ in range(20)), f"l{n % count}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    told = language.identify(docs, language.train(docs)).collect()
    assert all(row.lang_pred == row.lang for row in told)


def plain_verdict(url, rules):
    """Host, path, rule and verdict of one URL, rule by rule."""
    mark = (url or "").find("://")
    rest = url[mark + 3 :] if mark >= 0 else ""
    rest = rest.split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, urls.ALLOW)))


def test_verdicts_match_brute_force(spark):
    draw = random.Random(8)
    parts = ["net", "org", "com", "example.net", "example.com", "a.example.com", "EXAMPLE.org", "notexample.com"]
    paths = ["", "/", "/en/", "/de/x", "/fr/", "/en", "//", "/en/?q=/de/", "#/fr/", "?u=http://a.net/"]
    found = [f"http://{draw.choice(['', 'www.', 'x.y.'])}{draw.choice(parts)}{draw.choice(paths)}" for _ in range(300)]
    rules = [*urls.RULES, ("com", "/", "block"), ("a.example.com", "/de/x", "allow")]
    pages = spark.createDataFrame(list(enumerate([*found, None, "", "://", "x://"])), "page_id int, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string"))
    for row in got.collect():
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(row.url, rules), row.url


def test_quality_is_learnt(spark):
    # Made-up texts: good ones are sentences, bad ones repeat a few words of spam.
    draw = random.Random(4)
    rows = []
    for n in range(400):
        good = n % 2
        words = [draw.choice(WORDS[:200] if good else ["WIN!!!", "$$$", "free", *WORDS[:3]]) for _ in range(60)]
        rows.append((n, " ".join(words), good))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, target int")
    judged = quality.score_quality(docs.where("doc_id >= 300"), quality.train(docs.where("doc_id < 300"))).collect()
    assert sum((row.score >= 0.7) == bool(row.target) for row in judged) >= 95
