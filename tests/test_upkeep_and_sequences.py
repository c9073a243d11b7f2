"""Itemsets kept batch by batch, and purchase sequences, against brute force on random made-up orders."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest

from basketry.operators import itemset_upkeep
from basketry.operators.itemset_upkeep import ItemsetState

PRODUCTS = [f"P{n}" for n in range(9)]


def frequent(baskets, min_support):
    """All itemsets in enough of their segment's baskets."""
    out = {}
    for segment in {key[0] for key in baskets}:
        held = [items for key, items in baskets.items() if key[0] == segment]
        counts = Counter(s for items in held for k in range(1, len(items) + 1) for s in itertools.combinations(sorted(items), k))
        need = -(-len(held) * min_support // 1)
        out |= {(segment, s): n for s, n in counts.items() if n >= need}
    return out


def random_batches(draw):
    """A large batch, then small ones with late lines, a change of taste, one without lines and one of late lines alone."""
    batches = []
    for n, size in enumerate((300, 60, 80, 0, 50)):
        batch = defaultdict(set)
        for k in range(size):
            old = n and (n == 4 or draw.random() < 0.3)
            order = f"O{draw.randrange(300)}" if old else f"O{n}-{k}"
            likely = PRODUCTS[5:] if n == 2 else PRODUCTS[:6]
            batch[draw.choice((1, 2)), order] |= set(draw.choices(likely, k=draw.randrange(5)))
        batches.append(batch)
    return batches


def test_upkeep_equals_full_mining_after_each_batch(spark, scratch):
    held = defaultdict(set)
    state = ItemsetState(spark, scratch, min_support=0.1)
    for n, batch in enumerate(random_batches(random.Random(2))):
        rows = [(*key, sorted(items)) for key, items in batch.items()]
        state.take_in(f"day {n}/x", spark.createDataFrame(rows, "segment int, order_id string, items array<string>"))
        for key, items in batch.items():
            held[key] |= items
        got = {(r.segment, tuple(r["items"])): r.freq for r in state.itemsets(f"day {n}/x").collect()}
        assert got == frequent(held, 0.1), n


def test_several_batches_at_once_gather_baskets_in_one_pass(spark, scratch, monkeypatch):
    batches, schema = random_batches(random.Random(5)), "batch string, segment int, order_id string, items array<string>"
    rows = [(f"day {n}", *key, sorted(items)) for n, batch in enumerate(batches) for key, items in batch.items()]
    given, names = spark.createDataFrame(rows, schema), [f"day {n}" for n in range(len(batches))]
    ItemsetState(spark, scratch, min_support=0.1).take_in_several(names[:1], given)
    passes, gather = [], ItemsetState._pieces
    monkeypatch.setattr(ItemsetState, "_pieces", lambda *args: passes.append(args[1]) or gather(*args))
    state, held = ItemsetState(spark, scratch, min_support=0.1), defaultdict(set)
    state.take_in_several(names, given)
    assert passes == [names[1:]]
    for name, batch in zip(names, batches):
        for key, items in batch.items():
            held[key] |= items
        assert {(r.segment, tuple(r["items"])): r.freq for r in state.itemsets(name).collect()} == frequent(held, 0.1), name


@pytest.mark.parametrize("step", ["touched", "itemsets", "counts"])
def test_upkeep_survives_a_stop(spark, scratch, monkeypatch, step):
    batches = [
        spark.createDataFrame([(1, f"O{k}", ["A", "B"][: 1 + k % 2]) for k in range(start, start + 10)], "segment int, order_id string, items array<string>")
        for start in (0, 5)
    ]
    state = ItemsetState(spark, scratch, min_support=0.3)
    state.take_in("1", batches[0])

    def stopped(df, path, **kwargs):
        if path.endswith(step):
            raise InterruptedError
        mining_write(df, path, **kwargs)

    mining_write = itemset_upkeep.write_table
    monkeypatch.setattr(itemset_upkeep, "write_table", stopped)
    with pytest.raises(InterruptedError):
        state.take_in("2", batches[1])
    monkeypatch.setattr(itemset_upkeep, "write_table", mining_write)
    again = ItemsetState(spark, scratch, min_support=0.3)
    for name, batch in zip("12", batches):
        again.take_in(name, batch)
    got = {tuple(r["items"]): r.freq for r in again.itemsets("2").collect()}
    assert got == {("A",): 15, ("B",): 7, ("A", "B"): 7}


def follows(days, sequence):
    """Whether a customer's days hold the steps one after another."""
    at = 0
    for _, items in sorted(days.items()):
        if at < len(sequence) and set(sequence[at]) <= items:
            at += 1
    return at == len(sequence)
