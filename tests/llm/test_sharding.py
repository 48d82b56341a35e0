"""Shards against their stated sizes and order. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from farelens.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size long, key string"


def _check(rows, got, shards):
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0], r[1] or ""))
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        places[r["text"] or ""].add(r["shard"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) <= set(range(shards))
    return sizes, places


def test_shards_are_near_equal_and_keep_copies_together(spark):
    draw = random.Random(2)
    texts = ["é" * draw.randint(1, 400) + str(i) for i in range(3000)]
    texts += texts[:200] * 3 + [None, ""]
    rows = [(i, text, "x", 5, "y") for i, text in enumerate(texts)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    sizes, places = _check(rows, got, 8)
    mean = sum(sizes.values()) / 8
    assert all(abs(size - mean) <= 0.02 * mean + 2 for size in sizes.values())
    # A group of at most four copies is far smaller than the tolerance.
    assert all(len(own) == 1 for own in places.values())


def test_a_large_group_of_copies_is_spread(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}", "x", 5, "y") for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_documents(docs).collect()
    sizes, places = _check(rows, got, 16)
    mean = sum(sizes.values()) / 16
    assert all(abs(size - mean) <= 0.02 * mean + 14 for size in sizes.values())
    assert sum(len(own) > 1 for own in places.values()) == 1
    again = sharding.shard_documents(docs.repartition(5), range_bytes=1000).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in got} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_few_repeated_and_no_rows(spark, tmp_path):
    rows = [(1, "a", None, None, None)] * 3 + [(2, None, None, None, None)]
    sharded = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4)
    _check(rows, sharded.collect(), 4)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 4
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_do_not_grow_with_the_partitions_of_the_input(spark, monkeypatch):
    """Rows of counts sent, for the same documents in 2 and in 60 partitions."""
    rows = [(i, "the same text" if i % 3 else f"text {i}", "x", 5, "y") for i in range(6000)]
    docs, counted, sent = spark.createDataFrame(rows, SCHEMA), sharding._counted, []

    def watched(sizes, probes):
        sent[-1] += sizes.rdd.getNumPartitions() * (len(probes) + 1)
        return counted(sizes, probes)

    monkeypatch.setattr(sharding, "_counted", watched)
    found = []
    for partitions in (2, 60):
        sent.append(0)
        found.append(sorted(tuple(r) for r in sharding.shard_documents(docs.repartition(partitions)).select("doc_id", "shard", "slot").collect()))
    assert found[0] == found[1]
    assert sent[0] == sent[1] < 6000
