"""Shards of small invented documents."""

from __future__ import annotations

from collections import Counter

from tunestar.llm import sharding


def test_shards_fit_their_limit_and_no_row_is_lost(spark):
    rows = [(None, None), (1, ""), (2, "x" * 5000), *((7, "same") for _ in range(300)), *((n, "é" * (n % 50)) for n in range(10, 400))]
    documents = spark.createDataFrame([(i, t, "h", "b") for i, t in rows], "doc_id long, text string, hash string, depth string")
    found = sharding.assign_shards(documents, 1000).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    sizes, members = Counter(), Counter()
    for r in found:
        sizes[r["shard"]] += r["bytes"]
        members[r["shard"]] += 1
    assert all(sizes[s] <= 1000 or members[s] == 1 for s in sizes)
    assert all(sizes[r["shard"]] == r["shard_bytes"] for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(documents.limit(0)).count() == 0
