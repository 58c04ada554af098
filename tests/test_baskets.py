"""Frequent pairs against brute force, including one invoice far above the small size."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import Row

from tunestar.plans import baskets


def test_pairs_match_brute_force_with_a_giant_invoice(spark):
    # Made-up lines: many small invoices over 30 tracks, one invoice with 400
    # tracks, a repeated line and lines with null ids.
    rows = []
    for inv in range(1, 300):
        for j in range(inv % 5 + 1):
            rows.append((inv, (inv * 7 + j * 3) % 30 + 1))
    rows += [(1000, t) for t in range(1, 401)]
    rows += [(5, 16), (5, 16), (None, 3), (7, None)]
    lines = spark.createDataFrame([Row(invoice_id=i, track_id=t) for i, t in rows],
                                  "invoice_id bigint, track_id bigint")
    got = [(r.track_a, r.track_b, r.invoices)
           for r in baskets.frequent_track_pairs(lines, k=20, small_invoice=8).collect()]
    per_invoice = {}
    for i, t in rows:
        if i is not None and t is not None:
            per_invoice.setdefault(i, set()).add(t)
    counts = Counter(p for ts in per_invoice.values() for p in combinations(sorted(ts), 2))
    want = sorted(((a, b, n) for (a, b), n in counts.items()),
                  key=lambda x: (-x[2], x[0], x[1]))[:20]
    assert got == want
