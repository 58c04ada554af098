"""Duplicate search on small invented texts, against plain comparisons of all pairs."""

from __future__ import annotations

import random
import re
import uuid

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tunestar.llm import exact_dedup, line_dedup, simhash, substring_dedup
from tunestar.llm.text_hashes import Words

DOCUMENTS = "doc_id long, text string, node string, root string, row string, key string"


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def frame(spark, rows):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "n", "r", "o", "k") for i, t in rows], DOCUMENTS)


def plain_fingerprint(text: str | None) -> int:
    found = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(keys: list, linked) -> list[int]:
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(keys)):
        for j in range(i):
            if linked(keys[i], keys[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(keys))]


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "Ärger ÄRGER x"), (6, "repeated id")]
    for n in range(20):
        base = words(rng, rng.choice([40, 300, 900]))
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(len(base))] = "changed"
            rows.append((100 + 10 * n + copy, " ".join(changed)))
    return rows


def test_near_duplicate_groups_match_all_pairs(spark, near_copies):
    prints = [plain_fingerprint(t) for _, t in near_copies]
    roots = groups_by_all_pairs(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    first = {r: min(i for (i, _), x in zip(near_copies, roots) if x == r) for r in roots}
    expected = sorted((i, f"{p:016x}", first[r]) for (i, _), p, r in zip(near_copies, prints, roots))
    found = simhash.near_duplicate_groups(frame(spark, near_copies))
    assert sorted(map(tuple, found.collect())) == expected
    assert len(set(roots)) < len(near_copies) - 10


def test_one_document_of_each_group_stays(spark, near_copies):
    documents = frame(spark, near_copies + near_copies[:3])
    prints = [plain_fingerprint(t) for _, t in near_copies]
    groups = len(set(groups_by_all_pairs(prints, lambda a, b: (a ^ b).bit_count() <= 3)))
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == groups
    assert simhash.drop_near_duplicates(documents.limit(0)).count() == 0


def test_links_of_chosen_bits_are_all_found(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for bits in range(5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == expected


def alike(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    bases = [words(rng, n) for n in (1, 2, 4, 5, 5, 6, 7, 9, 14, 14, 30)] + [["same"] * 7]
    rows = [(0, None), (1, ""), (2, "\n\n")]
    for doc in range(3, 40):
        lines = []
        for _ in range(6):
            line = list(rng.choice(bases))
            edit, at = rng.randrange(5), rng.randrange(len(line))
            if edit == 1:
                line[at] = f"new{rng.randrange(4)}"
            elif edit == 2:
                line.insert(at, f"new{rng.randrange(4)}")
            elif edit == 3:
                del line[at]
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        rows.append((doc, "\n".join(lines)))
    earlier, expected = [], {}
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not line.split() or not any(alike(line.split(), other) for other in earlier):
                kept.append(line)
            if line.split():
                earlier.append(line.split())
        expected[doc] = None if text is None else "\n".join(kept)
    documents = frame(spark, rows)
    found = line_dedup.drop_repeated_lines(documents)
    assert found.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected
    assert line_dedup.drop_repeated_lines(documents.limit(0)).count() == 0


def test_every_long_passage_that_repeats_is_found(spark):
    rng = random.Random(4)
    passage, rows = words(rng, 50, 5000), [(0, None), (1, ""), (2, "short text")]
    for doc in range(10, 30):
        own = words(rng, rng.randrange(0, 200), 100_000)
        at = rng.randrange(len(own) + 1)
        rows.append((doc, " ".join(own[:at] + passage + own[at:])))
    rows += [(doc, " ".join(words(rng, 150, 100_000))) for doc in range(30, 40)]
    found = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    texts = dict(rows)
    assert {r["doc_id"] for r in found} == set(range(11, 30))
    # Paragraphs that take in words beside the passage may have first stood in a later document.
    assert {r["doc_id"] for r in found if r["first_doc_id"] == 10} == set(range(11, 30))
    assert all(r["first_doc_id"] < r["doc_id"] for r in found)
    for r in found:
        assert texts[r["doc_id"]][r["start"]:r["end"]].split()[0].startswith("w")


def test_each_place_of_a_repeated_passage_is_found(spark):
    rng = random.Random(10)
    passage, own = words(rng, 60, 5000), lambda: words(rng, 80, 100_000)
    rows = [(1, " ".join(own() + passage)), (2, " ".join(own() + passage + own() + passage + own() + passage))]
    found = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    assert len(found) == 3 and {(r["doc_id"], r["first_doc_id"]) for r in found} == {(2, 1)}


def test_paragraphs_around_a_frequent_phrase_are_all_linked(spark):
    rng = random.Random(11)
    phrase, rows = words(rng, 21, 5000), []
    for pair in range(300):
        # Two texts of each pair share two words more than the phrase that all have.
        more = [f"p{pair}", f"q{pair}"]
        rows += [(2 * pair + n, " ".join([*phrase, *more, *words(rng, 2, 100_000)])) for n in range(2)]
    found = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["first_doc_id"]) for r in found) == [(2 * pair + 1, 2 * pair) for pair in range(300)]


def test_near_repeats_of_lines_are_found_whole(spark):
    rng = random.Random(12)
    phrase, rows = words(rng, 20, 5000), []
    for pair in range(100):
        line = phrase + words(rng, 40, 100_000)
        changed = [*line[:40], "changed", *line[41:]]
        rows += [(2 * pair, "A heading\n" + " ".join(line)), (2 * pair + 1, " ".join(changed) + "\nthe end")]
    found = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    texts = dict(rows)
    whole = {(r["doc_id"], r["first_doc_id"]) for r in found
             if texts[r["doc_id"]][r["start"]:r["end"]] == texts[r["doc_id"]].split("\n")[0]}
    assert whole == {(2 * pair + 1, 2 * pair) for pair in range(100)}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit(b"same")])
def test_exact_duplicates_keep_the_largest_id(spark, tmp_path, digest):
    texts = ["a", "a ", "A", "", None, "long " * 30_000, "é", "é"]
    rows = [(n, texts[n * 7 % 11 % len(texts)]) for n in range(60)] + [(59, "a"), (59, "a"), (None, "a"), (None, "alone")]
    path = f"{tmp_path}/documents-{uuid.uuid4().hex}.parquet"
    frame(spark, rows).repartition(3).write.parquet(path)
    found = exact_dedup.exact_duplicates(spark, path, digest=digest).collect()
    groups: dict[str, list] = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    expected = sorted((str(d), str(max((x for x in ids if x is not None), default=None)), len(ids))
                      for ids in groups.values() for d in ids)
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_alike_lines_are_linked_in_a_crowd_of_one_template(spark):
    rng = random.Random(13)
    template, rows = words(rng, 40, 5000), []
    for pair in range(5000):
        # All lines share the template, but only the two of a pair are alike.
        own = [f"x{pair}-{n}" for n in range(20)]
        line = [word for n in range(20) for word in (template[2 * n], template[2 * n + 1], own[n])]
        line = template[:20] + line[30:] + own
        rows += [(2 * pair, " ".join(line)), (2 * pair + 1, " ".join([*line[:30], "changed", *line[31:]]))]
    found = {(r["doc_id"], r["first_doc_id"]) for r in substring_dedup.repeated_passages(frame(spark, rows)).collect()}
    alike = {(2 * pair + 1, 2 * pair) for pair in range(5000)}
    assert len(found & alike) >= 0.99 * len(alike)
    assert found <= alike


def test_shared_shingles_are_counted_exactly():
    rng = np.random.default_rng(3)
    sets = [[np.unique(rng.integers(0, 60, size).astype(np.uint32)) for size in rng.integers(1, 50, 80)] for _ in range(2)]
    counted = np.concatenate([part for _, part in substring_dedup.common_shingles(*sets)])
    assert counted.tolist() == [[len(np.intersect1d(a, b)) for b in sets[1]] for a in sets[0]]


def test_runs_of_words_have_the_same_hash_wherever_they_stand():
    one, other = Words("a bb  ccc\ndé 😀 e"), Words("x y\tbb ccc dé  😀")
    assert one.runs(np.array([1]), 4) == other.runs(np.array([2]), 4)
    assert one.runs(np.array([0]), 4) != other.runs(np.array([2]), 4)
    assert one.lines.tolist() == [0, 0, 0, 1, 1, 1] and len(Words("")) == len(Words(" \n")) == 0


def test_no_documents_repeat_no_passages(spark):
    assert substring_dedup.repeated_passages(frame(spark, [])).collect() == []
    assert substring_dedup.repeated_passages(frame(spark, [(1, None), (2, ""), (3, " \n"), (4, "a few words")])).collect() == []


def test_a_forest_joins_what_all_pairs_join():
    pairs = np.random.default_rng(4).integers(0, 300, (400, 2))
    kept = substring_dedup._forest(pairs)
    nodes = sorted(set(pairs.ravel().tolist()))
    linked = [{frozenset(p) for p in some.tolist()} for some in (pairs, kept)]
    roots = [groups_by_all_pairs(nodes, lambda a, b: frozenset((a, b)) in some) for some in linked]
    assert roots[0] == roots[1] and len(kept) == len(nodes) - len(set(roots[0]))


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    documents = frame(spark, [(1, "a b c d"), (2, "a b c d"), (3, "e f g")])
    plan = simhash.near_duplicate_groups(documents)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
