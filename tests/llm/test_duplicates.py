"""Exact duplicates, SimHash near-duplicates and connected components."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plenaria.llm.components import connected_components
from plenaria.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from plenaria.llm.simhash import drop_near_duplicates, fingerprint, link_block, linked_fingerprints, near_duplicates


def groups_of(items, linked):
    """Brute force: the classes of all pairs that ``linked`` accepts."""
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if root[i] != root[j] and linked(items[i], items[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def near_prints(draw, n, centres=3, flips=7):
    """Fingerprints around a few centres, so that many pairs are close."""
    base = [draw.getrandbits(64) for _ in range(centres)]
    found = set()
    while len(found) < n:
        x = draw.choice(base)
        for _ in range(draw.randrange(flips)):
            x ^= 1 << draw.randrange(64)
        found.add(x)
    return sorted(found)


def bits(a, b):
    return (a ^ b).bit_count()


def test_bit_sliced_links_equal_all_pairs():
    draw = random.Random(1)
    for trial in range(60):
        radius = trial % 7 + 1
        prints = near_prints(draw, draw.randrange(2, 50))
        cells = np.sort([draw.randrange(3) for _ in prints])
        want = groups_of(list(zip(prints, cells)), lambda p, q: p[1] == q[1] and bits(p[0], q[0]) <= radius)
        got = {}
        for cell in range(3):
            mine = [p for p, c in zip(prints, cells) if c == cell]
            a, b = link_block(np.array(mine, np.uint64), np.zeros(len(mine)), radius)
            got |= {(int(x), cell): (int(y), cell) for x, y in zip(a, b)}
        keys = [got.get((p, c), (p, c)) for p, c in zip(prints, cells)]
        assert len(set(keys)) == len(set(want))
        assert len(set(zip(keys, want))) == len(set(want))


def test_cut_cells_lose_no_link(spark):
    prints = near_prints(random.Random(2), 150, centres=2, flips=9)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"), radius=3, cell_rows=8)
    root = {r.node & (2**64 - 1): r.root for r in connected_components(links).collect()}
    want = groups_of(prints, lambda a, b: bits(a, b) <= 3)
    got = [root.get(p, p) for p in prints]
    assert len(set(want)) < len(prints)
    assert len(set(zip(got, want))) == len(set(want)) == len(set(got))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["Über", "the", "CAT", "a b", "of", "x", "É", "end."]
    rows = []
    for i in range(40):
        text = draw.choices(words, k=draw.choice([0, 1, 2, 3, 60]))
        rows += [(3 * i, " ".join(text)), (3 * i + 1, "\n".join([*text, "more"]))]
    long = " ".join(draw.choices(words, k=20_000))
    rows += [(1000, None), (999, " \t"), (1001, ""), (1002, "end. " + long), (1003, long), (1003, long), (None, "lonely text here now")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t or "") for _, t in rows]
    assert prints == [fingerprint(t or "") for _, t in rows]
    root = groups_of(prints, lambda a, b: bits(a, b) <= 3)
    smallest = {}
    for (i, _), r in zip(rows, root):
        smallest[r] = min((x for x in (i, smallest.get(r)) if x is not None), default=None)
    want = [(i, f"{p:016x}", smallest[r]) for (i, _), p, r in zip(rows, prints, root)]
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect()} - {None}) == sorted(set(smallest.values()) - {None})
    assert near_duplicates(docs.limit(0)).count() == 0


COPIES = [
    (5, "a b"), (3, "ab"), (4, "a  b"), (9, "a  b"), (1, "\x0ba\tb\n"), (7, "ab "),
    (8, None), (6, ""), (2, " \r"), (10, "x" * 5000), (11, "x" * 5000), (11, "x" * 5000), (None, "ab "),
]


def exact_expectation(rows):
    classes = {}
    for i, text in rows:
        classes.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    out = []
    for i, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(classes[plain], key=lambda r: (r[0], r[1], r[2] or 0))
        mine = (-len(text or ""), i is None, i)
        out.append((i, keep[2], len(classes[plain]), mine == keep, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


def test_exact_duplicates(spark):
    docs = spark.createDataFrame([(*r, 1) for r in COPIES], "doc_id long, text string, hash int")
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == exact_expectation(COPIES)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_colliding_hashes_do_not_join_texts(spark):
    docs = spark.createDataFrame(COPIES, "doc_id long, text string")
    got = exact_duplicates(docs, content_hash=lambda text: F.lit("same"))
    assert sorted(map(tuple, got.collect()), key=str) == exact_expectation(COPIES)


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame([(*r, 1) for r in COPIES], "doc_id long, text string, row int")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    want = sorted({r[1] for r in exact_expectation(COPIES)}, key=str)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == want
