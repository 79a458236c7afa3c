"""Vector clusters, token alignment and packing against plain versions."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plenaria.llm import queries
from plenaria.llm.packing import LexicalIndex, pack_documents, rarity
from plenaria.llm.vector_clusters import candidate_centroids, cluster_vectors, hilbert_places

SCHEMA = "doc_id long, text string, ids string, chunk int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(rng, longest=400):
    signs = ["a", "the ", "tion", " ", "  ", "\n", "é", "漢字", "🙂", "1234", "_", "▁", "́", "don't ", "X" * 9, "<s>", "\t", "½"]
    return "".join(rng.choice(signs) for _ in range(rng.randrange(longest)))


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up texts with odd rows, and columns whose names the operators use."""
    rng = random.Random(5)
    rows = [(i, random_text(rng)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "<|endoftext|> and <|endoftext|>x"), (63, "the same text"), (63, "the same text"), (None, "no id")]
    rows += [(70, "a" * 9000), (71, " " * 5000 + "b"), (72, "the one and the other " * 900)]
    folder = tmp_path_factory.mktemp("documents")
    spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/empty/documents.parquet")
    return str(folder), rows


def spelled(tokenizer):
    """Bytes of each token of a byte-level vocabulary, by the library's own decoder."""
    visible = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    hidden = [b for b in range(256) if b not in visible.values()]
    byte = visible | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {i: bytes(byte[c] for c in t) for t, i in tokenizer.get_vocab().items() if t != "<|endoftext|>"}


def plain_alignment(rows):
    """Groups and links by walking both token lists byte by byte."""
    a_side = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a_bytes = spelled(a_side)

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found, held = [], Counter()
    for key, text in rows:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(map(a_bytes.get, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            a = b = []
        groups, i, j, left, right, group = [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if left <= right:
                group[0].append(a[i])
                left += len(a_bytes[a[i]])
                i += 1
            else:
                group[1].append(b[j])
                right += len(b_bytes(b[j]))
                j += 1
            if left == right:
                groups.append(group)
                group = ([], [])
        links = Counter()
        for x, y in groups:
            for p, n in Counter(x).items():
                for q, m in Counter(y).items():
                    links[p, q] += n * m
        held.update(links.keys())
        found.append((key, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (p, _), n in held.items():
        best[p] = max(best[p], n)
    out = []
    for key, n_a, n_b, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((
            key, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_token_alignment_matches_a_walk_over_bytes(spark, documents):
    folder, rows = documents
    found = queries.token_alignment(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert ordered(found.collect()) == ordered(plain_alignment(rows))
    assert queries.token_alignment(spark, f"{folder}/empty").count() == 0


def test_packed_documents_hold_each_token_once(spark, documents):
    folder, rows = documents
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = Counter()
    for key, text in rows:
        expected[key, tuple(library.encode(text or "", add_special_tokens=False).ids + [1])] += 1

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    source = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(source, path("byte_bpe_50k.json"), 1).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    sequences, documents_of = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = tuple(np.frombuffer(p["ids"], "<u4").tolist())
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents_of[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size <= 2048 and size & (size - 1) == 0
    for (key, ids), times in expected.items():
        parts = documents_of[key]
        assert sum(len(i) for _, i, _ in parts) == sum(len(i) * n for (k, i), n in expected.items() if k == key)
        for start, part, whole in parts:
            assert times > 1 or (part == ids[start : start + len(part)] and whole == len(ids))

    digests = queries.packed_documents(spark, folder)
    assert digests.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    texts = {key: np.array(ids, "<u4") for key, ids in expected}
    for r in digests.collect():
        assert r["ids_crc32"] == crc32(texts[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
    assert queries.packed_documents(spark, f"{folder}/empty").count() == 0


def test_index_scores_equal_the_bm25_formula():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(50)]
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=41)
    held[40] = len(texts)
    index = LexicalIndex(texts, rarity(held))
    mean = sum(map(len, texts)) / len(texts)
    for query in (0, 7, 49):
        for other, text in enumerate(texts):
            score = 0.0
            for term in set(texts[query].tolist()):
                n = (text == term).sum()
                weight = max(0, math.log((50 - held[term] + 0.5) / (held[term] + 0.5)))
                score += weight * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(text) / mean))
            assert index.scores(query)[other] == pytest.approx(score)


def test_a_window_holds_its_seeds_neighbours(spark):
    topics = [" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "engine", "poem", "market")]
    rows = [(i, topics[i % 4]) for i in range(64)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path("byte_bpe_50k.json"), 1, window=512).collect()
    together = defaultdict(set)
    for p in pieces:
        together[p["sequence_id"]].add(p["doc_id"] % 4)
    assert sum(len(t) == 1 for t in together.values()) >= 0.7 * len(together)


def plain_clusters(vectors, k, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            yield i, v, distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, c, _ in assign():
            members[c].append(v)
        for c, vs in members.items():
            centroids[c] = [sum(column) // len(vs) for column in zip(*vs)]
    return sorted((i, c, d) for i, _, c, d in assign()), centroids


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_match_plain_k_means(spark, spread):
    """Tight clumps, where boxes rule centroids out, and scattered vectors."""
    rng = random.Random(8)
    middles = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(6)]
    vectors = [(i, [m + rng.gauss(0, spread) for m in rng.choice(middles)]) for i in range(1500)]
    vectors += [(2000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(700)]
    vectors += [(5000, None), (5001, []), (5002, [1.0] * 3), (5003, [1.0, None, 1.0, 1.0]), (5004, [math.nan] * 4), (5005, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, 3, "x") for i, v in vectors], "vec_id long, embedding array<float>, cluster int, parts string")
    clustered, clusters = cluster_vectors(table, k=5, rounds=3, dims=4)
    expected, centroids = plain_clusters(vectors, 5, 3)
    assert sorted(map(tuple, clustered.collect())) == expected
    assert [r["centroid"] for r in clusters.orderBy("cluster").collect()] == centroids


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    clustered, _ = cluster_vectors(table, k=5, rounds=1, dims=2)
    assert [r["distance"] for r in clustered.collect()] == [0, 0]
    clustered, clusters = cluster_vectors(table.where("vec_id > 5"), dims=2)
    assert clustered.count() == clusters.count() == 0


def test_vector_cluster_figures(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 64).tolist()) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.vector_clusters(spark, str(tmp_path)).collect()
    assert len(found) == 300
    per_cluster = Counter()
    for r in found:
        per_cluster[r["cluster"]] += r["distance"]
    assert all(r["cluster_inertia"] == per_cluster[r["cluster"]] and r["inertia"] == sum(per_cluster.values()) for r in found)
    _, clusters = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    digests = {r["cluster"]: hashlib.sha256(",".join(map(str, r["centroid"])).encode()).hexdigest() for r in clusters.collect()}
    assert all(r["centroid_sha256"] == digests[r["cluster"]] for r in found)


def test_hilbert_places_run_through_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3), (7, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        places = hilbert_places(cells, bits)
        assert sorted(places.tolist()) == list(range(len(cells)))
        walk = cells[np.argsort(places)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_only_centroids_that_cannot_be_nearest():
    rng = np.random.default_rng(4)
    ruled_out = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (8, 3))
        low = rng.integers(-50, 50, 3)
        high = low + rng.integers(0, 30, 3)
        candidates = set(candidate_centroids(low, high, centroids).tolist())
        points = rng.integers(low, high + 1, (300, 3))
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert set(distances.argmin(1).tolist()) <= candidates
        ruled_out += 8 - len(candidates)
    assert ruled_out > 400
