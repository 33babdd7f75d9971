"""SimHash groups, linked vectors and components against brute force."""

import re

import numpy as np
import pytest
import xxhash

from stowage.llm import components, embedding_dedup, simhash


def smallest_reachable(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_group_by_fingerprint_distance(spark):
    rng = np.random.default_rng(0)
    base = [f"w{k}" for k in rng.integers(0, 50, 400)]
    texts = [None, "", " \t", "One two", "one TWO", "a b c a b c", "x " * 50_000]
    for _ in range(60):
        words = list(base)
        words[rng.integers(400)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = smallest_reachable(len(prints), links)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}


def test_every_close_pair_of_fingerprints_is_connected(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
    bits = {int(c) ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
            for c in centres for _ in range(40)}
    bits = sorted(bits)
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), 2).collect()
    want = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    assert want and smallest_reachable(len(bits), links) == smallest_reachable(len(bits), want)


def test_copies_are_dropped_with_all_columns_kept(spark):
    docs = spark.createDataFrame([(3, "a b c d", 1), (1, "a b c d", 2), (7, "z y x w", 3), (None, "a b c d", 4)],
                                 "doc_id long, text string, node int")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.node for r in kept.collect()) == [2, 3, 4]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3), (200, 201)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("width", [8, 3])
def test_vectors_link_as_by_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, width))
    vectors = [(centres[k % 12] + rng.normal(0, 0.08, width)).tolist() for k in range(150)]
    vectors += [vectors[0]] * 5 + [(np.array(vectors[1]) * 3).tolist(), None, [0.0] * width, [float("nan")] * width,
                                   [float("inf")] + [1.0] * (width - 1), [], [1.0, 2.0], [None] + [1.0] * (width - 1)]
    rows = [(i, v, None if i % 50 == 7 else i % 2, "clash") for i, v in enumerate(vectors)]
    found = embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")).collect()

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array([np.nan if c is None else c for c in v[1]], float) for v in (a, b))
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    root = smallest_reachable(len(rows), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert len(links) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (degree[i], root[i], root[i] == i) for i in range(len(rows))}
