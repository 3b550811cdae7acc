"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import xxhash

from tallyhouse.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The smallest node reachable from each."""
    found = {}
    for start in sorted(nodes):
        reached = [start] if start not in found else []
        for node in reached:
            found[node] = start
            reached += [other for other in nodes if other not in found and other not in reached and linked(node, other)]
    return found


def test_groups_match_all_pairs(spark, small_dir):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(spark, small_dir).collect()}
    assert got == {key: (f"{prints[key]:016x}", groups[key]) for key in prints}


def test_chains_of_near_fingerprints_are_one_group(spark):
    top = -1 << 63
    near = [0, 1, 3, 0b111111, 0b11111100, top, top | 0b11 << 40, 0b1111 << 50, 5 << 20]
    found = simhash.connected_components(simhash.similar_fingerprints(spark.createDataFrame([(n,) for n in near * 2], "fingerprint long")))
    unsigned = {n: n % (1 << 64) for n in near}
    groups = components(near, lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= 2)
    got = {r.node: r.component for r in found.collect()}
    assert {n: got.get(n, n) for n in near} == groups


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"Word{k}" for k in range(100))
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_odd_rows_and_empty_tables(spark):
    # Made-up rows: NULL, blank and short texts, repeated rows, and columns named like the result's.
    rows = [(1, None, 0), (2, " \t", 0), (2, " \t", 0), (None, "One two", 0), (5, "one TWO", 0), (6, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = simhash.group_by_simhash(docs, keep=("doc_id", "fingerprint"))
    groups = sorted((r.row.doc_id or 0, r.fingerprint, r.component) for r in got.collect())
    assert len(groups) == 6 and [g[1:] for g in groups if g[0] in (1, 2)] == [(0, 0)] * 3
    assert groups[0][1:] == groups[4][1:] != groups[5][1:]
    assert simhash.group_by_simhash(docs.limit(0)).count() == 0
