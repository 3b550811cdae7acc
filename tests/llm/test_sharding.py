"""Shards: sizes and checksums against plain ones, and where copies go."""

from __future__ import annotations

import zlib
from collections import Counter

from tallyhouse.llm import sharding

# Made-up texts: a group of copies that one shard can hold, one that exceeds a shard, NULLs, and single texts.
COPIES, CROWD = "many copies of this ", "x"
TEXTS = [COPIES * 3] * 150 + [CROWD] * 1700 + [None] * 20 + [f"text {k} " * (k % 40 + 1) for k in range(3200)]


def test_copies_share_a_shard_that_can_hold_them(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").repartition(7)
    rows = sharding.pack_shards(docs).toPandas()
    body = {k: (t or "").encode() for k, t in enumerate(TEXTS)}
    plain = {k: (len(b) + 1, zlib.crc32(b)) for k, b in body.items()}
    assert {k: (s, c) for k, s, c in zip(rows["doc_id"], rows["size"], rows["text_crc32"])} == plain

    copies = Counter(body.values())
    shards = rows.groupby(rows["doc_id"].map(body))["shard"].nunique()
    whole = len(TEXTS) / 8
    for text, n in shards.items():
        assert n <= -(-copies[text] // whole)
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
