"""Corpus operators against plain versions of themselves, on stored tables and small odd rows made up here."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, fingerprints, jaccard, mixing, preferences, quality, repeats, sharding, urls, warc

PASSAGE = "".join(chr(97 + (k * k * 7 + k // 3) % 26) for k in range(900))
# Made-up rows: NULLs, empty and very short texts, copies, and passages shared in part.
ODD = [(1, "x" * 700), (2, PASSAGE[:450] + "Q" + PASSAGE[500:800]), (3, "zz" + PASSAGE[100:460]), (4, None), (5, ""),
       (6, "short"), (7, PASSAGE[600:] * 2), (8, "ab" * 400), (9, "dup " * 60), (10, "dup " * 60), (None, "one two"), (12, "One  TWO")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "en", None) for row in ODD], "doc_id long, text string, lang string, source string")


def documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def without_repeats(docs, length=200):
    seen = Counter(t.encode()[k:k + length] for _, t in docs for k in range(len(t.encode()) - length + 1))
    kept = []
    for key, text in docs:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        kept.append((key, bytes(b for b, g in zip(data, gone) if not g)))
    return Counter(kept)


def test_repeated_passages_are_cut_to_the_byte(spark, odd, small_dir):
    got = Counter((r.row.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(odd).collect())
    assert got == without_repeats([(k, t or "") for k, t in ODD])
    docs = [d for d in documents(spark, small_dir) if len(d[1]) < 3000]
    got = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((r.row.doc_id, bytes(r.kept)) for r in got) == without_repeats(docs)


def test_a_crowded_anchor_is_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 3, raising=False)
    find = repeats.find_repeats

    def bounded(length):
        def checked(batches):
            for batch in batches:
                assert not len(batch) or batch["anchor"].value_counts().max() <= 3
                yield from find(length)(iter([batch]))
        return checked

    monkeypatch.setattr(repeats, "find_repeats", bounded)
    # Made-up texts that share a passage; what surrounds it differs, for some only further out.
    edge = lambda k: f"{k % 4}" * (k % 3 * 20) + hashlib.sha512(str(k).encode()).hexdigest() * 2
    docs = [(k, edge(k)[::-1] + PASSAGE[:400] + edge(k + 5)) for k in range(24)]
    got = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((r.row.doc_id, bytes(r.kept)) for r in got) == without_repeats(docs)


def test_copies_of_surroundings_do_not_crowd_an_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 60)
    monkeypatch.setattr(repeats, "SORTED", 3, raising=False)

    def unused(length):
        def checked(batches):
            for batch in batches:
                assert not len(batch), "stretches dealt out one by one"
                yield batch
        return checked

    monkeypatch.setattr(repeats, "hash_stretches", unused)
    # Made-up texts: a shared passage in 12 different surroundings, each met eight times.
    edge = lambda k: hashlib.sha512(str(k).encode()).hexdigest() * 2
    docs = [(k, f"{k} " * 70 + edge(k % 12) + PASSAGE[:400] + edge(k % 12 + 50)) for k in range(96)]
    docs += [(100 + k, edge(k + 100)[:k * 9] + PASSAGE[100:320] + edge(k + 200)) for k in range(6)]
    got = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((r.row.doc_id, bytes(r.kept)) for r in got) == without_repeats(docs)


def test_tokens_match_the_tokenizer_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    texts = dict(documents(spark, small_dir))
    for row in bpe.token_digests(spark, small_dir).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_near_duplicates_match_all_pairs(spark, small_dir):
    def grams(text):
        words = text.encode().lower().split()
        return frozenset(tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()
    sets = {key: grams(text) for key, text in documents(spark, small_dir)}
    component = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(spark, small_dir).collect()}
    assert got == {key: (len(sets[key]), component[key]) for key in sets}


def test_archives_return_every_payload(spark, tmp_path):
    # Made-up payloads that look like the format's own separators.
    pages = [(1, "http://a/", "a\r\n"), (2, None, None), (3, "u\nv", ""), (4, "u", "\r\n\r\n"), (5, "u", "\r\r\n\r\nz\r\n\r"),
             (None, "q", ""), (7, "u", "a\r\n"), (7, "u", "a\r\n"), (8, "u", "x\r\n\r\n" * 400_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archives")
    rows = warc.read_archives(spark, f"{tmp_path}/archives").filter("last").collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in rows) == \
        Counter((p, digest(h), len((h or "").encode())) for p, _, h in pages)
    assert Counter(r.payload_digest for r in rows if r.record_type == "response") == Counter({digest(h) for _, _, h in pages})


def test_mix_meets_its_targets(spark, small_dir):
    rows = mixing.source_mix(spark, small_dir).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source").collect()}
    sums = rows.groupby(rows["doc_id"].map(sources)).agg({"taken": "sum", "target": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 2 + 0.01 * sums["target"]).all()


def test_shards_are_even_and_slots_gapless(spark, small_dir):
    rows = sharding.shard_documents(spark, small_dir).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()


def test_rules_and_hosts_decide_urls(spark):
    pages = [(1, "http://WWW.Example.com/en/x?q", ""), (2, None, None), (3, "http://com", ""), (4, "http://bad.net/es/1", ""), (5, "http://bad.net/x", "")]
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: ("www.example.com/en/", "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: ("net/es/", "block"), 5: (None, "block")}


def test_odd_rows_and_empty_tables_pass_through(odd):
    for rows, n in ((odd, len(ODD)), (odd.limit(0), 0)):
        assert quality.judge(rows).count() == n
        assert jaccard.similar_documents(rows).count() == n
        assert mixing.mix_sources(rows).count() == n
        assert sharding.pack_shards(rows).count() == n
        assert fingerprints.with_next(rows).mapInPandas(fingerprints.fingerprint_rows, fingerprints.FINGERPRINTS).count() == n


def test_copies_of_a_text_do_not_shift_the_norm(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    # A made-up junk text, once and as a third of all rows.
    junk = lambda n: spark.range(n).selectExpr("-1 - id", "repeat('BUY now >>> CHEAP pills $$$ ', 40)", "'en'")
    once, often = ({r.row.doc_id: r[1:] for r in quality.judge(docs.union(junk(n))).collect()} for n in (1, docs.count() // 2))
    assert {key: often[key] for key in once} == once


def test_every_language_has_its_own_norm(spark):
    # Made-up languages of 70 words each, every one in letters of its own; the first has the most text.
    word = lambda lang, k: chr(0x4E00 + lang) + chr(0x4E00 + k) * (12 if k % 2 else 2)
    docs = [(f"l{lang}", " ".join(word(lang, (k * step) % 71) for k in range(1, 71))) for lang in range(260) for step in range(1, 20 if lang == 0 else 3)]
    assert quality.judge(spark.createDataFrame(docs, "lang string, text string")).filter("kept").count() == len(docs)


def test_preferences_share_the_common_prompt(spark):
    # Made-up turns.
    pairs = spark.createDataFrame([([("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "c")])],
                                  "chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    row = preferences.format_preferences(pairs).first()
    assert row.shared_turns == 1 and row.prompt.endswith("a<|im_end|>\n")
    assert [row.rejected[s.start:s.end] for s in row.rejected_spans] == ["c<|im_end|>"]
