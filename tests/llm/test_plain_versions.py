"""Corpus queries on the sample tables, each result column against a plain version of itself."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import fingerprints, mixing, quality, urls, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_by(df, key, columns):
    return {r[key]: tuple(r[c] for c in columns) for r in df.select(key, *columns).collect()}


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_copied_payloads_revisit_the_last_page(spark, small_dir):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    last = {payload: page for page, payload in sorted(payloads.items())}
    plain = {page: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == page else "revisit",
                    None if last[p] == page else last[p]) for page, p in payloads.items()}
    assert rows_by(warc.archive_round_trip(spark, small_dir), "page_id", ["payload_bytes", "payload_digest", "record_type", "refers_to"]) == plain


def counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_counts_match_plain_ones(spark, small_dir, documents):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality.document_quality(spark, small_dir)
    assert rows_by(judged, "doc_id", columns) == {key: counts(d.text or "") for key, d in documents.items()}
    assert judged.filter("base_failed AND kept").count() == 0 and judged.filter("kept").count() > len(documents) / 2


def test_fingerprints_follow_edits(spark, small_dir, documents):
    keys = sorted(documents)
    text = {key: documents[key].text or "" for key in keys}
    edited = {}
    for key, following in zip(keys, keys[1:] + keys[:1]):
        cut = len(text[key]) // 4
        edited[key] = text[key][:len(text[key]) - cut] + text[following][:cut]
    rows = fingerprints.document_fingerprints(spark, small_dir).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == \
        {key: (len(text[key]), hashlib.sha256(edited[key].encode()).hexdigest()) for key in keys}
    of_text = defaultdict(set)
    for r in rows:
        of_text[text[r.doc_id]].add(r.fingerprint)
        of_text[edited[r.doc_id]].add(r.edited_fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert max(map(len, of_text.values())) == 1
    long = [r for r in rows if r.n_chars > 2000]
    assert sum(r.near_edited for r in long) > len(long) / 2 > 5 * sum(r.near_next for r in long)


def test_mix_targets_match_plain_water_filling(spark, small_dir, documents):
    size = {key: len(WORD.findall(d.text or "")) for key, d in documents.items()}
    total = Counter()
    for key, d in documents.items():
        total[d.source] += size[key]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, free = {}, set(total)
    while free:
        left, shares = sum(size.values()) - sum(target.values()), sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / shares > 3 * total[s]}
        target.update({s: 3 * total[s] if over else left * weight[s] / shares for s in over or free})
        free -= over or free
    got = rows_by(mixing.source_mix(spark, small_dir), "doc_id", ["size", "source_size", "target"])
    assert {key: row[:2] for key, row in got.items()} == {key: (size[key], total[d.source]) for key, d in documents.items()}
    assert {key: row[2] for key, row in got.items()} == pytest.approx({key: target[d.source] for key, d in documents.items()})


RULES = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}


def test_url_rules_match_plain_ones(spark, small_dir):
    def plain(url):
        if "://" not in (url or ""):
            return "", "", None
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [h + p for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, max(fitting, key=len, default=None)

    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    judged = urls.url_verdicts(spark, small_dir)
    assert rows_by(judged, "page_id", ["host", "path", "rule"]) == {r.page_id: plain(r.url) for r in pages.collect()}
    verdicts = {h + p: v for (h, p), v in RULES.items()}
    assert all(r.verdict == verdicts[r.rule] for r in judged.filter("rule IS NOT NULL").collect())
