"""Spelling variants against a comparison of every word with all its possible edits."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

from tallyhouse.llm import spelling


def plain_variants(counts):
    """word: (form, root, n, n_near, form_n)"""
    alike, near, form = defaultdict(set), defaultdict(set), {}
    for word in counts:
        for k in range(len(word)):
            alike[word[:k], word[k + 1:]].add(word)
            if (shorter := word[:k] + word[k + 1:]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for words in alike.values():
        for word in words:
            near[word] |= words - {word}
    for word in counts:
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_variants_of_all_documents(spark, small_dir):
    counts = Counter()
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            word = word.encode().lower().decode()
            chance = zlib.crc32(f"{row.doc_id}:{word}".encode())
            at = chance % len(word)
            counts[word if chance % 97 else word[:at] + word[at + 1:]] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert variants(spelling.spelling_variants(spark, small_dir)) == plain_variants(words)


def test_short_long_and_tied_words(spark):
    # Made-up words: one letter, repeated letters, ties, a chain of forms, and words beyond one block of neighbours.
    long = "ab" * 100_000
    counts = {"a": 5, "b": 5, "": 20, "aa": 5, "aaa": 5, "ab": 11, "abc": 30, "abcd": 70, "ÿbcd": 70, "abdc": 1, "xbcd": 2,
              long: 9, long[1:]: 4, long[:777] + "q" + long[778:]: 3, long[:-1] + "zz": 1}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants({w: n for w, n in counts.items() if len(w) < 10})
    got = variants(spelling.group_variants(table))
    assert {w: v for w, v in got.items() if len(w) < 10} == expected
    assert [got[w][0] == long for w in counts if len(w) > 10] == [False, True, True, False]


def test_counts_of_odd_texts(spark, monkeypatch):
    # Made-up texts, and a column named like the result's; tables of counts are passed on early.
    monkeypatch.setattr(spelling, "HELD_WORDS", 1)
    docs = spark.createDataFrame([(1, "Été ÉTÉ a1b a", 0), (None, "a-A", 0), (3, None, 0), (3, "", 0)], "doc_id long, text string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"Été": 1, "ÉtÉ": 1, "a": 4, "b": 1}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
