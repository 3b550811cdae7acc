"""Proofs of the dataset manifest against a plain tree built in one place."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from tallyhouse.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree of eights and, per leaf, what stands beside its ancestors."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for leaf, place in enumerate(at):
            run, digit = runs[place // 8], place % 8
            paths[leaf].append(("".join(run[:digit]), "".join(run[digit + 1:])))
            at[leaf] = place // 8
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def plain_audit(rows):
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda r, text: digest(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    languages = sorted({r.lang for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = {lang: sorted((r for r in rows if r.lang == lang), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))) for lang in languages}
    trees = {lang: plain_tree([leaf(r, r.text) for r in group]) for lang, group in groups.items()}
    root, tops = plain_tree([trees[lang][0] for lang in languages])
    found = []
    for lang, top in zip(languages, tops):
        for r, path in zip(groups[lang], trees[lang][1]):
            changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
            node = leaf(r, r.text and r.text.encode().lower().decode()) if changed else leaf(r, r.text)
            for left, right in path + top:
                node = digest(left, node, right)
            found.append((r.doc_id, leaf(r, r.text), trees[lang][0], root, digest(*[a + b for a, b in path + top]), node, node == root))
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_proofs_match_a_plain_tree(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    got = manifest.manifest_audit(spark, small_dir).collect()
    assert in_order(got) == in_order(plain_audit(docs))
    assert 0 < sum(not r.verified for r in got) < len(got)


def write_documents(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars int, part string, rank int, digest string"
    spark.createDataFrame([(*row, "x", 1, "y") for row in rows], schema).write.parquet(f"{folder}/documents.parquet")


def test_odd_rows_lone_leaves_and_many_languages(spark, tmp_path):
    # Made-up rows: NULLs, repeated rows and ids, an empty text, languages of one row, and more than eight languages.
    rows = [(None, None, None, None, None), (1, "A", None, "s", 1), (1, "A", None, "s", 1), (2, "", "", None, 0), (2, "é B", "", None, 3)]
    rows += [(k, f"Text {k}", f"l{k % 11}", "s", k) for k in range(3, 90)] + [(1000, "Alone", "zz", "s", 5)]
    write_documents(spark, tmp_path, rows)
    got = manifest.manifest_audit(spark, str(tmp_path))
    assert in_order(got.collect()) == in_order(plain_audit(spark.read.parquet(f"{tmp_path}/documents.parquet").collect()))


def test_one_row_is_its_own_root_and_no_rows_have_none(spark, tmp_path):
    write_documents(spark, tmp_path / "one", [(7, "Text", "en", "s", 4)])
    row = manifest.manifest_audit(spark, str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == digest()
    write_documents(spark, tmp_path / "none", [])
    assert manifest.manifest_audit(spark, str(tmp_path / "none")).count() == 0


def test_some_leaves_can_be_proved_alone(spark):
    leaves = manifest.with_rank(spark.range(100).select(F.lit("p").alias("part"), "id", manifest.leaf_digest([F.col("id")]).alias("digest")), ["id"])
    tops, records = manifest.build_trees(leaves)
    tops = tops.withColumn("path", F.expr(manifest.NO_PATH))
    proved = manifest.descend(leaves.filter("id in (3, 64, 99)"), tops, records).collect()
    top, paths = plain_tree([digest(f"{len(str(k))}:{k}") for k in range(100)])
    assert {(r.id, r.top, tuple(map(tuple, r.path))) for r in proved} == {(k, top, tuple(paths[k])) for k in (3, 64, 99)}
