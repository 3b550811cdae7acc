"""All stages of the corpus pipeline, one after another, on small tables made up here."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row int, ids int"


def stored(spark, folder, rows):
    spark.createDataFrame([(*r, len(r[1] or ""), 1, 2) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def prose(seed, words=80):
    """Different made-up sentences of common and rare words."""
    return " ".join(("the", "of", "and")[k % 3] if k % 2 else f"w{(seed * 131 + k * k) % 997}" for k in range(words))


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rows = [(k, prose(k), "en" if k % 4 else None, "s" if k % 3 else None) for k in range(40)]
    # Repeated rows and copies under other ids, NULL and empty texts, a NULL id.
    rows += [rows[1], (100, rows[2][1], "en", "s"), (101, None, "en", "s"), (102, "", None, None), (None, prose(99), "en", "s")]
    got = corpus_pipeline.run(spark, stored(spark, tmp_path, rows)).collect()
    kept = {r.doc_id for r in got}
    assert kept and kept <= set(range(40)) | {None}
    assert all(4 * r.n_tokens == len(r.ids) > 0 for r in got)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [])).count() == 0
