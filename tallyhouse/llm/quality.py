"""Judging documents by how far their make-up diverges from their language's.

Two histograms describe a document: its characters by class (lower case,
upper case, digits, stops, symbols, ...) and its words over the language's
most common words.  Each is compared with the same histogram of all distinct
texts in that language by Jensen-Shannon distance (0 alike, 1 disjoint), so a
text does not become the norm by being copied.
Shouting, symbol soup, tables and keyword lists lie far from running prose.
Histograms of few characters or words scatter widely, so each test applies
only from a minimum length on.

The references come from one counting pass over every distinct text.  They are
a table of a few hundred numbers per language, joined to the documents, so every
language has its own however many there are.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bitmaps import column_test, key_bitmap, may_hold
from tallyhouse.llm.words import corpus_table, text_of
from tallyhouse.sources.tables import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMON_WORDS = 100
LONG_WORD = 32
# Words counted at a time in a task.
HELD_WORDS = 100_000
SYMBOLS = b"#*$%&|<>"
WHITE = b"\t\n\x0b\x0c\r "

# Character classes by the first byte of a character's UTF-8 form.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r\x0b\x0c", "stop": b".,;:?'\"()-", "exclaim": b"!", "symbol": SYMBOLS + b"@^_=+~`/\\{}[]",
    "letters beyond ASCII": bytes(range(0xC2, 0xE0)), "wide": bytes(range(0xE0, 0xF5)),
}


class Limits(NamedTuple):
    """Greatest distances of an acceptable document and the lengths from which they are tested."""

    characters: float = 0.3
    words: float = 0.48
    least_characters: int = 250
    least_words: int = 60


def class_table() -> np.ndarray:
    """A 256 x classes matrix that turns a byte histogram into a class histogram."""
    table = np.zeros((256, len(CLASSES)))
    for k, members in enumerate(CLASSES.values()):
        table[list(members), k] = 1
    return table


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, "u1"), minlength=256)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashed = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = np.zeros(n, "u8")
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, "i8")
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(steps, found, 1)
    np.add.at(steps, found + width, -1)
    return int((np.cumsum(steps) > 0).sum())


def repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms; 0 when either is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(p > 0, p * np.log2(p / middle), 0).sum() + np.where(q > 0, q * np.log2(q / middle), 0).sum()
    return float(np.sqrt(max(0.0, gain / 2)))


def digest(word: bytes) -> bytes:
    """What stands for a long word: where words are not spaced, a whole paragraph can be one."""
    return blake2b(word, digest_size=LONG_WORD // 2).hexdigest().encode()


def count_language_use(copied: Broadcast | None = None):
    """(lang, word, class, n): partial counts of words and of characters by class, one of the two being NULL.

    Texts whose key the bitmap ``copied`` may hold are left out.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = defaultdict(Counter)
        letters: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(256, "i8"))
        held, classes = 0, class_table()

        def drain() -> Iterator[pd.DataFrame]:
            while words:
                lang, counted = words.popitem()
                spelled = [(word if len(word) < LONG_WORD else digest(word)).decode() for word in counted]
                yield pd.DataFrame({"lang": lang, "word": spelled, "class": pd.Series(None, range(len(spelled)), "Int32"), "n": list(counted.values())})
            rows = [(lang, None, k, int(n)) for lang, counted in letters.items() for k, n in enumerate(counted @ classes) if n]
            letters.clear()
            yield pd.DataFrame(rows, columns=["lang", "word", "class", "n"]).astype({"class": "Int32"})

        for batch in batches:
            if copied:
                batch = batch[~may_hold(copied.value, batch["key"].to_numpy("i8"))]
            for lang, text in zip(batch["lang"], batch["text"]):
                data = text.encode()
                held -= len(words[lang])
                words[lang].update(data.split())
                held += len(words[lang])
                letters[lang] += byte_counts(data)
                if held > HELD_WORDS or len(letters) > 10_000:
                    yield from drain()
                    held = 0
        yield from drain()
    return count


def language_use(texts: DataFrame) -> DataFrame:
    """Partial counts over every text once per language; only texts that may have copies are shuffled."""
    keyed = texts.select("lang", "text", F.xxhash64("lang", "text").alias("key"))
    copied = key_bitmap(keyed.groupBy("key").count().filter("count > 1").select("key"))
    counts = "lang string, word string, class int, n long"
    once = keyed.filter(column_test(copied)("key")).dropDuplicates(["key"])
    return keyed.mapInPandas(count_language_use(copied), counts).unionByName(once.mapInPandas(count_language_use(), counts))


def language_references(texts: DataFrame) -> DataFrame:
    """(language, reference): one row per language, its class histogram and common words as JSON.

    ``classes`` and ``words`` hold pairs of a class or word and its count, ``total`` counts all words.
    """
    counts = stage(language_use(texts).groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "language-use")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = counts.filter("word is not null").withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("words"))
    sums = counts.groupBy("lang").agg(
        F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0)).alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "n")))).alias("classes"))
    return stage(sums.join(common, "lang", "left").select(
        F.col("lang").alias("language"), F.to_json(F.struct("total", "classes", "words")).alias("reference")), "language-references")


def read_reference(stored: str | None) -> tuple[np.ndarray, dict[bytes, int], np.ndarray]:
    """Class histogram, common words with their places, and their histogram; the last place is for all other words."""
    found = json.loads(stored) if stored else {}
    classes, top = np.zeros(len(CLASSES)), found.get("words", [])
    for part in found.get("classes", []):
        classes[part["class"]] = part["n"]
    usual = [part["n"] for part in top]
    return classes, {part["word"].encode(): k for k, part in enumerate(top)}, np.array([*usual, found.get("total", 0) - sum(usual)], "f8")


def judge(docs: DataFrame, limits: Limits = Limits(), *, text: str = "text", lang: str = "lang") -> DataFrame:
    """Measure and judge every document.

    Returns ``row`` (the input row as a struct), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, character_distance, word_distance and kept.  A NULL text is empty
    and fails for want of words; a NULL language is a language of its own; repeated rows are judged
    alike; an empty table gives no rows.
    """
    body, tongue = text_of(text), F.coalesce(F.col(lang).cast("string"), F.lit(""))
    references = language_references(docs.select(tongue.alias("lang"), body.alias("text")))
    measures = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, character_distance double, word_distance double, kept boolean")

    @F.pandas_udf(measures)
    def measured(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        reference, classes = lru_cache(1000)(read_reference), class_table()
        for stored, bodies in texts:
            yield pd.DataFrame([measure(t.encode(), reference(r), classes, limits) for r, t in zip(stored, bodies)],
                               columns=[part.split()[0] for part in measures.split(", ")])

    rows = docs.select(F.struct("*").alias("row"), tongue.alias("language")).join(references, "language", "left")
    return rows.select("row", measured("reference", text_of(f"row.{text}")).alias("_m")).select("row", "_m.*")


def measure(data: bytes, reference: tuple, classes: np.ndarray, limits: Limits) -> tuple:
    """The measures of one text, in the order of ``judge``'s columns."""
    usual_classes, common, usual_words = reference
    words, letters = data.split(), byte_counts(data)
    characters = len(data) - int(letters[0x80:0xC0].sum())
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    mix = np.zeros(len(usual_words))
    for word, n in Counter(words).items():
        mix[common.get(word if len(word) < LONG_WORD else digest(word), -1)] += n
    by_class = distance(letters @ classes, usual_classes) if characters >= limits.least_characters else 0.0
    by_word = distance(mix, usual_words) if len(words) >= limits.least_words else 0.0
    return (len(words), characters - int(letters[list(WHITE)].sum()), int(letters[list(SYMBOLS)].sum()),
            repeated_lines(data), repeats, failed, by_class, by_word,
            not failed and by_class <= limits.characters and by_word <= limits.words)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is fit to train on."""
    return judge(corpus_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
