"""Grouping spelling variants by their neighbourhoods in a reduced alphabet.

Two words one edit apart stay at most one edit apart when every letter is
replaced by one of a few symbols.  In so small an alphabet all neighbours of a
word can be listed: every deletion, insertion and replacement of one symbol.
The neighbours are joined with the reduced vocabulary, and what meets is
verified on the words themselves.  A bitmap of the reduced vocabulary keeps
most neighbours that are no words from being sent anywhere.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bitmaps import key_bitmap, may_hold
from tallyhouse.llm.hashing import FACTOR, mixed
from tallyhouse.llm.words import bound_batches, corpus_table, text_of
from tallyhouse.sources.tables import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 8
# A count table is passed on when it holds this many words.
HELD_WORDS = 200_000
# Neighbours listed at a time.
LISTED = 1 << 20

UNDO = pow(FACTOR, -1, 1 << 64)


def count_words(docs: DataFrame, spell: Callable[[object, str], str] | None = None, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, A-Z lower-cased.

    ``spell`` may change a document's words as they are read, given the document's key and the word.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        table = lambda: pd.DataFrame({"word": list(held), "n": list(held.values())})
        for batch in batches:
            for doc, body in zip(batch["key"], batch["text"]):
                words = Counter(found.group() for found in LETTERS.finditer(body.encode().lower().decode()))
                for word, n in words.items():
                    held[spell(doc, word) if spell else word] += n
                if len(held) > HELD_WORDS:
                    yield table()
                    held.clear()
        if held:
            yield table()

    keyed = docs.select(F.col(key).cast("string").alias("key"), text_of(text).alias("text"))
    return keyed.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points (a row each) of the words of one length after another, in blocks of bounded size."""
    lengths = words.str.len().to_numpy("i8")
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for block in np.array_split(places, 1 + len(places) * length * SYMBOLS // LISTED):
            if len(block):
                letters = "".join(words.iloc[block]).encode("utf-32-le")
                yield block, np.frombuffer(letters, "<u4").reshape(len(block), length)


class ReducedWords:
    """Numbers for words in a reduced alphabet and for everything one edit away from them.

    A word's number is the sum of its symbols' values, each times a factor to the power of its
    place, so the numbers of all edits follow from sums over what stands before and after.
    """

    def __init__(self, letters: np.ndarray, symbols: int):
        word = mixed(letters.astype("u8") + np.uint64(1)) % np.uint64(symbols)
        self.length = letters.shape[1]
        self.values = mixed(np.arange(1, symbols + 1, dtype="u8") * np.uint64(FACTOR))
        self.powers = np.concatenate([np.ones(1, "u8"), np.cumprod(np.full(self.length, FACTOR, "u8"), dtype="u8")])
        start = np.zeros((len(letters), 1), "u8")
        self.before = np.hstack([start, np.cumsum(self.values[word] * self.powers[:-1], axis=1, dtype="u8")])
        self.after = self.before[:, -1:] - self.before

    def numbers(self) -> np.ndarray:
        return self.before[:, -1].view("i8") if self.length else np.zeros(len(self.before), "i8")

    def neighbours(self) -> Iterator[np.ndarray]:
        """Numbers of all deletions, replacements (each word itself among them) and insertions, a row per word, in pieces."""
        words, step = len(self.before), max(1, LISTED // len(self.values))
        for start in range(0, self.length + 1, step):
            at = slice(start, start + step)
            put = self.values * self.powers[at, None]
            yield (self.before[:, at, None] + put + self.after[:, at, None] * np.uint64(FACTOR)).reshape(words, -1)
            at = slice(start, min(start + step, self.length))
            beyond = self.after[:, at.start + 1:at.stop + 1]
            yield (self.before[:, at, None] + put[:at.stop - start] + beyond[:, :, None]).reshape(words, -1)
            yield self.before[:, at] + beyond * np.uint64(UNDO)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes one word the other; time follows their length."""
    short, long = sorted((a, b), key=len)
    if short == long or len(long) - len(short) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, near): all pairs of the distinct ``word`` values exactly one inserted, deleted or replaced letter apart.

    Every pair is listed in both directions.
    """
    @F.pandas_udf("long")
    def reduced(column: pd.Series) -> pd.Series:
        numbers = np.zeros(len(column), "i8")
        for places, letters in by_length(column):
            numbers[places] = ReducedWords(letters, symbols).numbers()
        return pd.Series(numbers)

    @F.pandas_udf("boolean")
    def are_near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(list(map(one_edit, a, b)), dtype="bool")

    def list_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, letters in by_length(batch["word"]):
                words = ReducedWords(letters, symbols)
                for near in words.neighbours():
                    row, column = np.nonzero(may_hold(known.value, near.view("i8")))
                    yield pd.DataFrame({"reduced": words.numbers()[row], "neighbour": near[row, column].view("i8")}).drop_duplicates()

    vocabulary = stage(words.select("word", reduced("word").alias("reduced")), "reduced-words")
    one_each = vocabulary.groupBy("reduced").agg(F.min("word").alias("word"))
    known = key_bitmap(vocabulary.select(F.col("reduced").alias("key")))
    listed = one_each.mapInPandas(list_neighbours, "reduced long, neighbour long").distinct()
    met = stage(listed.join(one_each.select(F.col("reduced").alias("neighbour")), "neighbour"), "reduced-neighbours")
    other = vocabulary.select(F.col("word").alias("near"), F.col("reduced").alias("neighbour"))
    return met.join(vocabulary, "reduced").join(other, "neighbour") \
        .filter(are_near("word", "near")).select("word", "near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """Add ``root`` to ``forms`` (word, form): where form after form ends, the word itself if it has none.

    Each round looks up twice as far ahead.
    """
    roots = stage(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stage(roots.join(ahead, "root").select("word", "root", "next"), "word-roots")
        roots = further.select("word", F.col("next").alias("root"))
        if further.filter("root != next").isEmpty():
            return forms.join(roots, "word")


def group_variants(counts: DataFrame, times: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """Give each word of ``counts`` (word, n) the common word that it is a variant of.

    Adds n_near, the number of words one edit away, and form, the most frequent of them (ties: the
    first in code-point order) if it occurs at least ``times`` as often, with its count form_n; root
    is where forms lead in the end.  No words, no rows.
    """
    counts = stage(counts.select("word", "n"), "word-counts")
    near = near_words(counts, symbols).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    enough = -F.col("best.minus_n") >= times * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.minus_n")).alias("form_n"))
    return follow_forms(stage(forms, "word-forms"))


def misspell(every: int) -> Callable[[str | None, str], str]:
    """Drop one letter of a word in one of ``every`` documents, the same on each run."""
    def spell(doc: str | None, word: str) -> str:
        chance = zlib.crc32(f"{doc or ''}:{word}".encode())
        at = chance % len(word)
        return word if chance % every else word[:at] + word[at + 1:]
    return spell


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of at least five letters that occur three times or more, with the words they are variants of.

    Misspellings are made by dropping a letter from one word in 97.
    """
    bound_batches(spark)
    counts = count_words(corpus_table(spark, folder, "documents"), misspell(97))
    words = counts.filter((F.length("word") >= 5) & (F.col("n") >= 3))
    return group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
