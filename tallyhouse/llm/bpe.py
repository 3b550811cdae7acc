"""Byte-pair encoding and decoding through a table of distinct words.

Most of a corpus is the same words over and over, and byte-pair merges never
cross a word, so distinct words are encoded once and their ids put back
wherever they stand.  Spark splits and counts the words of all documents; the
most frequent ones, up to a fixed number, are encoded into a table that every
task holds.  The words beyond it, most of which occur only once in a corpus,
are encoded once in each task that meets them.  Documents are never shuffled.

Decoding joins ids with the vocabulary's table of pieces, whose size is the
vocabulary's.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as byte-level pre-tokenizers see it.  A word here is a run of
# other characters with the white space before it; no merge crosses its ends.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
TABLE_WORDS = 1 << 17
LONGEST_TABLE_WORD = 64
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON: a file's, or the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        definition = f.read()
    settings = json.loads(definition)
    if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["normalizer"] \
            or any(re.search(r"\s", t["content"]) for t in settings["added_tokens"]):
        raise ValueError("words can be encoded on their own only for byte-level vocabularies without a normalizer")
    return definition


def piece_table(definition: str) -> list[bytes]:
    """The bytes each id stands for.  Vocabulary files spell bytes as printable characters:
    printable ones as themselves, the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    settings = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in settings["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers, back to back."""
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n) for the most frequent words of this task's texts."""
    split, counted = re.compile(WORD).findall, Counter()

    def heaviest() -> pd.DataFrame:
        top = [(w, n) for w, n in counted.items() if n > 1 and len(w) <= LONGEST_TABLE_WORD]
        top.sort(key=lambda entry: (-entry[1], entry[0]))
        return pd.DataFrame(top[:TABLE_WORDS], columns=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counted.update(split(text))
        if len(counted) > 400_000:
            yield heaviest()
            counted.clear()
    yield heaviest()


def word_table(texts: DataFrame, definition: str) -> dict[str, bytes]:
    """The ids of the ``TABLE_WORDS`` most frequent words of all ``texts``."""
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": encode_words(tokenizer, batch["word"].tolist())})

    counts = texts.select("text").mapInPandas(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).select("word")
    rows = top.mapInPandas(encoded, "word string, ids binary").toPandas()
    return dict(zip(rows["word"], map(bytes, rows["ids"])))


def encode_texts(texts: DataFrame, definition: str) -> DataFrame:
    """Encode the column ``text``, which must not be NULL: every other column, with n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers, back to back.
    """
    shared = texts.sparkSession.sparkContext.broadcast((definition, word_table(texts, definition)))

    @F.pandas_udf("n_tokens long, ids binary")
    def encoded(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        definition, table = shared.value
        tokenizer, split, rare = load_tokenizer(definition), re.compile(WORD).findall, {}
        for column in columns:
            ids = []
            for text in column:
                words = split(text)
                fresh = [w for w in set(words) if w not in table and w not in rare]
                rare.update(zip(fresh, encode_words(tokenizer, fresh)))
                ids.append(b"".join([table.get(w) or rare[w] for w in words]))
                if len(rare) > 100_000:
                    rare.clear()
            yield pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "ids": ids})

    rest = [c for c in texts.columns if c != "text"]
    return texts.select(*rest, encoded("text").alias("_coded")).select(*rest, "_coded.*")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(piece_table(definition))

    @F.pandas_udf("string")
    def decoded(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = shared.value.__getitem__
        for column in columns:
            yield pd.Series([b"".join(map(piece, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                             for ids in column], dtype="object")

    return encoded.withColumn("decoded", decoded("ids"))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    definition = read_tokenizer(tokenizer)
    docs = corpus_table(spark, folder, "documents").select(F.struct("doc_id").alias("row"), text_of().alias("text"))
    return decode_ids(encode_texts(docs, definition), definition).select(
        "row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
