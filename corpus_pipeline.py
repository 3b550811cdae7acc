"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes what the one before it kept, stored as Parquet, and returns
the documents it keeps; the last returns them encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, jaccard, mixing, quality, repeats
from tallyhouse.llm.words import corpus_table, text_of
from tallyhouse.sources.tables import stage


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.judge(docs).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 5-word shingles, similarity 0.8 or more."""
    return jaccard.keep_one(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that also stand elsewhere out of every text; a text with nothing left goes.

    A cut can fall inside a character; what is left of it becomes U+FFFD.
    """
    cut = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    rest = [text.alias("text") if c == "text" else F.length(text).cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars"
            else F.col("row")[c].alias(c) for c in docs.columns]
    return cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))).select(*rest)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents to its target share."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document: its columns but the text, with n_tokens and ids."""
    definition = bpe.read_tokenizer()
    rest = [F.col(c) for c in docs.columns if c not in ("text", "n_tokens", "ids")]
    texts = docs.select(F.struct(*rest).alias("row"), text_of().alias("text"))
    return bpe.encode_texts(texts, definition).select("row.*", "n_tokens", "ids")


STAGES = [
    ("quality rules", drop_unfit),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
