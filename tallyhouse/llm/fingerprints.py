"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is cut, so cuts
move along with the text around them and an insertion changes only the
chunks it touches.  Cutting is normalised: a strict condition up to the
typical chunk length and a loose one beyond keep lengths close together.
A fingerprint is the set of (chunk digest, chunk length); the share of a
text's length whose chunks another text also has measures containment.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import Substrings
from tallyhouse.llm.words import corpus_table, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST, TYPICAL, LONGEST = 8, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 4
PART_BYTES = 24 << 20


class Chunker:
    """Cuts texts into chunks and digests them."""

    def __init__(self, seed: int = 7):
        self.gear = np.random.default_rng(seed).integers(0, 1 << 32, 256, dtype="u4")
        self.substrings = Substrings()

    def cuts(self, data: np.ndarray) -> list[int]:
        """Where chunks end."""
        rolling = self.gear[data]
        for step in (1, 2, 4, 8, 16):
            older = rolling[:-step] << np.uint32(step)
            rolling = rolling.copy()
            rolling[step:] += older
        loose = np.flatnonzero(rolling < (1 << 32 - LOOSE_BITS)) + 1
        strict = (loose[rolling[loose - 1] < (1 << 32 - STRICT_BITS)]).tolist()
        loose, start, ends, n = loose.tolist(), 0, [], len(data)
        while n - start > SHORTEST:
            k = bisect_left(strict, start + SHORTEST)
            if k < len(strict) and strict[k] < start + TYPICAL:
                start = strict[k]
            else:
                k = bisect_left(loose, start + TYPICAL)
                start = min(loose[k] if k < len(loose) else n, start + LONGEST, n)
            ends.append(start)
        return ends if ends and ends[-1] == n else [*ends, n]

    def fingerprint(self, text: str) -> np.ndarray:
        """Sorted distinct (digest << 8 | length) of the text's chunks."""
        data = np.frombuffer(text.encode(), "u1")
        if not len(data):
            return np.zeros(0, "u8")
        ends = np.array(self.cuts(data))
        starts = np.concatenate([[0], ends[:-1]])
        digests = self.substrings.hashes(data, starts, ends) >> np.uint64(32)
        return np.unique(digests << np.uint64(8) | (ends - starts).astype("u8"))


def written(fingerprint: np.ndarray) -> str:
    """Five bytes a chunk, in base 64."""
    return base64.b64encode(fingerprint.astype("<u8").view("u1").reshape(-1, 8)[:, :5].tobytes()).decode()


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """The share of ``part``'s length that ``whole`` has too; two empty texts are alike."""
    if not len(part):
        return float(not len(whole))
    lengths = lambda chunks: int((chunks & np.uint64(0xFF)).sum())
    return lengths(np.intersect1d(part, whole, assume_unique=True)) / lengths(part)


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents (doc_id, text) into sorted runs, each ending with the first of the next run.

    Returns (run, ahead, doc_id, text), sorted within partitions; ``ahead`` marks the rows that
    only follow the last of their run.  The last run is followed by the first document of all.
    Runs start at quantiles of the key, so only one number per run reaches the driver.
    """
    first = -(1 << 63)
    keyed = docs.select("doc_id", text_of().alias("text"), F.coalesce("doc_id", F.lit(first)).alias("key"))
    total, least = keyed.agg(F.sum(F.octet_length("text")), F.min("key")).first()
    runs = (total or 0) // PART_BYTES + 1
    shares = [k / runs for k in range(1, runs)]
    found = keyed.agg(F.percentile_approx("key", F.array(*map(F.lit, shares)), 100 * runs)).first()[0] if shares else []
    starts = np.array(sorted({least, *found}) if least is not None else [first], "i8")

    @F.pandas_udf("array<struct<run:int,ahead:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        run = np.searchsorted(starts, keys, side="right") - 1
        opens = starts[run] == keys
        return pd.Series([[(r, False), ((r - 1) % len(starts), True)] if o else [(r, False)]
                          for r, o in zip(run.tolist(), opens.tolist())])

    return keyed.select("doc_id", "key", "text", F.explode(places("key")).alias("place")) \
        .select("place.*", "key", "doc_id", "text", F.xxhash64("text").alias("tie")) \
        .repartition(len(starts), "run").sortWithinPartitions("run", "ahead", "key", "tie") \
        .select("run", "ahead", "doc_id", "text")


def fingerprint_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint every document, its edited text, and compare it with both that and the next document."""
    chunker, last, rows = Chunker(), None, []
    names = [part.split()[0] for part in FINGERPRINTS.split(", ")]
    for batch in batches:
        for run, ahead, doc_id, text in batch.itertuples(index=False):
            own = chunker.fingerprint(text)
            if last and last[0] == run:
                _, key, before, known = last
                kept = len(before) - len(before) // 4
                edited = before[:kept] + text[:len(before) - kept]
                changed = chunker.fingerprint(edited)
                rows.append((key, len(before), hashlib.sha256(edited.encode()).hexdigest(), written(known), written(changed),
                             containment(known, changed), containment(known, own)))
            last = None if ahead else (run, doc_id, text, own)
        yield pd.DataFrame(rows, columns=names)
        rows = []


FINGERPRINTS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold against an edit and against an unrelated text.

    The edit replaces a document's last quarter by the beginning of the next document by id.
    A NULL text is empty; a NULL id comes first; rows with equal ids follow one another by hash.
    """
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_next(docs).mapInPandas(fingerprint_rows, FINGERPRINTS)
