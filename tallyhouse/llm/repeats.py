"""Removing passages that occur more than once, exactly to the byte.

Every stretch of ``length`` bytes that also starts elsewhere goes.  Suffix
arrays find them, but only where there is something to find:

* Winnowing picks anchors: every stretch belongs to the short substring with
  the lowest hash inside it, so equal stretches belong to equal anchors.
  Stretches of anchors met once in the corpus are ruled out.
* Equal surroundings of an anchor are repeats as a whole.  They are told by
  their hashes, and only one of them is compared with the anchor's others.
* The different surroundings of an anchor are dealt to the same shard, so equal
  stretches meet whatever documents they come from.  A shard's suffix array
  is built by Larsson-Sadakane refinement, its common prefixes by Kasai's
  method, and runs of suffixes sharing ``length`` bytes are the repeats.
* An anchor with too many different surroundings for a suffix array, as at the
  edge of a passage that very many documents share, has its stretches compared
  by their hashes where they lie.  Only beyond what one task should hold are
  they dealt out one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bitmaps import possible
from tallyhouse.llm.hashing import Substrings
from tallyhouse.llm.words import bound_batches, corpus_table, text_of
from tallyhouse.sources.tables import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200
ANCHOR = 64
# Anchors are gathered up to this size.
SHARD_BYTES = 1 << 18
# So many surroundings of 200-byte stretches are about a megabyte; an anchor with more gets no suffix array.
SORTED = 3000
# An anchor with more different surroundings is not gathered; theirs are some 17 MB, the hashes of their stretches 55 MB.
CROWD = 50_000
# Surroundings hashed at once.
BLOCK = 1000
SPANS = "text_key long, start int, end int"


def anchors(data: np.ndarray, substrings: Substrings, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of anchors and the surroundings that hold their stretches of ``length`` bytes.

    A stretch belongs to the substring with the lowest hash in it, the last one of equals.  Every
    stretch of ``data`` is in exactly one of the surroundings.
    """
    if len(data) < length:
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = substrings.hashes(data, starts, starts + ANCHOR)

    def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
        step = 1
        while 2 * step <= width:
            values = best(values[:-step], values[step:])
            step *= 2
        return best(values[:len(values) - width + step], values[width - step:]) if width > step else values

    width = length - ANCHOR + 1
    lowest = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, "u8")
    chosen = np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)
    first = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    if len(chosen) > len(first):
        # Among equal hashes the owner also changes where another one comes into reach.
        first = np.union1d(first, np.clip(chosen - width + 1, 0, len(lowest) - 1))
        values, rank = np.unique(hashes[chosen], return_inverse=True)
        places = np.sort(rank * len(data) + chosen)
        reach = np.searchsorted(values, lowest[first]) * len(data) + first + width - 1
        owner = places[np.searchsorted(places, reach, "right") - 1]
        first = first[np.concatenate([[True], owner[1:] != owner[:-1]])]
    return lowest[first], first, np.append(first[1:], len(lowest)) - 1 + length


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each suffix's place, for fewer than 2**21 - 2 bytes.

    Larsson-Sadakane: groups of suffixes equal so far are sorted by the ranks of what follows; two
    ranks fit beside the group's own, which triples the bytes compared.  Suffixes alone in their
    group are done.
    """
    n = len(data)
    words = eight_bytes(data).byteswap()
    order = np.argsort(words)
    key, rank, active, known = words[order], np.empty(n + 1, "i8"), np.arange(n), 8
    rank[n] = -1
    while True:
        opens = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(opens)
        sizes = np.diff(np.append(first, len(key)))
        rank[order[active]] = np.repeat(active[first], sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            break
        members = order[active]
        key = rank[members]
        for ahead in (known, 2 * known):
            key = key * (n + 1) + rank[np.minimum(members + ahead, n)] + 1
        sort = np.argsort(key)
        order[active], key = members[sort], key[sort]
        known *= 3
    places = np.empty(n, "i8")
    places[order] = np.arange(n)
    return order, places


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one little-endian number, zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, "u1")])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]).view("<u8").ravel()


def common_prefixes(data: np.ndarray, order: np.ndarray, places: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, up to ``most``.

    Kasai's method: the next suffix of the text shares at most one byte less.  The text is cut
    into lanes that walk side by side, eight bytes a step.
    """
    n = len(data)
    words, shared = np.append(eight_bytes(data), np.uint64(0)), np.zeros(n, "i8")
    at = np.arange(0, n, lane)
    ends, have = np.minimum(at + lane, n), np.zeros(len(at), "i8")
    before = np.concatenate([[n], order[:-1]])[places]
    while len(at):
        other = before[at]
        differ = words[np.minimum(at + have, n)] ^ words[np.minimum(other + have, n)]
        lowest = (differ & (~differ + np.uint64(1))).astype("f8")
        equal = np.where(differ == 0, 8, (np.frexp(lowest)[1] - 1) // 8)
        have = np.minimum(have + equal, np.minimum(n - np.maximum(at, other), most))
        done = (equal < 8) | (have >= np.minimum(n - np.maximum(at, other), most))
        shared[places[at[done]]] = have[done]
        have = np.where(done, np.maximum(have - 1, 0), have)
        at = at + done
        left = at < ends
        at, ends, have = at[left], ends[left], have[left]
    return shared


class Shard:
    """Different surroundings of anchors, their suffix array, and what repeats among them."""

    def __init__(self, surroundings: dict[bytes, tuple[int, int]], length: int):
        self.places, self.length = list(surroundings.values()), length
        self.data = np.frombuffer(b"".join(surroundings), "u1")
        sizes = np.array(list(map(len, surroundings)))
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.repeat(self.starts[1:], sizes) - np.arange(len(self.data)) >= length
        order, ranks = suffix_array(self.data)
        runs = np.flatnonzero(common_prefixes(self.data, order, ranks, length) < length)
        held = inside[order]
        together = np.add.reduceat(held.astype("i8"), runs)
        repeated = np.repeat(together > 1, np.diff(np.append(runs, len(self.data)))) & held
        self.repeated = np.zeros(len(self.data), bool)
        self.repeated[order[repeated]] = True

    def spans(self) -> Iterator[tuple[int, int, int]]:
        return covered(np.flatnonzero(self.repeated), self.starts, self.places, self.length)


def covered(at: np.ndarray, starts: np.ndarray, places: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """(text_key, start, end) of the bytes in the stretches that begin ``at``, in surroundings that begin at ``starts``."""
    if not len(at):
        return
    owner = np.searchsorted(starts, at, side="right") - 1
    breaks = np.flatnonzero((np.diff(at) > length) | (np.diff(owner) > 0))
    for first, last in zip(np.concatenate([[0], breaks + 1]).tolist(), np.append(breaks, len(at) - 1).tolist()):
        k = owner[first]
        key, place = places[k]
        yield key, place + int(at[first] - starts[k]), place + int(at[last] - starts[k]) + length


def crowd_spans(surroundings: dict[bytes, tuple[int, int]], length: int, substrings: Substrings) -> Iterator[tuple[int, int, int]]:
    """What ``Shard`` finds, from the hashes of all stretches, for surroundings too many for a suffix array."""
    texts, places, blocks = list(surroundings), list(surroundings.values()), []
    for first in range(0, len(texts), BLOCK):
        sizes = np.array(list(map(len, texts[first:first + BLOCK])))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.flatnonzero(np.repeat(starts[1:], sizes) - np.arange(starts[-1]) >= length)
        data = np.frombuffer(b"".join(texts[first:first + BLOCK]), "u1")
        blocks.append((at, starts, places[first:first + BLOCK], substrings.hashes(data, at, at + length)))
    hashes = np.sort(np.concatenate([block[3] for block in blocks]))
    again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    for at, starts, own, found in blocks:
        yield from covered(at[np.isin(found, again)], starts, own, length)


def find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings, known = Substrings(), set()
        for batch in batches:
            found = []
            for key, text in zip(batch["text_key"], batch["text"]):
                if key not in known:
                    known.add(key)
                    hashes, starts, ends = anchors(np.frombuffer(text.encode(), "u1"), substrings, length)
                    contents = substrings.hashes(np.frombuffer(text.encode(), "u1"), starts, ends)
                    found.append((hashes.view("i8"), contents.view("i8"), np.full(len(hashes), key), starts, ends))
            if found:
                yield pd.DataFrame(dict(zip(("anchor", "content", "text_key", "start", "end"), map(np.concatenate, zip(*found)))))
    return find


def first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows whose text this task has not met before."""
    known = set()
    for batch in batches:
        new = batch.drop_duplicates("text_key")
        new = new[[key not in known for key in new["text_key"]]]
        known.update(new["text_key"])
        if len(new):
            yield new


def cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in first_copies(batches):
        data = [text[start:end] for text, starts, ends in zip(map(str.encode, batch["text"]), batch["start"], batch["end"])
                for start, end in zip(starts.tolist(), ends.tolist())]
        yield pd.DataFrame({"anchor": np.concatenate(batch["anchor"].tolist()), "text_key": np.repeat(batch["text_key"].to_numpy(), batch["start"].map(len)),
                            "start": np.concatenate(batch["start"].tolist()), "data": data})


def hash_stretches(length: int):
    """(stretch, text_key, start): the hash of every stretch in the surroundings."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings = Substrings()
        for batch in first_copies(batches):
            for key, text, starts, ends in zip(batch["text_key"], batch["text"], batch["start"], batch["end"]):
                at = np.concatenate([np.arange(start, end - length + 1) for start, end in zip(starts.tolist(), ends.tolist())])
                hashes = substrings.hashes(np.frombuffer(text.encode(), "u1"), at, at + length)
                yield pd.DataFrame({"stretch": hashes.view("i8"), "text_key": key, "start": at})
    return find


def find_repeats(length: int):
    """Spans of repeated bytes, from surroundings sorted by anchor; an anchor's are all in one task."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, substrings = {}, 0, Substrings()
        rows = (row for batch in batches for row in batch[["anchor", "text_key", "start", "data"]].itertuples(index=False, name=None))
        for _, members in groupby(rows, key=itemgetter(0)):
            own = {bytes(data): (key, start) for _, key, start, data in members}
            if len(own) > SORTED:
                yield pd.DataFrame(list(crowd_spans(own, length, substrings)), columns=["text_key", "start", "end"])
                continue
            held |= own
            size += sum(map(len, own))
            if size > SHARD_BYTES:
                yield pd.DataFrame(list(Shard(held, length).spans()), columns=["text_key", "start", "end"])
                held, size = {}, 0
        if held:
            yield pd.DataFrame(list(Shard(held, length).spans()), columns=["text_key", "start", "end"])
    return find


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, spans): for distinct texts, where they hold bytes of repeated stretches."""
    found = stage(texts.mapInPandas(find_anchors(length), "anchor long, content long, text_key long, start int, end int"), "anchors")
    place = F.xxhash64("text_key", "start")
    low, high = F.min(place).alias("low"), F.max(place).alias("high")
    # What is joined is stored first, so that adaptive execution can split the places of a frequent anchor.
    twice = stage(found.groupBy("anchor").agg(low, high, (F.min("content") != F.max("content")).alias("varied")) \
        .filter("low != high").drop("low", "high"), "anchors-met-twice")
    met = stage(found.filter(possible(twice.select(F.col("anchor").alias("key")))("anchor")).join(twice, "anchor"), "anchor-places")
    varied = met.filter("varied")
    kinds = stage(varied.groupBy("anchor", "content").agg(
        low, high, *(F.min_by(c, place).alias(c) for c in ("text_key", "start", "end"))), "surroundings")
    crowds = stage(kinds.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    copied = varied.join(kinds.filter("low != high").select("anchor", "content"), ["anchor", "content"], "left_semi")

    def with_text(chosen: DataFrame) -> DataFrame:
        places = stage(chosen.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("places")), "chosen-places")
        near = texts.filter(possible(places.select(F.col("text_key").alias("key")))("text_key"))
        return near.join(places, "text_key").select("text_key", "text", "places.anchor", "places.start", "places.end")

    gathered = with_text(kinds.join(crowds, "anchor", "left_anti")).mapInPandas(cut_surroundings, "anchor long, text_key long, start int, data binary") \
        .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(find_repeats(length), SPANS)
    stretches = stage(with_text(kinds.join(crowds, "anchor", "left_semi")).mapInPandas(hash_stretches(length), "stretch long, text_key long, start int"), "stretches")
    again = stage(stretches.groupBy("stretch").agg(low, high).filter("low != high").select("stretch"), "repeated-stretches")
    dealt = stretches.join(again, "stretch", "left_semi").select("text_key", "start", (F.col("start") + length).alias("end"))
    spans = gathered.unionByName(dealt)
    for equal in (met.filter("not varied"), copied):
        spans = spans.unionByName(equal.select("text_key", "start", "end"))
    return stage(spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one, in order."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > reach[:-1]
    return starts[np.append(True, apart)], reach[np.append(apart, True)]


def without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, low, high in zip(texts, starts, ends):
        data = text.encode()
        if len(low):
            low, high = joined_spans(low, high)
            kept = b"".join(data[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(data)]))
            rows.append((int((high - low).sum()), len(low), kept))
        else:
            rows.append((0, 0, data))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, *, text: str = "text") -> DataFrame:
    """Cut every byte covered by a stretch of ``length`` bytes that also starts elsewhere in the corpus.

    Returns row (the input row as a struct), n_bytes, n_removed, n_spans and kept, the bytes left.
    Texts that occur twice vanish whole if they are that long; a NULL text is empty; an empty table
    gives no rows.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), text_of(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    texts = rows.select("text_key", "text")
    whole = rows.select("text_key", F.octet_length("text").alias("end")).filter(F.col("end") >= length) \
        .groupBy("text_key", "end").count().filter("count > 1") \
        .select("text_key", F.array(F.struct(F.lit(0).alias("start"), F.col("end"))).alias("spans"))
    parts = repeated_spans(texts, length).join(whole, "text_key", "left_anti")
    spans = stage(parts.unionByName(whole), "repeated-spans")
    touched = possible(spans.select(F.col("text_key").alias("key")))("text_key")
    marked = rows.withColumn("touched", touched)
    cut = F.pandas_udf(without_spans, "n_removed long, n_spans long, kept binary")
    none = F.array().cast(spans.schema["spans"].dataType)
    joined = marked.filter("touched").join(spans, "text_key", "left").select("row", "text", F.coalesce("spans", none).alias("spans"))
    untouched = marked.filter("not touched").select("row", "text", none.alias("spans"))
    return joined.unionByName(untouched).select("row", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans.start", "spans.end").alias("_cut")) \
        .select("row", "n_bytes", "_cut.*")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats stretches of 200 bytes found elsewhere, and a digest of the rest."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
