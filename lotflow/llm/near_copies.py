"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: its runs of five words, each with the number of
times it occurs. Every unit of weight is a region at which hashed darts are
thrown, at random times and each at one of the signature's coordinates. The
earliest dart per coordinate is kept. Two documents keep the same dart with a
probability equal to their weighted Jaccard similarity, and a long document
needs hardly more darts than a short one.

Documents that agree in a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.components import components
from lotflow.llm.store import sliced, staged
from lotflow.llm.words import grouped, mixed, windows, word_hashes

WORDS, BANDS, ROWS = 5, 25, 5
#: 64-bit columns that hold a set's parities.
_PARITIES = [f"parity{k}" for k in range(8)]
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def regions(words: np.ndarray) -> np.ndarray:
    """One 64-bit number per unit of weight: the k-th occurrence of a run of words has its own.

    Texts of one to four words have one run, of all their words.
    """
    runs = np.sort(windows(words, min(WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)
    starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.empty(0, np.int64)
    nth = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    return mixed(runs + nth.astype(np.uint64) * _GOLD)


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``size`` 32-bit numbers per set of regions; every set needs at least one region."""
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    weights = np.array([len(s) for s in sets], np.float64)
    limits = size * (np.log(size) + 2) / np.maximum(weights, 1)  # by then a coordinate is empty once in about 1000
    todo = np.flatnonzero(weights)
    while len(todo):
        region = np.concatenate([sets[k] for k in todo])
        owner = np.repeat(todo, weights[todo].astype(np.int64))
        time, turn = np.zeros(len(region)), 0
        while len(region):
            turn += 1
            dart = mixed(region + np.uint64(turn * int(_GOLD) & (1 << 64) - 1))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            on = time <= limits[owner]
            region, owner, time, dart = region[on], owner[on], time[on], mixed(dart[on])
            place = (dart >> np.uint64(32)) % np.uint64(size)
            # Positive floats sort like their bits, so the least number is the earliest dart.
            entry = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart & np.uint64(0xFFFFFFFF)
            np.minimum.at(out.reshape(-1), owner * size + place.astype(np.int64), entry)
        todo = todo[(out[todo] == np.iinfo(np.uint64).max).any(1)]
        limits[todo] *= 2
    return (out & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; equal only in the same band."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * _GOLD + parts[:, :, row] + np.uint64(1))
    return keys.view(np.int64)


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted lists of regions."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 512 bits per set of regions, as 8 integers: whether an odd number of regions falls on each bit.

    The rows of two sets differ in at most as many bits as there are regions in only one of them.
    """
    bits = 64 * len(_PARITIES)
    odd = [np.bincount(s % np.uint32(bits), minlength=bits) & 1 for s in sets]
    return np.packbits(np.array(odd, np.uint8).reshape(-1, bits), axis=1).view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit digest of the text, band keys and regions of each document."""

    def run(batches):
        for batch in sliced(batches):
            at = 0
            for group in grouped(batch.column("text").to_pylist()):
                words, ends = word_hashes(group)
                sets = [regions(w) for w in np.split(words, ends[:-1])]
                keys = band_keys(signatures(sets))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(group)),
                    pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in group], pa.binary()),
                    pa.array([k if len(s) else [] for k, s in zip(keys, sets, strict=True)], pa.list_(pa.int64())),
                    # 32 bits tell a document's regions apart; equal ones are dropped.
                    pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets], pa.binary()),
                ], names=["doc_id", "digest", "bands", "regions"])
                at += len(group)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, digest binary, bands array<long>, regions binary")


def _close(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose similarity is at least ``least``."""

    def compare(batches):
        for batch in batches:
            good = [similarity(x, y) >= least for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with_x = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("regions").alias("x")), "a")
    with_y = with_x.join(sets.select(F.col("doc_id").alias("b"), F.col("regions").alias("y")), "b")
    # Sizes alone rule out many pairs.
    able = F.least(F.length("x"), F.length("y")) >= least * F.greatest(F.length("x"), F.length("y"))
    return with_y.filter(able).select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _sizes(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Size and parities of each member's set, and the greatest size that a partner among the members can have.

    Regions that no other member has are in no common part. What is left, and
    both sizes, bound the similarity.
    """

    def with_parities(batches):
        for batch in batches:
            found = parities([np.frombuffer(r, np.uint32) for r in batch.column("regions").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], names=[*batch.schema.names, *_PARITIES])

    def single(batches):
        for batch in batches:
            values = [np.frombuffer(r, np.int32) for r in batch.column("regions").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.int32()))], names=["doc_id", "regions"])

    own = sets.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", "regions")
    own = staged(own.mapInArrow(with_parities, "doc_id long, regions binary, " + ", ".join(f"{p} long" for p in _PARITIES)), "sets_apart")
    each = own.select("doc_id", "regions").mapInArrow(single, "doc_id long, regions array<int>").select("doc_id", F.explode("regions").alias("region"))
    alone = each.groupBy("region").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    size = F.length("regions") / 4
    common = size - F.coalesce("alone", F.lit(0))
    return own.join(alone, "doc_id", "left").select("doc_id", size.alias("size"), (common * (1 + least) / least - size).alias("most"), *_PARITIES)


def _pairs_apart(tops: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All pairs that share a band, lie in different components and can be similar by their sizes and parities."""
    many = tops.select("band", "top").distinct().groupBy("band").count().filter("count > 1").select("band")
    apart = staged(tops.join(many, "band"), "members_apart")
    step = lambda size: F.floor(F.log(size) / float(np.log(1.03)))
    rows = staged(apart.join(_sizes(apart, sets, least), "doc_id").filter(F.col("most") >= F.col("size") * least), "members_able")
    steps = F.explode(F.sequence(step(F.col("size") * least), step(F.least("most", F.col("size") / least))))
    side = lambda of: [F.col(c).alias(f"{of}_{c}") for c in ("top", "doc_id", "size", "most", *_PARITIES)]
    left, right = rows.select("band", *side("a"), steps.alias("step")), rows.select("band", *side("b"), step(F.col("size")).alias("step"))
    able = (F.col("a_top") < F.col("b_top")) & (F.col("a_size") <= F.col("b_most") + 1e-6) & (F.col("b_size") <= F.col("a_most") + 1e-6)
    differ = sum((F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in _PARITIES), F.lit(0))
    able &= differ <= (F.col("a_size") + F.col("b_size")) * (1 - least) / (1 + least) + 1e-6
    return left.join(right, ["band", "step"]).filter(able).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def near_copies(docs: DataFrame, least: float = 0.8, stars: int = 3) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text); class_id is the smallest doc_id of its class.

    A class holds documents with equal texts and those linked, directly or
    through others, by a similarity of at least ``least``. Null texts count as
    empty; texts without words are copies only of equal ones. Rows that share
    a doc_id share its class only through their texts. Rows without doc_id
    link nothing and have the class of an equal text, or null.

    Documents that share a band are first compared with one of them, in
    ``stars`` rounds with others each time. What is then still apart within a
    band is compared in full, but for pairs that exact bounds rule out, so no
    link between candidates is missed, and a band full of copies needs
    only a few comparisons for each of them.
    """
    signed = staged(_signed(docs), "signatures")
    least_row = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "bands"))
    texts = staged(signed.groupBy("digest").agg(least_row.alias("t")).select("digest", "t.doc_id", "t.bands"), "distinct_texts")
    held = texts.filter("doc_id is not null").select("doc_id", F.explode("bands").alias("band"))
    shared = staged(held.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band"), "shared_bands")
    members = staged(held.join(shared, "band"), "band_members")
    near = staged(members.select("doc_id").distinct(), "candidates")
    sets = staged(signed.join(near, "doc_id").join(texts.select("digest", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["doc_id"]).select("doc_id", "regions"), "candidate_sets")

    links, parents = None, None
    for turn in range(stars + 1):
        now = members.withColumn("top", F.col("doc_id"))
        if parents is not None:
            top = parents.select(F.col("id").alias("_id"), "parent")
            now = members.join(top, F.col("doc_id") == F.col("_id"), "left").select("band", "doc_id", F.coalesce("parent", "doc_id").alias("top"))
        now = staged(now, "band_tops")
        if turn < stars:
            order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", "band", F.lit(turn))
            centre = staged(now.groupBy("band").agg(F.min(F.struct(order.alias("o"), "doc_id", "top")).alias("c")).select("band", F.col("c.doc_id").alias("a"), F.col("c.top").alias("a_top")), "centres")
            pairs = now.join(centre, "band").filter("top <> a_top").select("a", F.col("doc_id").alias("b"))
        else:
            pairs = _pairs_apart(now, sets, least)
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        found = _close(pairs, sets, least)
        links = staged(found if links is None else links.union(found), "near_links")
        parents = components(links)

    top = parents.select(F.col("id").alias("doc_id"), "parent")
    classes = staged(texts.select("digest", "doc_id").join(top, "doc_id", "left").select("digest", F.coalesce("parent", "doc_id").alias("class_id")), "classes")
    return signed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each row of ``documents`` belongs to."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
