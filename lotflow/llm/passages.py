"""Removing passages of words that an earlier document already has.

A suffix tree over the words of all documents shows every repeat: the suffixes
below an inner node share the words on the way to it. The tree is built in parts
that fit into a task's memory, each for the suffixes with certain first words:

1. The suffixes of each first word are counted. Rare first words share a part; frequent ones are split by longer prefixes, the longer the more parts they need.
2. Every suffix goes to the part of its prefix. Nodes above ``WINDOW`` words are too shallow to matter, and below them nothing new is covered, so the tree is cut at that depth: a suffix travels as a label of its first ``WINDOW`` words.
3. Sorted labels give the nodes. All suffixes of a node but those of its smallest document begin a repeated window; neighbouring windows join to maximal repeats.

Tasks settle repeats within their own documents first, so that a passage which
many documents share reaches its part once per task, not once per document.
Labels have 64 bits and only meet within a part, which keeps false matches
unlikely even for trillions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.words import grouped, mixed, word_hashes

WINDOW = 13
#: Most and least suffixes per part of the tree; classes of first words that are counted; bytes of text whose suffixes are sent together; words per task when cutting.
_PART, _SMALL_PART, _CLASSES, _SENT, _CUT = 4_000_000, 1_000, 1 << 16, 6 << 20, 3_000_000
_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: A first word that needs more than so many parts is split by prefixes of so many words.
_PREFIXES = ((1, 2), (30, 4), (1000, 8))


def _label(words: np.ndarray) -> dict[int, np.ndarray]:
    """For each place of ``words`` (hashes) labels of its next 1, 2, 4, 8 and ``WINDOW`` words."""
    out, known = {1: mixed(words)}, 1
    while known < WINDOW:
        step, now = min(known, WINDOW - known), out[known]
        known += step
        out[known] = mixed(now[:-step] * _GOLD + now[step:]) if len(now) > step else np.empty(0, np.uint64)
    return out


def _suffixes(texts: list[str | None]) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Labels of all suffixes with ``WINDOW`` words or more, their texts and first words, and the words of each text."""
    words, ends = word_hashes(texts)
    sizes = np.diff(np.append(0, ends))
    owner = np.repeat(np.arange(len(texts)), sizes)
    labels = _label(words)
    full = np.flatnonzero(owner[: len(labels[WINDOW])] == owner[WINDOW - 1 :]) if len(labels[WINDOW]) else np.empty(0, np.int64)
    place = full - (ends - sizes)[owner[full]]
    return {k: v[full] for k, v in labels.items()}, owner[full], place, sizes


def _count_first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_CLASSES, np.int64)
    for batch in batches:
        for texts in grouped(batch["text"].to_pylist()):
            words, _ = word_hashes(texts)
            total += np.bincount((mixed(words) % np.uint64(_CLASSES)).astype(np.int64), minlength=_CLASSES)
    known = np.flatnonzero(total)
    yield from pa.table({"first": known, "n": total[known]}).to_batches(max_chunksize=10_000)


class Parts:
    """Which part of the tree each suffix belongs to, from how often the classes of first words occur."""

    def __init__(self, sizes: np.ndarray, part: int):
        self.own = np.maximum(-(-sizes // part), 1).astype(np.uint64)
        frequent = self.own > 1
        rare = np.cumsum(np.where(frequent, 0, sizes)) // part
        after = rare[-1] + 1 + np.cumsum(np.where(frequent, self.own, 0).astype(np.int64))
        self.start = np.where(frequent, after - self.own.astype(np.int64), rare)

    def of(self, labels: dict[int, np.ndarray]) -> np.ndarray:
        first = (labels[1] % np.uint64(_CLASSES)).astype(np.int64)
        own, longer = self.own[first], labels[1]
        for more, words in _PREFIXES:
            longer = np.where(own > more, labels[words], longer)
        return self.start[first] + ((longer >> np.uint64(20)) % own).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Differences of ``values``, byte by byte of their significance: mostly zeros, which Spark's compression removes."""
    return np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def _rows(group: np.ndarray, doc: np.ndarray, value: np.ndarray, names: tuple[str, ...], settled: bool | None = None) -> Iterator[pa.RecordBatch]:
    """One row per group with all its documents and values, packed."""
    order = np.lexsort((doc, group))
    group, doc, value = group[order], doc[order], value[order]
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
    cut = lambda x: np.split(x, edges[1:]) if len(group) else []
    columns = [group[edges] if len(group) else np.empty(0, np.int64), pa.array(map(_planes, cut(doc)), pa.binary()), pa.array([v.tobytes() for v in cut(value)], pa.binary())]
    if settled is not None:
        columns.append(pa.array([settled] * len(edges), pa.bool_()))
    yield from pa.table(columns, names=names).to_batches(max_chunksize=500)


def _repeated(label: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by node and document, and which suffixes in that order lie in a node with a smaller document."""
    order = np.lexsort((doc, label))
    label, doc = label[order], doc[order]
    first = np.flatnonzero(np.append(True, label[1:] != label[:-1])[: len(label)])
    return order, doc > np.repeat(doc[first], np.diff(np.append(first, len(label))))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes from each text of ``docs`` (doc_id, text) the words of every 13-word window that a smaller doc_id has too.

    Returns per row ``doc_id``, ``n_words``, ``kept`` (the remaining words in
    UTF-8, joined by one space) and ``spans``, the maximal removed repeats as
    (start, end) in words. Words are what stands between white space. Texts are
    judged as given, not as already shortened.

    Null texts are empty. Rows that share a doc_id do not remove from each other
    and are cut in one task; rows without one keep all their words and remove
    nothing. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    real = given.filter("doc_id is not null")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = np.zeros(_CLASSES, np.int64)
    for r in real.mapInArrow(_count_first_words, "first long, n long").groupBy("first").agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        sizes[r["first"]] = r.n
    total = int(sizes.sum())
    parts = Parts(sizes, max(min(_PART, total // (2 * tasks)), _SMALL_PART))
    # A prime number of groups deals out any regular doc_ids evenly.
    groups = next(n for n in count(max(tasks, total // _CUT)) if all(n % d for d in range(2, int(n**0.5) + 1)))

    def send(batches):
        ids, texts, held = [], [], 0

        def flush():
            labels, owner, _, _ = _suffixes(texts)
            doc = np.array(ids, np.int64)[owner]
            order, gone = _repeated(labels[WINDOW], doc)
            label, doc, part = labels[WINDOW][order], doc[order], parts.of(labels)[order]
            once = np.append(True, (label[1:] != label[:-1]) | (doc[1:] != doc[:-1]))[: len(label)]
            known, open_ = once & gone, once & ~gone
            yield from _rows(doc[known] % groups, doc[known], label[known], ("part", "docs", "labels", "settled"), True)
            yield from _rows(part[open_], doc[open_], label[open_], ("part", "docs", "labels", "settled"), False)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc)
                texts.append(text or "")
                held += len(texts[-1])
                if held > _SENT:
                    yield from flush()
                    ids, texts, held = [], [], 0
        if ids:
            yield from flush()

    def build(rows: pa.Table) -> pa.Table:
        """The nodes of one part, and the suffixes in them that a smaller document has too."""
        if rows["settled"][0].as_py():
            return rows.select(["part", "docs", "labels"]).rename_columns(["cut", "docs", "labels"])
        doc = np.concatenate([_from_planes(d) for d in rows["docs"].to_pylist()])
        label = np.frombuffer(b"".join(rows["labels"].to_pylist()), np.uint64)
        order, gone = _repeated(label, doc)
        doc, label = doc[order][gone], label[order][gone]
        return pa.Table.from_batches(_rows(doc % groups, doc, label, ("cut", "docs", "labels")), found)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        doc = np.concatenate([np.empty(0, np.int64), *(_from_planes(d) for d in repeats["docs"].to_pylist())])
        label = np.frombuffer(b"".join(repeats["labels"].to_pylist()), np.uint64)
        # Within the documents of one task, a document and a label together are one number.
        pairs = np.sort(mixed(doc.astype(np.uint64) * _GOLD + label))
        out, at = [], 0
        ids = texts["doc_id"].to_pylist()
        for group in grouped(texts["text"].to_pylist()):
            own = np.array([0 if i is None else i for i in ids[at : at + len(group)]], np.int64)
            known = np.array([i is not None for i in ids[at : at + len(group)]], bool)
            labels, owner, place, sizes = _suffixes(group)
            key = mixed(own[owner].astype(np.uint64) * _GOLD + labels[WINDOW])
            where = np.minimum(np.searchsorted(pairs, key), max(len(pairs) - 1, 0))
            gone = (pairs[where] == key) & known[owner] if len(pairs) else np.zeros(len(key), bool)
            owner, place = owner[gone], place[gone]
            edges = np.searchsorted(owner, np.arange(len(group) + 1))
            for k, text in enumerate(group):
                out.append(_without(ids[at + k], text, int(sizes[k]), place[edges[k] : edges[k + 1]]))
            at += len(group)
        return pa.Table.from_pylist(out, result)

    found = pa.schema([("cut", pa.int64()), ("docs", pa.binary()), ("labels", pa.binary())])
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    sent = real.mapInArrow(send, "part long, docs binary, labels binary, settled boolean")
    repeats = sent.groupBy("part", "settled").applyInArrow(build, "cut long, docs binary, labels binary")
    dealt = given.withColumn("cut", F.expr(f"pmod(coalesce(doc_id, monotonically_increasing_id()), {groups})"))
    return dealt.groupBy("cut").cogroup(repeats.groupBy("cut")).applyInArrow(cut, "doc_id long, n_words long, kept binary, spans array<struct<start: long, end: long>>")


def _without(doc: int | None, text: str, size: int, starts: np.ndarray) -> dict:
    """``text`` without the windows that begin at ``starts`` (ascending)."""
    words = text.encode("utf-8", "surrogatepass").split()
    if not len(starts):
        return {"doc_id": doc, "n_words": size, "kept": b" ".join(words), "spans": []}
    new = np.append(True, np.diff(starts) > WINDOW)
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] + WINDOW
    kept, at = [], 0
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        kept += words[at:a]
        at = b
    return {"doc_id": doc, "n_words": size, "kept": b" ".join(kept + words[at:]), "spans": [{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)]}


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each row of ``documents``, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
