"""Removing byte strings that an earlier document already has.

Strings are compared by names, which are hashes; tasks build them by doubling,
each from the names of its two halves. Ranking the suffixes of all bytes would
shuffle many times the corpus, so only chosen places are compared between
documents, first by short names and, where these repeat, by longer ones.

Every string of ``LENGTH`` bytes is represented by the place in it whose next
``PREFIX`` bytes have the least name. Equal strings have their place at the same
distance, so strings with different places' prefixes differ. Neighbouring
strings mostly share a place; together they form a run.

1. Runs are sorted by the place's prefix. Where only one document has it, no string of the run repeats.
2. Among runs with the same prefix, equal ones (all their bytes) are settled at once: all but those of the smallest document are removed.
3. The strings of runs that are left are compared one by one at full length.

Names are hashes of 64 bits, in step 2 of 96 bits with the prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.store import staged
from lotflow.llm.words import mixed

LENGTH, PREFIX = 50, 20
#: Strings examined at once; bytes of text whose runs are sent together; bytes of text per sorting group.
_STRINGS, _SENT, _GROUP = 1_000_000, 8 << 20, 16 << 20
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 20) - 1)


def names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of each string of ``length`` bytes in ``data``, by doubling."""
    now, known = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while known < length:
        step = min(known, length - known)
        now = (now[:-step] * _GOLD) ^ (now[step:] >> np.uint64(31)) ^ now[step:]
        known += step
    return mixed(now)


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings: name of the place's prefix, name of all bytes, first string and strings."""
    out = [(np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(data) - LENGTH + 1, _STRINGS):
        part = data[start : start + _STRINGS + LENGTH - 1]
        prefix, whole = names(part, PREFIX), names(part, LENGTH)
        least, known, width = (prefix & ~_PLACE) | np.arange(len(prefix), dtype=np.uint64), 1, LENGTH - PREFIX + 1
        while known < width:
            step = min(known, width - known)
            least, known = np.minimum(least[:-step], least[step:]), known + step
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        size = np.diff(np.append(first, len(place)))
        # The order of the strings counts, and where the place lies.
        turn = (np.arange(len(place)) - np.repeat(first, size)).astype(np.uint64)
        total = np.add.reduceat(mixed(whole + turn * _GOLD), first) + (place[first] - first).astype(np.uint64) * _GOLD
        out.append((prefix[place[first]], (mixed(total) >> np.uint64(32)).astype(np.uint32), first + start, size))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


#: Strings of many documents in one row: per document its id, row hash and number of entries, then the entries.
BLOCK = pa.schema([("group", pa.int64()), ("docs", pa.binary()), ("name", pa.binary()), ("whole", pa.binary()), ("first", pa.binary()), ("size", pa.binary())])
FOUND = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("settled", pa.bool_()), ("first", pa.binary()), ("size", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _blocks(docs: list[tuple[int, int]], parts: list[tuple], groups: int):
    """Entries of ``docs`` (id, row hash), dealt to groups by name."""
    owner = np.repeat(np.arange(len(docs)), [len(p[0]) for p in parts])
    name, whole, first, size = (np.concatenate(x) for x in zip(*parts, strict=True))
    group = (name >> np.uint64(16)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(group[order]) > 0)) if len(order) else []
    ids = np.array(docs, np.int64).reshape(-1, 2)
    for at in np.split(order, edges[1:]) if len(order) else []:
        which, count = np.unique(owner[at], return_counts=True)
        table = np.column_stack([ids[which], count]).tobytes()
        row = [int(group[at[0]]), table, name[at].tobytes(), whole[at].tobytes(), first[at].astype(np.uint32).tobytes(), size[at].astype(np.uint8).tobytes()]
        yield pa.RecordBatch.from_pydict({f.name: [v] for f, v in zip(BLOCK, row, strict=True)}, BLOCK)


def _entries(blocks: pa.Table) -> tuple[np.ndarray, ...]:
    """All entries of a group: ids, row hashes, names, names of all bytes, firsts and sizes."""
    docs = np.frombuffer(b"".join(blocks["docs"].to_pylist()), np.int64).reshape(-1, 3)
    kinds = {"name": np.uint64, "whole": np.uint32, "first": np.uint32, "size": np.uint8}
    return (*(np.repeat(docs[:, k], docs[:, 2]) for k in (0, 1)), *(np.frombuffer(b"".join(blocks[c].to_pylist()), k) for c, k in kinds.items()))


def _by_document(doc: np.ndarray, row: np.ndarray, first: np.ndarray, size: np.ndarray, settled: bool) -> pa.Table:
    """One row per document with its entries."""
    order = np.lexsort((row, doc))
    doc, row, first, size = doc[order], row[order], first[order], size[order]
    edges = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(row) != 0))) if len(doc) else np.empty(0, np.int64)
    cut = lambda x: [p.tobytes() for p in np.split(x, edges[1:])] if len(doc) else []
    return pa.table([doc[edges], row[edges], [settled] * len(edges), cut(first), cut(size)], schema=FOUND)


def _settle(doc: np.ndarray, row: np.ndarray, name: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries a smaller document has too, and which are still to be compared string by string."""
    order = np.lexsort((doc, whole, name))
    d, n, w = doc[order], name[order], whole[order]
    new_name = np.append(True, n[1:] != n[:-1])
    new = new_name | np.append(True, w[1:] != w[:-1])
    later = d > d[np.flatnonzero(new)][np.cumsum(new) - 1]
    group, starts = np.cumsum(new_name) - 1, np.flatnonzero(new_name)
    kinds = np.add.reduceat(new.astype(np.int64), starts)[group]
    apart = (np.minimum.reduceat(d, starts) < np.maximum.reduceat(d, starts))[group]
    gone, open_ = np.empty(len(doc), bool), np.empty(len(doc), bool)
    gone[order], open_[order] = later, ~later & (kinds > 1) & apart
    return gone, open_


def _compare_runs(blocks: pa.Table) -> pa.Table:
    doc, row, name, whole, first, size = _entries(blocks)
    gone, open_ = _settle(doc, row, name, whole)
    return pa.concat_tables([_by_document(doc[k], row[k], first[k], size[k], settled) for k, settled in ((gone, True), (open_, False))])


def _compare_strings(blocks: pa.Table) -> pa.Table:
    doc, row, name, whole, first, size = _entries(blocks)
    gone, _ = _settle(doc, row, name, whole)
    return _by_document(doc[gone], row[gone], first[gone], size[gone], True)


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, row hash and compressed UTF-8 bytes, as small as they can be moved."""

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data = pa.array([squeeze.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), data], names=["doc_id", "row", "data"])

    return docs.mapInArrow(pack, "doc_id long, row long, data binary")


def _with_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Packed documents with all their entries of ``found``."""
    own = found.groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_row")).agg(F.collect_list(F.struct("first", "size")).alias("found"))
    packed = _packed(docs)
    return packed.join(own, (F.col("doc_id") == F.col("_doc")) & (F.col("row") == F.col("_row")), how).select("doc_id", "row", "data", "found")


def _unpacked(batch: pa.RecordBatch):
    expand = zstandard.ZstdDecompressor()
    for doc, row, data, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "data", "found")), strict=True):
        first = np.frombuffer(b"".join(f["first"] for f in found or []), np.uint32).astype(np.int64)
        size = np.frombuffer(b"".join(f["size"] for f in found or []), np.uint8).astype(np.int64)
        yield doc, row, expand.decompress(data), first, size


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes from each text of ``docs`` (doc_id, text) every byte of a 50-byte string that starts in a smaller doc_id too.

    Returns one row per document: doc_id, n_bytes, kept (the remaining bytes) and
    spans, the removed runs as (start, end). Texts are judged as given, not as
    already shortened. Null texts are empty. Rows that share a doc_id do not
    remove from each other; rows without one keep all their bytes and remove nothing.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    real = keyed.filter("doc_id is not null")
    total = real.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // _GROUP)

    def send_runs(batches):
        ids, parts, held = [], [], 0

        def flush():
            # Of runs that are equal here, only those of the smallest document are sent on.
            own = np.repeat(np.array([i for i, _ in ids], np.int64), [len(p[0]) for p in parts])
            rows = np.repeat(np.array([r for _, r in ids], np.int64), [len(p[0]) for p in parts])
            name, whole, first, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            gone, _ = _settle(own, rows, name, whole) if len(own) else (np.empty(0, bool), None)
            for found in _by_document(own[gone], rows[gone], first[gone].astype(np.uint32), size[gone].astype(np.uint8), True).to_batches(max_chunksize=1000):
                docs_ = [np.array([d, r, len(s)], np.int64).tobytes() for d, r, s in zip(found["doc_id"].to_pylist(), found["row"].to_pylist(), found["size"].to_pylist(), strict=True)]
                empty = pa.nulls(len(found), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(-1 - found["row"].to_numpy() % groups), pa.array(docs_, pa.binary()), empty, empty, found["first"], found["size"]], schema=BLOCK)
            edges = np.append(0, np.cumsum([len(p[0]) for p in parts]))
            kept = [tuple(x[a:b][~gone[a:b]] for x in (name, whole, first, size)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield from _blocks(ids, kept, groups)

        for batch in batches:
            for doc, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text")), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                ids.append((doc, row))
                parts.append(runs(np.frombuffer(data, np.uint8)))
                held += len(data)
                if held > _SENT:
                    yield from flush()
                    ids, parts, held = [], [], 0
        if ids:
            yield from flush()

    def sort_runs(blocks: pa.Table) -> pa.Table:
        if blocks["group"][0].as_py() >= 0:
            return _compare_runs(blocks)
        known = np.frombuffer(b"".join(blocks["docs"].to_pylist()), np.int64).reshape(-1, 3)  # settled before they were sent
        return pa.table([known[:, 0], known[:, 1], [True] * len(known), blocks["first"], blocks["size"]], schema=FOUND)

    def send_strings(batches):
        for batch in batches:
            ids, parts, held = [], [], 0
            for doc, row, data, first, size in _unpacked(batch):
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                name = names(np.frombuffer(data, np.uint8), LENGTH)[at]
                ids.append((doc, row))
                parts.append((name, np.zeros(len(at), np.uint32), at, np.ones(len(at), np.int64)))
                held += len(data)
                if held > _SENT:
                    yield from _blocks(ids, parts, groups)
                    ids, parts, held = [], [], 0
            if ids:
                yield from _blocks(ids, parts, groups)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, _, data, first, size in _unpacked(batch):
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + size + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append({"doc_id": doc, "n_bytes": len(data), "kept": kept, "spans": [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]})
            yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    found = staged(real.mapInArrow(send_runs, _ddl(BLOCK)).groupBy("group").applyInArrow(sort_runs, _ddl(FOUND)), "repeated_runs")
    strings = _with_found(real, found.filter("not settled"), "inner").mapInArrow(send_strings, _ddl(BLOCK))
    single = staged(strings.groupBy("group").applyInArrow(_compare_strings, _ddl(FOUND)), "repeated_strings")
    return _with_found(keyed, found.filter("settled").union(single), "left").mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def repeat_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each row of ``documents``, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
