"""Removing passages of several lines that repeat across a corpus.

A document's lines are cut into chunks where a rolling hash over the last
lines' hashes says so. The cuts depend on the lines alone, so a passage is cut
alike wherever it stands and whatever comes before it. Chunks of two lines or
more that occur again are compared byte by byte; all but the first are removed.

A repeated passage seldom begins and ends where chunks do. What chunks leave of
it is found by its pairs of neighbouring lines, which are compared in the same
way and together cover the passage.

Keys and places decide what to compare and what to remove. Texts move twice,
however much repeats: once to compare bytes and once to be cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.store import sliced, staged
from lotflow.llm.words import WHITE, mixed

#: Lines under the rolling hash, and one cut in so many places on average.
ROLL_LINES, LINES_PER_CUT = 2, 3


def chunk_ends(lines: list[str]) -> list[int]:
    """Where the chunks of ``lines`` end, as line numbers; the last is the number of lines."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) for x in lines), np.uint64, len(lines))
    rolled = np.zeros_like(hashes)
    for back in range(ROLL_LINES):  # each line's hash counts by its distance, and leaves after the last place
        rolled[back:] += hashes[: len(hashes) - back] * np.uint64(0x9E3779B97F4A7C15**back & (1 << 64) - 1)
    ends = np.flatnonzero(mixed(rolled) % np.uint64(LINES_PER_CUT) == 0) + 1
    return [*ends[ends < len(lines)].tolist(), len(lines)]


def _worded(lines: list[str]) -> list[int]:
    return [n for n, line in enumerate(lines) if line.strip(WHITE)]


def _bytes(lines: list[str], start: int, end: int) -> bytes:
    return "\n".join(lines[start:end]).encode("utf-8", "surrogatepass")


def passages(lines: list[str]) -> set[tuple[int, int]]:
    """(start, end) of the chunks of ``lines`` with at least two lines that have words, and of each pair of such lines."""
    at = _worded(lines)
    found = {(a, b + 1) for a, b in zip(at, at[1:], strict=False)}
    start = 0
    for end in chunk_ends(lines):
        if end - start > 2 and np.searchsorted(at, end) - np.searchsorted(at, start) > 1:
            found.add((start, end))
        start = end
    return found


def _places(batches):
    """Key, document, row hash and place of each passage."""
    for batch in sliced(batches):
        keys, places, sizes = [], [], []
        for text in batch.column("text").to_pylist():
            lines = (text or "").split("\n")
            found = sorted(passages(lines)) if len(lines) > 1 else []
            keys += [xxhash.xxh3_64_intdigest(_bytes(lines, *place)) - (1 << 63) for place in found]
            places += found
            sizes.append(len(found))
        owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        start, end = np.array(places, np.int64).reshape(-1, 2).T
        columns = [pa.array(keys, pa.int64()), batch.column("doc_id").take(owner), batch.column("row").take(owner), pa.array(start), pa.array(end)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "row", "start", "end"])


def _texts_of_keys(batches):
    """Key and bytes of the passages at ``places``; those that are equal within a batch once."""
    for batch in sliced(batches):
        found = set()
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
            lines = text.split("\n")
            found.update((p["key"], _bytes(lines, p["start"], p["end"])) for p in places)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())], names=["key", "passage"])


def _of_documents(docs: DataFrame, places: DataFrame, how: str, *fields: str) -> DataFrame:
    """``docs`` (doc_id, row, ...) with all their ``places``. Texts are sorted and merged, so they move alike at every size."""
    own = places.groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_row")).agg(F.collect_set(F.struct(*fields)).alias("places"))
    this = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("row") == F.col("_row"))
    return docs.join(own.hint("merge"), this, how).drop("_doc", "_row")


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages of two lines or more; of each, the one in the smallest doc_id, then the first in the text, stays.

    Lines without words do not count, but go with a passage that they stand in.
    Adds n_lines and n_removed_lines (replaced if they exist). Null texts stay
    null, with no lines; a text that is all repeats becomes empty. Rows with
    equal doc_id and text count as one document and are treated alike. Other
    columns are kept, whatever their names. Should two different passages have
    the same key, neither is removed.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    given = docs.select(F.struct(*columns).alias("given"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"))
    keyed = given.select("doc_id", "row", F.col("given.text").alias("text"))
    places = staged(keyed.mapInArrow(_places, "key long, doc_id long, row long, start long, end long"), "passages")
    again = places.groupBy("key").agg(F.min(F.struct("doc_id", "row", "start", "end")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = staged(places.join(again.drop("n"), "key"), "repeated_passages")

    # A key is good if all its passages have the same bytes.
    compared = _of_documents(keyed, again, "inner", "key", "start", "end").select("text", "places").mapInArrow(_texts_of_keys, "key long, passage binary")
    good = compared.distinct().groupBy("key").agg(F.count("*").alias("n")).filter("n = 1").select("key")
    overlaps = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row")) & (F.col("start") < F.col("first.end"))
    gone = staged(again.filter(~overlaps).join(good, "key").select("doc_id", "row", "start", "end").distinct(), "lines_to_remove")

    def remove(batches):
        for batch in sliced(batches):
            fields = dict(zip(columns, batch.column("given").flatten(), strict=True))
            texts, total, removed = [], [], []
            for text, places in zip(fields["text"].to_pylist(), batch.column("places").to_pylist(), strict=True):
                lines = text.split("\n") if text is not None else []
                total.append(len(lines))
                drop = {n for place in places or () for n in range(place["start"], place["end"])}
                if drop:
                    text = "\n".join(x for n, x in enumerate(lines) if n not in drop)
                removed.append(len(drop))
                texts.append(text)
            fields["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*fields.values(), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], names=[*columns, "n_lines", "n_removed_lines"])

    schema = docs.select(*columns).schema.add("n_lines", "long").add("n_removed_lines", "long")
    return _of_documents(given, gone, "left", "start", "end").select("given", "places").mapInArrow(remove, schema)


def deduped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` without the passages that earlier documents already have."""
    return dedupe_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
