"""How far the sources of a language differ in the words they use.

Every source gives every term of its language a share. Two sources are compared
over all terms, but few terms have counts of their own: most are rare or absent
in most sources. So the vocabulary is reordered until equal counts are
neighbours, each source's counts become runs, and a pair of sources is compared
once per stretch in which neither changes, times the length of the stretch.

Terms with the same counts in all sources are one entry from the start, however
many there are. Tasks take parts of the vocabulary and add up what they find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.store import staged

#: Shares are counted in parts of this many; terms are kept from so many documents on; so many marked terms are listed.
SCALE, LEAST_DOCS, TOP_TERMS = 1_000_000_000, 3, 200
#: Bytes of text counted together; entries of the vocabulary compared together.
_TEXT, _ENTRIES = 16 << 20, 200_000
#: Of ASCII only letters belong to terms, in lower case; all other characters do.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _counted(texts: list[str | None], groups: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms, and for each (group, term) that occurs: group, number of the term, occurrences, texts."""
    plain = [(t or "").encode("utf-8", "replace").translate(_TERM_BYTES) for t in texts]
    split = pc.split_pattern(pa.array(plain, pa.large_binary()).cast(pa.large_string()), " ")
    coded = pc.list_flatten(split).dictionary_encode()
    codes, terms = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    if "" in terms:
        real = codes != terms.index("")
        codes, text = codes[real], text[real]
    width = max(len(terms), 1)
    once, times = np.unique(text * width + codes, return_counts=True)
    key, place, docs = np.unique(groups[once // width] * width + once % width, return_inverse=True, return_counts=True)
    return terms, key // width, key % width, np.bincount(place, times, len(key)).astype(np.int64), docs


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush():
        table = pa.Table.from_batches(held)
        pairs = list(zip(table["lang"].to_pylist(), table["source"].to_pylist(), strict=True))
        known = {pair: k for k, pair in enumerate(dict.fromkeys(pairs))}
        names = list(known)
        terms, group, term, n, docs = _counted(table["text"].to_pylist(), np.array([known[p] for p in pairs], np.int64))
        lang, source = (pa.array([p[k] for p in names], pa.string()).take(pa.array(group)) for k in (0, 1))
        yield from pa.table({"lang": lang, "source": source, "term": pa.array(terms, pa.string()).take(pa.array(term)), "n": n, "docs": docs}).to_batches(max_chunksize=50_000)

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > _TEXT:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()


def share(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), exact for totals up to 9e15."""
    rest, out = np.asarray(count, np.int64) + 1, np.zeros(len(count), np.int64)
    whole, rest = np.divmod(rest, total)
    for _ in range(3):  # long division by thousands keeps all numbers small
        digit, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digit
    return 1 + whole * SCALE + out


def runs(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entries and counts of the runs of a column that is 0 but at ``entries`` (ascending)."""
    after = entries + 1
    gap = np.append(after[:-1] != entries[1:], True) if len(entries) else np.empty(0, bool)
    first = np.concatenate([[0], entries, after[gap]])
    value = np.concatenate([[0], counts, np.zeros(gap.sum(), np.int64)]).astype(np.int64)
    order = np.argsort(first, kind="stable")
    first, value = first[order], value[order]
    last = np.append(first[1:] != first[:-1], True)
    first, value = first[last], value[last]
    new = np.append(True, value[1:] != value[:-1])
    return first[new], value[new]


def _compared(columns: list[tuple[np.ndarray, np.ndarray]], length: np.ndarray) -> np.ndarray:
    """For each pair of columns (runs of shares): (p - q)^2 // q, added up over all terms; ``length`` holds terms per entry."""
    before, n = np.append(0, np.cumsum(length)), len(columns)
    out = np.zeros((n, n), np.int64)
    for i, (first, p) in enumerate(columns):
        for j in range(i):
            other, q = columns[j]
            edge = np.union1d(first, other)
            edge = edge[edge < len(length)]
            terms = np.diff(np.append(before[edge], before[-1]))
            a, b = p[np.searchsorted(first, edge, "right") - 1], q[np.searchsorted(other, edge, "right") - 1]
            square = (a - b) ** 2
            out[i, j], out[j, i] = (square // b * terms).sum(), (square // a * terms).sum()
    return out


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compares the sources of each language of ``docs`` (text, lang, source) by their terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row per other source of the language: how far the source
    is from it. Part ``term`` has the terms that mark the source most against
    its language, 200 at most. Ranks go by value, then by item.

    Null texts, languages and sources are empty. A source without terms is
    compared too; in a language without kept terms all values are 0. Other
    columns are ignored, repeated rows count each time, no rows give none.
    The driver and every task hold one number per source; the result has a row
    for each two sources of a language.
    """
    spark = docs.sparkSession
    known = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    found = known.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    terms = staged(found.groupBy("lang", "term").agg(counts, F.sum("n").alias("total"), F.sum("docs").alias("docs")).filter(F.col("docs") >= LEAST_DOCS), "terms")

    sizes = {(r.lang, r.source): r.n for r in terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n")).collect()}
    kept = {r.lang: r.v for r in terms.groupBy("lang").agg(F.count("*").alias("v")).collect()}
    sources: dict[str, list[str]] = {}
    for r in known.select("lang", "source").distinct().orderBy("lang", "source").collect():
        sources.setdefault(r.lang, []).append(r.source)

    def compare(batches):
        for batch in _parts(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))
                length, names = part["length"].to_numpy(), sources[lang]
                entry = np.repeat(np.arange(len(length)), pc.list_value_length(part["counts"]).to_numpy())
                flat = pc.list_flatten(part["counts"])
                source = pc.index_in(pc.struct_field(flat, "source"), pa.array(names, pa.string())).to_numpy()
                n, order = pc.struct_field(flat, "n").to_numpy(), np.argsort(source, kind="stable")
                edges = np.searchsorted(source[order], np.arange(len(names) + 1))
                columns = []
                for k, name in enumerate(names):
                    at = order[edges[k] : edges[k + 1]]
                    first, count = runs(entry[at], n[at])
                    columns.append((first, share(count, max(sizes.get((lang, name), 0) + kept.get(lang, 0), 1))))
                value = _compared(columns, length)
                for k, name in enumerate(names):
                    others = [j for j in range(len(names)) if j != k]
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(others), "source": [name] * len(others), "item": [names[j] for j in others], "value": value[k, others]}, pair)

    pair = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    # Sorted by their counts, entries that agree in most sources are neighbours. An entry without terms makes every language appear.
    entries = terms.groupBy("lang", "counts").agg(F.count("*").alias("length"))
    none = spark.createDataFrame([(lang, [], 0) for lang in sources], entries.schema)
    pairs = entries.union(none).repartition("lang", "counts").sortWithinPartitions("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    per_lang: dict[str, int] = {}
    for (lang, _), n in sizes.items():
        per_lang[lang] = per_lang.get(lang, 0) + n
    totals = spark.createDataFrame([(lang, source, n + kept[lang], per_lang[lang] + kept[lang]) for (lang, source), n in sizes.items()], "lang string, source string, own long, whole long")
    part_of = lambda count, total: F.expr(f"1 + (cast({SCALE} as decimal(38, 0)) * ({count} + 1)) div {total}")
    marked = terms.select("lang", F.col("term").alias("item"), "total", F.explode("counts").alias("c")).select("lang", "item", "total", "c.source", "c.n")
    marked = marked.join(totals, ["lang", "source"]).withColumn("p", part_of("n", "own")).withColumn("q", part_of("total", "whole")).filter("p > q")
    marked = marked.withColumn("value", F.expr("(p - q) * (p - q) div q")).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= TOP_TERMS)
    return pairs.union(marked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold enough entries."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= _ENTRIES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
