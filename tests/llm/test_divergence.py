"""Divergence of sources against sums over the whole vocabulary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lotflow.llm import divergence


def _compared(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count, kept=kept):
            return [1 + 10**9 * (count[t] + 1) // (sum(count[t] for t in kept) + len(kept)) for t in kept]

        own = {s: c for (x, s), c in counts.items() if x == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o], strict=True)), o.encode()) for o in own if o != s)
            terms = sorted((-((a - b) ** 2 // b), t.encode()) for a, b, t in zip(p[s], q, kept, strict=True) if own[s][t] and a > b)[:200]
            out |= {(lang, s, part, item.decode(), -v, k) for part, listed in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(listed, 1)}
    return out


def _rows():
    """Made-up texts in three languages; one has no frequent term, one source no terms, and some values are null."""
    rng = random.Random(4)
    words = [f"t{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)] + ["Ärger", "ärger", "日本", "it's", "É x"]
    rows = [(" ".join(rng.choices(words, k=80)), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ß", None, "z"])) for _ in range(60)]
    return [*rows, rows[0], rows[0], (None, "en", "silent"), ("123 --", "en", "silent"), ("alone here", "xx", "a"), ("", "xx", "b"), ("word " * 30_000, "en", "a")]


def test_values_are_those_of_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_TEXT", 3_000)
    monkeypatch.setattr(divergence, "_ENTRIES", 20)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in _rows()], "text string, lang string, source string, item string, n long").repartition(3)
    found = divergence.source_divergence(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _compared(_rows())


def test_runs_of_a_column():
    rng = np.random.default_rng(1)
    for _ in range(200):
        column = rng.integers(0, 3, rng.integers(1, 12))
        entries = np.flatnonzero(column)
        first, value = divergence.runs(entries, column[entries])
        inside = first < len(column)
        assert np.repeat(value[inside], np.diff(np.append(first[inside], len(column)))).tolist() == column.tolist()
        assert (np.diff(value) != 0).all()


def test_shares_are_exact():
    for count, total in ((0, 1), (0, 7), (10**14, 10**14 + 3), (8 * 10**15, 9 * 10**15 - 1), (5, 10**12)):
        assert divergence.share(np.array([count]), total).tolist() == [1 + 10**9 * (count + 1) // total]


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_divergence_of_a_table(spark, tmp_path):
    spark.createDataFrame(_rows(), "text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = divergence.corpus_divergence(spark, str(tmp_path))
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert {tuple(r) for r in found.collect()} == _compared(_rows())
