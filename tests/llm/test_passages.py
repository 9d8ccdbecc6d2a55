"""Removal of repeated passages against a comparison of all windows."""

import random
import re

import numpy as np
import pytest

from lotflow.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Made-up texts with shared passages, copies, repeated ids and rows, nulls and a long text."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "ärger", "b", "cd", "x y", f"w{rng.randint(0, 90)}"]) for _ in range(n))
    shared, base = text(40), text(60)
    texts = [None, "", "  \n", base, base, f"{text(5)}\n{shared}", f"{shared}\t{text(9)}", shared[:60], text(12), f"{base} {shared}  {base}", text(6000), *(f"{text(3)} {shared}" for _ in range(20))]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return [*rows, rows[3], (9, shared), (9, f"{text(4)} {base}"), (None, shared), (None, shared), (-5, text(13)), (2**62, base)]


def _compared(rows):
    """doc_id, words, removed words and what is left, by a look at every window."""
    first = {}
    listed = [(d, WORD.findall(t or "")) for d, t in rows]
    for d, w in listed:
        for i in range(len(w) - 12 if d is not None else 0):
            first[tuple(w[i : i + 13])] = min(d, first.get(tuple(w[i : i + 13]), d))
    out = []
    for d, w in listed:
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - 12 if d is not None else 0):
            gone[i : i + 13] |= first[tuple(w[i : i + 13])] < d
        out.append((str(d), len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return sorted(out)


def _found(df):
    return sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), bytes(r.kept).decode()) for r in df.collect())


@pytest.mark.parametrize("part", [1_000, 40])
def test_removes_what_a_smaller_document_has(spark, monkeypatch, part):
    monkeypatch.setattr(passages, "_SENT", 2_000)
    monkeypatch.setattr(passages, "_SMALL_PART", part)
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in _rows()], "doc_id long, text string, part string, cut long").repartition(3)
    assert _found(passages.drop_repeated_passages(docs)) == _compared(_rows())


def test_spans_are_maximal_repeats(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["a", *words[:20], "b", *words[20:], "c"]))], "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in passages.drop_repeated_passages(docs).collect()}
    assert spans == {1: [], 2: [(1, 21), (22, 42)]}


def test_frequent_first_words_are_split_by_longer_prefixes():
    sizes = np.array([5, 900, 5, 90_000, 0, 95], np.int64)
    parts = passages.Parts(sizes, 100)
    assert parts.own.tolist() == [1, 9, 1, 900, 1, 1]
    ranges = [range(s, s + int(n)) for s, n in zip(parts.start, parts.own, strict=True)]
    frequent = [set(ranges[1]), set(ranges[3]), set(parts.start[[0, 2, 4, 5]].tolist())]
    assert sum(map(len, frequent)) == len(set.union(*frequent))


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_of_a_table(spark, tmp_path):
    spark.createDataFrame(_rows(), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = passages.passage_digests(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in found.collect()) == [r[:3] for r in _compared(_rows())]
