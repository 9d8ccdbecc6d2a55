"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from lotflow.llm import spellings


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _compared(rows):
    count = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            count[run if code % 31 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if _near(v, w)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if count[b] >= 10 * count[w]}

    def end(word):
        return end(form[word]) if word in form else word

    return {(w, form.get(w), end(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def _rows():
    """Made-up words with variants of variants, repeated letters, ties, and letters beyond ASCII."""
    rng = random.Random(2)
    words = {"aaaaaaaa": 400, "aaaaaaa": 30, "aaaaaaab": 3, "baaaaaaa": 3, "Größenmaß": 60, "größenmas": 5, "größnmaß": 2, "ÉTOILÉES": 2, "étoilées": 40, "abababab": 20, "ababab": 9, "abababa": 2, "bababab": 20, "colours": 300, "colors": 9, "colourss": 28, "coloursss": 2, "коло́урс": 5}
    text = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(text)
    rows = [(i, rng.choice([" ", "1", "\n", "_"]).join(text[i * 30 : i * 30 + 30])) for i in range(len(text) // 30 + 1)]
    return [*rows, rows[0], (None, "colours colours"), (7, None), (8, ""), (9, "colours " * 5000)]


def test_variants_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spellings, "_HELD", 5)
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in _rows()], "doc_id long, text string, word string, n long").repartition(3)
    found = spellings.spelling_variants(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _compared(_rows())


def test_groups_that_span_batches(spark):
    """Words that differ in any letter at one place, read in batches smaller than their group."""
    words = spark.createDataFrame([(f"prefix{chr(97 + i)}suffix", 26 - i) for i in range(26)], "word string, n long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turned = spellings.rotations(words).repartition(1, "shared").sortWithinPartitions("shared", "word")
        near = turned.mapInArrow(spellings._scan, "word string, n_near long, form string, form_n long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {r.word: (r.n_near, r.form) for r in near} == {f"prefix{chr(97 + i)}suffix": (25, "prefixbsuffix" if i == 0 else "prefixasuffix") for i in range(26)}


def test_empty_table(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_variants_of_a_table(spark, tmp_path):
    spark.createDataFrame(_rows(), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = spellings.corpus_spellings(spark, str(tmp_path))
    assert found.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    assert {tuple(r) for r in found.collect()} == _compared(_rows())
