"""The stages of the corpus pipeline, one after another, on rows with odd values and names."""

import random

import pytest

import corpus_pipeline

CLASHES = ["_row", "_hash", "_gone", "_rules", "_words", "_size", "turn", "places", "given", "key"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose with copies, a shared passage, nulls and repeated rows; every fourth text is a menu."""
    rng = random.Random(8)
    words = "the river was calm and birds sang over low hills while people walked home from work".split()
    line = lambda: " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly"]) for _ in range(16)) + "."
    junk = lambda: "\n".join(" | ".join(f"MENU{rng.randint(0, 999)}" for _ in range(8)) for _ in range(6))
    prose = ["\n".join(line() for _ in range(8)) for _ in range(45)]
    shared = "\n".join(line() for _ in range(4))
    texts = [junk() if k % 4 == 0 else prose[k % 45] for k in range(60)] + [f"{prose[1]}\n{shared}", f"{shared}\n{prose[2]}", None, "", prose[3]]
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose[6], "en", "s1", 1), (None, "\n".join(line() for _ in range(9)), "en", "s1", 1)]
    root = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    spark.createDataFrame([(*r, *(f"{c}!" for c in CLASHES)) for r in rows], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(60)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given, docs = docs, corpus_pipeline.staged(stage(spark, docs, corpus), "test")
        assert docs.dtypes == given.dtypes, name
        rows = docs.collect()
        assert all(r[c] == f"{c}!" for r in rows for c in CLASHES), name
        sizes.append(len(rows))
    good, deduped, single, _ = sizes
    assert good == deduped and 40 <= single < good
    pieces = corpus_pipeline.pack_sequences(spark, docs, corpus).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in rows}


def test_whole_pipeline_on_an_empty_table(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
