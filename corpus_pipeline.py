"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root): the documents that the stage before it
kept, and the folder with the other input tables. Its result is written as
Parquet and read again before the next stage begins, which then frees the
intermediate tables of the stage before it.

Stages take null and empty texts, null and repeated doc_ids, repeated rows and
further columns of any name, which all but the last stage hand on. An empty
table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm import line_chunks, mixing, near_copies, packing, quality
from lotflow.llm.store import in_turn, staged


@in_turn
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, with a line model fitted on the labelled ones."""
    raw = spark.read.parquet(f"{root}/documents.parquet")
    model = quality.fit_line_model(raw, spark.read.parquet(f"{root}/labels.parquet"))
    verdict = max(docs.columns, key=len) + "_"  # longer than any name, so it is no other column's
    return quality.judged(docs, model, into=verdict).filter(F.col(verdict)["kept"]).select(*docs.columns)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


@in_turn
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of several lines that earlier ones have."""
    return _with_length(line_chunks.dedupe_lines(docs).select(*docs.columns))


@in_turn
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each class of near copies: that with the smallest doc_id, or one without if none has any.

    Rows are told apart by a key of their own, as they may share a doc_id.
    """
    keyed = staged(docs.select(F.struct(*docs.columns).alias("given"), F.monotonically_increasing_id().alias("_row")), "rows_to_compare")
    classes = near_copies.near_copies(keyed.select(F.col("_row").alias("doc_id"), "given.text")).select(F.col("doc_id").alias("_row"), "class_id")
    facts = keyed.select("_row", "given.doc_id", F.xxhash64("given.text").alias("hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "hash", "_row"))
    kept = classes.join(facts, "_row").groupBy("class_id").agg(first.alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select("given.*")


@in_turn
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as the mix of sources takes them; those taken twice have two rows."""
    return mixing.mixed_documents(docs)


@in_turn
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return packing.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline/{name.replace(' ', '_')}")
    return docs
