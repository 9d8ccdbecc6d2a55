"""Mixing sources to target weights, in DataFrame operations only.

Every source's words, document after document, are cut into blocks of a fixed
length. The mix is a row of slots, dealt to output shards. How many slots of a
shard go to each source is a multinomial draw, conditioned on the sources'
totals so that every source meets its target whatever the number of shards. A
source's slots take its blocks in a pseudorandom order without repeats until
all are used; then a new pass begins.

Draws and orders come from one seeded permutation that works for any length,
so reruns agree and no list of indices is ever sorted or held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.store import staged

#: White space between words; everything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = 24
#: Documents of a source whose words are numbered in one task; slots made from one row.
DOCS_PER_RUN, SLOTS_PER_RUN = 2_000, 10_000


def permuted(index: Column, length: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. length-1, as a swap-or-not shuffle.

    In each round an index is paired with its mirror image about a point that
    the seed gives, and a hash of the pair decides whether the two change places.
    """

    def swap(now: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, turn), length) - now + length, length)
        return F.when(F.pmod(F.xxhash64(seed, turn, F.greatest(now, mirror)), F.lit(2)) == 0, mirror).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. Together
    they share ``share`` times all words by weight. None gets over ``most``
    times its size: the excess is shared again by weight among the others.
    """
    everyone = Window.partitionBy()  # one row per source
    weight = F.array(*map(F.lit, weights))[((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)).cast("int")]
    limit = F.col("source_size") * most
    by_fill = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    rows = (
        sizes.select("source", "source_size", weight.cast("double").alias("_weight"), limit.cast("double").alias("_limit"))
        .withColumn("_full", F.coalesce(F.sum("_limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_all", F.least(F.sum("source_size").over(everyone) * share, F.sum("_limit").over(everyone)))
        # words per unit of weight, if all sources before this one are at their limit and no other is
        .withColumn("_level", (F.col("_all") - F.col("_full")) / F.col("_open"))
    )
    below = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    level = F.first(below, ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("source", "source_size", F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit"))).alias("target"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0,
    block_words: int = 64, shard_slots: int = 4096, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draws the mix from ``docs`` (doc_id, source, size in words).

    Returns ``pieces`` and ``slots``. A piece is a stretch of a document within
    one block: doc_id, source, size, source_size, target, ``first`` (its
    document's place in the source, in words), block, start and words (within
    the document). A document without words has one piece without a block. A
    slot is one use of a block: shard, position, source, block, and ``turn``,
    0 for the first pass through the source. ``most`` bounds the turns.

    Null sources are a source of their own. Rows that share a doc_id count as
    separate documents. An empty table gives empty results. Other columns of
    ``docs`` are kept in ``pieces``; they order rows with equal doc_id and size.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size")]
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), *others)
    # A source may hold most rows, so its words are numbered in runs of documents, then the runs.
    runs = F.lit(max(1, rows.count() // DOCS_PER_RUN))
    run = ["source", "run"]
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(seed)), runs))
    within = Window.partitionBy(*run).orderBy("doc_id", "size", *others).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged(rows.groupBy(*run).agg(F.sum("size").alias("words")), "mix_runs")
    offsets = totals.select(F.col("source").alias("_source"), F.col("run").alias("_run"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") / F.col("source_size") * blocks), F.floor(blocks * most)).cast("long")
    plan = staged(
        targets.withColumn("blocks", blocks)
        .withColumn("quota", F.when(F.col("source_size") > 0, quota).otherwise(0))
        .withColumn("base", F.coalesce(F.sum("quota").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("slots", F.sum("quota").over(Window.partitionBy())),
        "mix_plan",
    )
    facts = plan.select(F.col("source").alias("_of"), "source_size", "target")
    placed = rows.withColumn("first", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, placed["source"].eqNullSafe(F.col("_source")) & (F.col("run") == F.col("_run")))
    placed = placed.select("doc_id", "source", "size", *others, (F.col("first") + F.col("offset")).alias("first"))
    placed = placed.join(facts, placed["source"].eqNullSafe(F.col("_of"))).drop("_of")
    end = F.col("first") + F.col("size")
    spanned = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / block_words), F.floor((end - 1) / block_words)))
    start = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    stop = F.least((F.col("block") + 1) * block_words - F.col("first"), F.col("size"))
    pieces = placed.select("*", F.explode_outer(spanned).alias("block")).withColumns({"start": start, "words": F.coalesce(stop - start, F.lit(0))})

    count = F.ceil(F.col("quota") / SLOTS_PER_RUN)
    many = plan.filter("quota > 0").select("source", "blocks", "quota", "base", "slots", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("_run"))
    # Few rows now, but each makes many slots: a fixed number of tasks, as adaptive execution would merge them into one.
    many = many.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "_run")
    last = F.least((F.col("_run") + 1) * SLOTS_PER_RUN, F.col("quota")) - 1
    drawn = many.select("*", F.explode(F.sequence(F.col("_run") * SLOTS_PER_RUN, last)).alias("draw"))
    place = permuted(F.col("base") + F.col("draw"), F.col("slots"), F.lit(seed))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    slots = drawn.withColumns({"place": place, "turn": turn}).select(
        F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("position"), "source",
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.xxhash64("source", "turn", F.lit(seed))).alias("block"), "turn",
    )
    return pieces, slots


def mixed_pieces(pieces: DataFrame, slots: DataFrame, how: str = "inner") -> DataFrame:
    """Joins slots to the pieces in their blocks, by source and block index.

    Slots are as many as blocks; the hint keeps them from being broadcast on
    the strength of the few rows that they are made from.
    """
    taken = slots.select(F.col("source").alias("_of"), F.col("block").alias("_block"), "shard", "position", "turn").hint("merge")
    return pieces.join(taken, pieces["source"].eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_block")), how).drop("_of", "_block")


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents``: its source's size and target, and how many of its words the mix takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return taken_words(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def taken_words(sizes: DataFrame, **parameters) -> DataFrame:
    """For each row of ``sizes`` (doc_id, source, size): size, its source's size and target, and the words that the mix takes.

    Rows that share a doc_id, or have none, stay rows of their own, also those without words.
    """
    rows = staged(sizes.select("doc_id", "source", "size", F.monotonically_increasing_id().alias("_row")), "mix_sizes")
    used = mixed_pieces(*mix(rows, **parameters), "left")
    taken = F.sum(F.when(F.col("turn").isNotNull(), F.col("words")).otherwise(0))
    return used.groupBy("_row", "doc_id", "size", "source_size", "target").agg(taken.alias("taken")).drop("_row")


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` as the mix takes them: per document and turn, the text of the blocks drawn.

    A text taken whole stays as it is; otherwise its words keep the white space
    that follows them. ``n_chars``, where there is one, is counted anew. Other
    columns are kept, whatever their names. Rows that share a doc_id, or have none, are documents of
    their own; null texts are never drawn.
    """
    # The documents' own columns stay together, so their names clash with none of those below.
    keyed = staged(docs.select(F.struct(*docs.columns).alias("given"), F.monotonically_increasing_id().alias("_row")), "mix_rows")
    sized = staged(keyed.select("given.doc_id", "given.source", word_count(F.col("given.text")).alias("size"), "_row"), "mix_sizes")
    used = mixed_pieces(*mix(sized, **parameters)).groupBy("_row", "turn").agg(
        F.sum("words").alias("_taken"), F.first("size").alias("_size"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("_parts")
    )
    whole = F.col("_taken") == F.col("_size")
    words = F.regexp_extract_all("given.text", F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), 0)
    chosen = F.flatten(F.transform("_parts", lambda p: F.slice(F.col("_words"), (p["start"] + 1).cast("int"), p["words"].cast("int"))))
    out = keyed.join(used, "_row").withColumn("_words", F.when(~whole, words))
    out = out.withColumn("_text", F.when(whole, F.col("given.text")).otherwise(F.array_join(chosen, "")))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("_text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("given")[c]).alias(c) for c in docs.columns))
