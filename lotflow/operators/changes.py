"""Applying trigger change logs to a replica.

A change log row has a unique increasing ``seq``, an ``op`` and a row image.
Ops are 'INSERT', 'UPDATE-DEL' (old image), 'UPDATE-INS' (new image) and
'DELETE'; other spellings are not applied and stay in the log.

Two modes:

* **phased** -- each batch of the log is applied in three phases: remove the
  keys of 'UPDATE-DEL' rows; append per key the latest 'INSERT' image, else the
  latest 'UPDATE-INS' image (even if the key still has rows); remove the keys
  of 'DELETE' rows. The result depends on how the log is cut into batches.
* **sequence** -- the latest change per key wins, whatever the batches.

Phased replay over many batches is computed in one plan, not batch by batch:
a batch's image survives unless a later phase removes its key, which is
decided from the latest removal position per key. So replaying a week of
daily batches costs the same shuffles as replaying one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import normalize_nulls
from lotflow.sources.sinks import materialize

EXACT_OPS = ("INSERT", "UPDATE-INS", "UPDATE-DEL", "DELETE")
IMAGE_OPS = ("INSERT", "UPDATE-INS")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(*[f"_r_{k}" for k in keys])


def applicable(changes: DataFrame) -> DataFrame:
    """Log rows with an exact op, text null tokens turned into nulls."""
    return normalize_nulls(changes.filter(F.col("op").isin(*EXACT_OPS)))


def apply_phased(
    replica: DataFrame,
    changes: DataFrame,
    image_keys: list[str],
    delete_keys: list[str],
    image: list[F.Column],
    batch: F.Column | None = None,
) -> DataFrame:
    """The replica after replaying ``changes`` in phases, batch after batch.

    ``changes`` come from ``applicable``. Images are chosen per ``image_keys``
    (nulls equal). Phase one removes rows whose ``delete_keys`` equal those of an
    'UPDATE-DEL' row, phase three those of a 'DELETE' row. ``image`` maps a log row to the replica's columns.
    ``batch`` orders the batches (a single batch when omitted). Starting rows
    are kept, repeats included, unless a phase removes their key.
    """
    log = changes.withColumn("_batch", batch if batch is not None else F.lit(0))
    names = replica.columns
    # One pass over the log: per image key and batch, the chosen image and which removals occur.
    # It is materialised because all three phases read it; the log is scanned and shuffled once.
    image_row = F.struct((F.col("op") == "INSERT").alias("_is_insert"), "seq", F.struct(*image).alias("_img"))
    per_batch = materialize(
        log.groupBy(*image_keys, "_batch").agg(
            F.max(F.when(F.col("op").isin(*IMAGE_OPS), image_row)).alias("_pick"),
            F.bool_or(F.col("op") == "UPDATE-DEL").alias("_updel"),
            F.bool_or(F.col("op") == "DELETE").alias("_delete"),
        )
    )
    chosen = per_batch.filter(F.col("_pick").isNotNull()).select(*image_keys, "_batch", F.col("_pick._img").alias("_img"))
    first_phase = per_batch.filter("_updel").groupBy(*delete_keys).agg(F.max("_batch").alias("_last_updel"))
    third_phase = per_batch.filter("_delete").groupBy(*delete_keys).agg(F.max("_batch").alias("_last_delete"))
    # A batch-b image is removed by an 'UPDATE-DEL' of a later batch or a 'DELETE' of batch b or later.
    survivors = _null_safe_join(chosen, first_phase, delete_keys, "left")
    survivors = survivors.filter(F.col("_last_updel").isNull() | (F.col("_last_updel") <= F.col("_batch")))
    flat = survivors.select("_batch", *[F.col(f"_img.{c}").alias(c) for c in names])
    flat = flat.join(third_phase, delete_keys, "left")
    appended = flat.filter(F.col("_last_delete").isNull() | (F.col("_last_delete") < F.col("_batch"))).select(*names)
    base = _null_safe_join(replica, first_phase.select(*delete_keys), delete_keys, "left_anti")
    base = base.join(third_phase.select(*delete_keys), delete_keys, "left_anti")
    return base.select(*names).unionByName(appended.select(*names))


def apply_sequence(replica: DataFrame, changes: DataFrame, keys: list[str], image: list[F.Column]) -> DataFrame:
    """The replica where the latest change per key wins.

    An image op leaves exactly one row with that image, a delete op leaves
    none; keys without changes keep their rows and repeats.
    """
    names = replica.columns
    latest = changes.groupBy(*keys).agg(F.max(F.struct("seq", "op", F.struct(*image).alias("_img"))).alias("_last"))
    untouched = _null_safe_join(replica, latest.select(*keys), keys, "left_anti")
    images = latest.filter(F.col("_last.op").isin(*IMAGE_OPS)).select(*[F.col(f"_last._img.{c}").alias(c) for c in names])
    return untouched.select(*names).unionByName(images.select(*names))


def versions(replica: DataFrame, changes: DataFrame, key: str, image: list[F.Column]) -> DataFrame:
    """Every version of each ``key``'s row with the time from which and until which it was valid.

    The distinct rows of ``replica`` are the first versions, valid since before
    the log. Each change ends what is valid for its key; an image op starts a
    new version. Versions that ended as they began are left out.
    """
    names = replica.columns
    follows = F.lead("modify_ts").over(Window.partitionBy(key).orderBy("seq"))
    timed = changes.withColumn("valid_to", follows).filter(F.col("op").isin(*IMAGE_OPS))
    timed = timed.select(*image, F.col("modify_ts").alias("valid_from"), "valid_to").filter("valid_to is null or valid_to > valid_from")
    first_change = changes.groupBy(F.col(key).alias("_key")).agg(F.min_by("modify_ts", "seq").alias("valid_to"))
    first = replica.distinct().join(first_change, F.col(key) == F.col("_key"), "left")
    return first.select(*names, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to").unionByName(timed)


def replica_from_decisions(replica: DataFrame, decisions: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Applies the latest change per key (``seq``, ``op`` and image ``_img``) to a starting replica."""
    untouched = _null_safe_join(replica, decisions.select(*keys), keys, "left_anti")
    images = decisions.filter(F.col("op").isin(*IMAGE_OPS)).select(*[F.col(f"_img.{c}").alias(c) for c in names])
    return untouched.select(*names).unionByName(images.select(*names))


def ack_changes(log: DataFrame, position: int | None) -> DataFrame:
    """The log after acknowledging everything applied up to ``position``, its greatest ``seq``.

    Rows that arrived after the read have a greater ``seq`` and stay, as do rows with
    other ops. ``None`` acknowledges nothing.
    """
    if position is None:
        return log
    done = (F.col("seq") <= position) & F.col("op").isin(*EXACT_OPS)
    return log.filter(~F.coalesce(done, F.lit(False)))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per key whose set of distinct rows changed: 'INSERT', 'DELETE' or 'UPDATE'.

    Rows are compared on all columns with nulls equal, by grouping the union
    of both sides, so no pairwise comparison of rows happens.
    """
    columns = old.columns
    sides = old.select(*columns, F.lit(1).alias("_side")).unionByName(new.select(*columns, F.lit(2).alias("_side")))
    rows = sides.groupBy(*columns).agg(F.bit_or("_side").alias("_sides"))
    per_key = rows.groupBy(key).agg(
        F.bool_or(F.col("_sides") != 3).alias("_changed"),
        F.bool_or(F.col("_sides") != 2).alias("_in_old"),
        F.bool_or(F.col("_sides") != 1).alias("_in_new"),
    )
    change = F.when(~F.col("_in_old"), F.lit("INSERT")).when(~F.col("_in_new"), F.lit("DELETE")).otherwise(F.lit("UPDATE"))
    return per_key.filter("_changed").select(key, change.alias("change"))
