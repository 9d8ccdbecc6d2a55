"""Replication jobs for the lot-label and lot-hold change logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import NULL_TOKENS, lot_prefix, seconds_between
from lotflow.functions.timeparse import SECOND_TIME_PATTERN, strict_timestamp
from lotflow.operators import changes as ops
from lotflow.operators.orders import withdrawn_mes_orders
from lotflow.operators.relational import coerce_timestamps, delete_by_keys, subtract_rows
from lotflow.plans.orders import ORDER_STATUS_CURRENT_SQL
from lotflow.session import run_folder
from lotflow.sources.sinks import materialize, publish_buckets, publish_version
from lotflow.sources.tables import SCHEMAS, load

LABEL_KEYS = ["lot_no"]
# Buckets of the label replica; for replicas of terabytes, about one per 200 MB.
LABEL_BUCKETS = 16
HOLD_IMAGE_KEYS = ["lot_no", "hold_no", "hold_code", "equipment"]
HOLD_DELETE_KEYS = ["hold_no"]
HOLD_COLUMNS = ["lot_no", "hold_no", "hold_code", "equipment", "hold_reason", "hold_user", "hold_ts", "release_ts"]
HOLD_SCHEMA = (
    "lot_no string, hold_no string, hold_code string, equipment string, hold_reason string, hold_user string, "
    "hold_ts timestamp_ntz, release_ts timestamp_ntz"
)


def label_image() -> list:
    """Replica columns of a label change row."""
    return [
        F.col("lot_no"),
        F.col("qty").alias("lot_qty"),
        F.col("product_no"),
        F.col("customer_pn"),
        F.col("label_text"),
        F.col("print_count"),
        F.col("datecode"),
        strict_timestamp(F.col("expire_date"), SECOND_TIME_PATTERN).alias("expire_date"),
    ]


def hold_image() -> list:
    """Replica columns of a hold change row."""
    return [F.col(c) for c in HOLD_COLUMNS]


def phased_labels(replica: DataFrame, log: DataFrame, daily: bool = False) -> DataFrame:
    batch = F.to_date("modify_ts") if daily else None
    return ops.apply_phased(replica, ops.applicable(log), LABEL_KEYS, LABEL_KEYS, label_image(), batch)


def phased_holds(log: DataFrame) -> DataFrame:
    empty = log.sparkSession.createDataFrame([], HOLD_SCHEMA)
    return ops.apply_phased(empty, ops.applicable(log), HOLD_IMAGE_KEYS, HOLD_DELETE_KEYS, hold_image())


def sequence_labels(replica: DataFrame, log: DataFrame) -> DataFrame:
    return ops.apply_sequence(replica, ops.applicable(log), LABEL_KEYS, label_image())


def replicate_and_acknowledge(replica: DataFrame, log: DataFrame, store: str) -> DataFrame:
    """Three-phase apply of the whole log, then acknowledgement.

    The log is read once and kept, so exactly the changes that were applied are
    acknowledged, even if the source grows meanwhile. The new replica is
    published as a version recording the last applied ``seq``; only then is the
    log rewritten without the rows consumed. If the apply fails nothing is
    acknowledged, and the next run reads the same rows.
    """
    return _apply_and_acknowledge(materialize(log), lambda read: ops.apply_phased(replica, ops.applicable(read), LABEL_KEYS, LABEL_KEYS, label_image()), store, "lot_labels", "label_changes")


def replicate_and_acknowledge_holds(log: DataFrame, store: str) -> DataFrame:
    """As ``replicate_and_acknowledge``, from the hold log into an empty replica."""
    return _apply_and_acknowledge(materialize(log), phased_holds, store, "lot_holds", "hold_changes")


def _apply_and_acknowledge(log: DataFrame, apply: Callable[[DataFrame], DataFrame], store: str, replica: str, changes: str) -> DataFrame:
    position = ops.applicable(log).agg(F.max("seq")).first()[0]
    target = publish_version(apply(log), f"{store}/{replica}", position)
    publish_version(ops.ack_changes(log, position), f"{store}/{changes}")
    return log.sparkSession.read.parquet(target)


def replicate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Three-phase replication of the label log; returns the published replica."""
    store = run_folder(spark, "replicate_labels")
    return replicate_and_acknowledge(load(spark, root, "lot_labels"), load(spark, root, "label_changes"), store)


def replicate_labels_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Label replica where the last change per lot wins."""
    return sequence_labels(load(spark, root, "lot_labels"), load(spark, root, "label_changes"))


def replicate_labels_daily(spark: SparkSession, root: str) -> DataFrame:
    """Label replica after daily three-phase runs, one per calendar day of the log."""
    return phased_labels(load(spark, root, "lot_labels"), load(spark, root, "label_changes"), daily=True)


def remaining_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Log rows left after applying and acknowledging the whole log."""
    log = load(spark, root, "label_changes")
    return ops.ack_changes(log, ops.applicable(log).agg(F.max("seq")).first()[0])


def replicate_holds(spark: SparkSession, root: str) -> DataFrame:
    """Three-phase replication of the hold log into an empty replica; published."""
    return replicate_and_acknowledge_holds(load(spark, root, "hold_changes"), run_folder(spark, "replicate_holds"))


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each lot's label with its validity period."""
    log = ops.applicable(load(spark, root, "label_changes"))
    return ops.versions(load(spark, root, "lot_labels"), log, "lot_no", label_image())


def withdraw(replica: DataFrame, withdrawn: DataFrame, table: str) -> DataFrame:
    """Removes the lots of ``withdrawn`` MES orders (mo_no) from ``replica`` and publishes the rest as a new version.

    ``replica`` lies in buckets of ``mo_no``, so it is not shuffled, however many orders are withdrawn.
    """
    return publish_buckets(delete_by_keys(replica, withdrawn, ["mo_no"]), table, "mo_no", LABEL_BUCKETS)


def withdraw_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label replica without the lots of deleted work orders."""
    table, labels = f"{run_folder(spark, 'withdraw_labels')}/lot_labels", load(spark, root, "lot_labels")
    replica = publish_buckets(labels.withColumn("mo_no", lot_prefix(F.col("lot_no"))), table, "mo_no", LABEL_BUCKETS)
    return withdraw(replica, withdrawn_mes_orders(load(spark, root, "work_orders")), table).select(labels.columns)


def labels_to_print(spark: SparkSession, root: str) -> DataFrame:
    """Labels as they are after replication that no row of the earlier replica showed: those to print anew."""
    old = load(spark, root, "lot_labels")
    return subtract_rows(sequence_labels(old, load(spark, root, "label_changes")), old)


def typed_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """The label change log with its times as timestamps, whatever text they were written as."""
    return coerce_timestamps(load(spark, root, "label_changes"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Lots whose rows differ between the replica and its last-change-wins update.

    Only lots named by an applied change can differ, so both sides are cut to
    those lots before rows are compared; a daily log then costs a shuffle of
    the day's lots, not of the whole replica.
    """
    old = load(spark, root, "lot_labels")
    log = load(spark, root, "label_changes")
    touched = ops.applicable(log).select("lot_no").distinct()
    new = sequence_labels(old, log).join(touched, "lot_no", "left_semi")
    return ops.snapshot_diff(old.join(touched, "lot_no", "left_semi"), new, "lot_no")


def open_holds_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Open holds and the lots they block, per hold code."""
    open_holds = phased_holds(load(spark, root, "hold_changes")).filter(F.col("release_ts").isNull())
    return open_holds.groupBy("hold_code").agg(
        F.count_distinct("hold_no").alias("open_holds"), F.count_distinct("lot_no").alias("held_lots")
    )


def hold_durations(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and longest duration of released holds per hold code."""
    released = phased_holds(load(spark, root, "hold_changes")).filter(F.col("hold_ts").isNotNull() & F.col("release_ts").isNotNull())
    hours = seconds_between(F.col("hold_ts"), F.col("release_ts")) / F.lit(3600.0)
    return released.groupBy("hold_code").agg(
        F.count(F.lit(1)).alias("released"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")
    )


def duplicate_replica_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots holding several rows after three-phase replication."""
    replica = phased_labels(load(spark, root, "lot_labels"), load(spark, root, "label_changes"))
    per_row = replica.groupBy(*replica.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_lot = per_row.groupBy("lot_no").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_lot.filter(F.col("rows") > 1)


def label_churn_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten lots with the most label changes (a top-k report)."""
    counts = load(spark, root, "label_changes").groupBy("lot_no").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc("lot_no")).limit(10)
    ranked = top.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("changes"), F.asc("lot_no"))))
    return ranked.select(F.col("position").cast("int"), "lot_no", "changes")


def _normalized_log_sql(table: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    columns = []
    for part in SCHEMAS[table].split(", "):
        name, kind = part.split(" ", 1)
        if kind == "string" and name != "op":
            columns.append(f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END AS {name}")
        else:
            columns.append(name)
    exact = ", ".join(f"'{op}'" for op in ops.EXACT_OPS)
    return f"SELECT {', '.join(columns)} FROM {table} WHERE op IN ({exact})"


LABEL_LOG_SQL = f"log AS ({_normalized_log_sql('label_changes')})"
HOLD_LOG_SQL = f"log AS ({_normalized_log_sql('hold_changes')})"
_LABEL_IMAGE_SQL = """lot_no, qty AS lot_qty, product_no, customer_pn, label_text, print_count, datecode,
  CASE WHEN regexp_full_match(expire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(expire_date, '%Y-%m-%d %H:%M:%S') END AS expire_date"""
_LABEL_COLUMNS = "lot_no, lot_qty, product_no, customer_pn, label_text, print_count, datecode, expire_date"

REPLICATE_LABELS_SQL = f"""
WITH {LABEL_LOG_SQL},
img AS (
  SELECT {_LABEL_IMAGE_SQL},
         row_number() OVER (PARTITION BY lot_no ORDER BY (op = 'INSERT') DESC, seq DESC) AS rn
  FROM log WHERE op IN ('INSERT', 'UPDATE-INS')
)
SELECT * FROM lot_labels
WHERE lot_no NOT IN (SELECT lot_no FROM log WHERE op IN ('UPDATE-DEL', 'DELETE') AND lot_no IS NOT NULL)
UNION ALL
SELECT {_LABEL_COLUMNS} FROM img
WHERE rn = 1 AND (lot_no IS NULL OR lot_no NOT IN (SELECT lot_no FROM log WHERE op = 'DELETE' AND lot_no IS NOT NULL))
"""

REPLICATE_LABELS_SEQUENCE_SQL = f"""
WITH {LABEL_LOG_SQL},
last AS (SELECT *, row_number() OVER (PARTITION BY lot_no ORDER BY seq DESC) AS rn FROM log)
SELECT * FROM lot_labels WHERE lot_no NOT IN (SELECT lot_no FROM log WHERE lot_no IS NOT NULL)
UNION ALL
SELECT {_LABEL_IMAGE_SQL} FROM last WHERE rn = 1 AND op IN ('INSERT', 'UPDATE-INS')
"""

REPLICATE_LABELS_DAILY_SQL = f"""
WITH {LABEL_LOG_SQL},
dated AS (SELECT *, CAST(modify_ts AS DATE) AS day FROM log),
img AS (
  SELECT day, {_LABEL_IMAGE_SQL},
         row_number() OVER (PARTITION BY lot_no, day ORDER BY (op = 'INSERT') DESC, seq DESC) AS rn
  FROM dated WHERE op IN ('INSERT', 'UPDATE-INS')
),
updel AS (SELECT lot_no, max(day) AS day FROM dated WHERE op = 'UPDATE-DEL' GROUP BY lot_no),
del AS (SELECT lot_no, max(day) AS day FROM dated WHERE op = 'DELETE' GROUP BY lot_no)
SELECT * FROM lot_labels
WHERE lot_no NOT IN (SELECT lot_no FROM dated WHERE op IN ('UPDATE-DEL', 'DELETE') AND lot_no IS NOT NULL)
UNION ALL
SELECT img.lot_no, lot_qty, product_no, customer_pn, label_text, print_count, datecode, expire_date
FROM img LEFT JOIN updel u ON u.lot_no = img.lot_no LEFT JOIN del d ON d.lot_no = img.lot_no
WHERE rn = 1 AND (u.day IS NULL OR u.day <= img.day) AND (d.day IS NULL OR d.day < img.day)
"""

REMAINING_LABEL_CHANGES_SQL = """
SELECT * FROM label_changes WHERE op IS NULL OR op NOT IN ('INSERT', 'UPDATE-INS', 'UPDATE-DEL', 'DELETE')
"""

REPLICATE_HOLDS_SQL = f"""
WITH {HOLD_LOG_SQL},
img AS (
  SELECT *, row_number() OVER (PARTITION BY lot_no, hold_no, hold_code, equipment
                               ORDER BY (op = 'INSERT') DESC, seq DESC) AS rn
  FROM log WHERE op IN ('INSERT', 'UPDATE-INS')
)
SELECT lot_no, hold_no, hold_code, equipment, hold_reason, hold_user, hold_ts, release_ts FROM img
WHERE rn = 1 AND hold_no NOT IN (SELECT hold_no FROM log WHERE op = 'DELETE' AND hold_no IS NOT NULL)
"""

LABEL_HISTORY_SQL = f"""
WITH {LABEL_LOG_SQL},
timed AS (SELECT *, lead(modify_ts) OVER (PARTITION BY lot_no ORDER BY seq) AS valid_to FROM log),
first_change AS (SELECT lot_no, min_by(modify_ts, seq) AS valid_to FROM log GROUP BY lot_no)
SELECT l.*, CAST(NULL AS TIMESTAMP) AS valid_from, c.valid_to FROM (SELECT DISTINCT * FROM lot_labels) l LEFT JOIN first_change c ON c.lot_no = l.lot_no
UNION ALL
SELECT {_LABEL_IMAGE_SQL}, modify_ts, valid_to
FROM timed WHERE op IN ('INSERT', 'UPDATE-INS') AND (valid_to IS NULL OR valid_to > modify_ts)
"""

LABELS_TO_PRINT_SQL = f"""
WITH new AS ({REPLICATE_LABELS_SEQUENCE_SQL})
SELECT * FROM (SELECT * FROM new GROUP BY ALL HAVING count(*) = 1) EXCEPT SELECT * FROM lot_labels
"""

TYPED_LABEL_CHANGES_SQL = """
SELECT * REPLACE (CASE WHEN regexp_full_match(expire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  THEN try_cast(expire_date AS TIMESTAMP) END AS expire_date) FROM label_changes
"""

WITHDRAW_LABELS_SQL = f"""
WITH last AS ({ORDER_STATUS_CURRENT_SQL}),
withdrawn AS (
  SELECT w.mo_no FROM work_orders w JOIN last l ON l.order_no = w.order_no WHERE w.mo_no IS NOT NULL
  GROUP BY w.mo_no HAVING bool_and(coalesce(l.status = 'D', false))
)
SELECT * FROM lot_labels WHERE substr(lot_no, 1, 12) NOT IN (SELECT mo_no FROM withdrawn)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH new AS ({REPLICATE_LABELS_SEQUENCE_SQL}),
o AS (SELECT DISTINCT * FROM lot_labels),
n AS (SELECT DISTINCT * FROM new),
changed AS (
  SELECT lot_no FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
  UNION SELECT lot_no FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
)
SELECT c.lot_no,
       CASE WHEN c.lot_no NOT IN (SELECT lot_no FROM o) THEN 'INSERT'
            WHEN c.lot_no NOT IN (SELECT lot_no FROM n) THEN 'DELETE' ELSE 'UPDATE' END AS change
FROM (SELECT DISTINCT lot_no FROM changed) c
"""

OPEN_HOLDS_BY_CODE_SQL = f"""
WITH r AS ({REPLICATE_HOLDS_SQL})
SELECT hold_code, count(DISTINCT hold_no) AS open_holds, count(DISTINCT lot_no) AS held_lots
FROM r WHERE release_ts IS NULL GROUP BY hold_code
"""

HOLD_DURATIONS_SQL = f"""
WITH r AS ({REPLICATE_HOLDS_SQL})
SELECT hold_code, count(*) AS released, avg(epoch_us(release_ts - hold_ts) / 3600000000.0) AS avg_hours,
       max(epoch_us(release_ts - hold_ts) / 3600000000.0) AS max_hours
FROM r WHERE hold_ts IS NOT NULL AND release_ts IS NOT NULL GROUP BY hold_code
"""

DUPLICATE_REPLICA_LOTS_SQL = f"""
WITH r AS ({REPLICATE_LABELS_SQL}),
per_row AS (SELECT {_LABEL_COLUMNS}, count(*) AS c FROM r GROUP BY ALL)
SELECT lot_no, sum(c) AS rows, count(*) AS distinct_rows FROM per_row GROUP BY lot_no HAVING sum(c) > 1
"""

LABEL_CHURN_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lot_no) AS INTEGER) AS position, lot_no, count(*) AS changes
FROM label_changes GROUP BY lot_no ORDER BY changes DESC, lot_no LIMIT 10
"""


def hold_lot_history(spark: SparkSession, root: str) -> DataFrame:
    """Per lot of the hold replica: holds, open holds, released holds and held hours."""
    holds = phased_holds(load(spark, root, "hold_changes"))
    released = F.col("hold_ts").isNotNull() & F.col("release_ts").isNotNull()
    hours = F.when(released, seconds_between(F.col("hold_ts"), F.col("release_ts")) / F.lit(3600.0))
    return holds.groupBy("lot_no").agg(
        F.count(F.lit(1)).alias("holds"),
        F.count_if(F.col("release_ts").isNull()).alias("open_holds"),
        F.count_if(released).alias("released"),
        F.sum(hours).alias("held_hours"),
        F.min("hold_ts").alias("first_hold_ts"),
        F.max("hold_ts").alias("last_hold_ts"),
    )


HOLD_LOT_HISTORY_SQL = f"""
WITH r AS ({REPLICATE_HOLDS_SQL})
SELECT lot_no, count(*) AS holds, count(*) FILTER (WHERE release_ts IS NULL) AS open_holds,
       count(*) FILTER (WHERE hold_ts IS NOT NULL AND release_ts IS NOT NULL) AS released,
       sum(epoch_us(release_ts - hold_ts) / 3600000000.0) FILTER (WHERE hold_ts IS NOT NULL AND release_ts IS NOT NULL) AS held_hours,
       min(hold_ts) AS first_hold_ts, max(hold_ts) AS last_hold_ts
FROM r GROUP BY lot_no
"""


def label_replica_drift(spark: SparkSession, root: str) -> DataFrame:
    """Lots where three-phase replication leaves other rows than last-change-wins.

    Sizes the side effects of the phased mode (duplicated inserts, lost
    re-inserts, inserts beating later updates). Only lots named by an applied
    change can differ, so both replicas are compared on those lots only.
    ``change`` tells how the phased rows relate to the last-change rows:
    'INSERT' when only the phased replica has the lot, 'DELETE' when only the
    last-change replica has it, 'UPDATE' when both have differing rows.
    """
    start, log = load(spark, root, "lot_labels"), load(spark, root, "label_changes")
    touched = ops.applicable(log).select("lot_no").distinct()
    phased = phased_labels(start, log).join(touched, "lot_no", "left_semi")
    latest = sequence_labels(start, log).join(touched, "lot_no", "left_semi")
    return ops.snapshot_diff(latest, phased, "lot_no")


LABEL_REPLICA_DRIFT_SQL = f"""
WITH phased AS ({REPLICATE_LABELS_SQL}),
latest AS ({REPLICATE_LABELS_SEQUENCE_SQL}),
p AS (SELECT DISTINCT * FROM phased),
q AS (SELECT DISTINCT * FROM latest),
changed AS (
  SELECT lot_no FROM (SELECT * FROM p EXCEPT SELECT * FROM q)
  UNION SELECT lot_no FROM (SELECT * FROM q EXCEPT SELECT * FROM p)
)
SELECT c.lot_no,
       CASE WHEN c.lot_no NOT IN (SELECT lot_no FROM q) THEN 'INSERT'
            WHEN c.lot_no NOT IN (SELECT lot_no FROM p) THEN 'DELETE' ELSE 'UPDATE' END AS change
FROM (SELECT DISTINCT lot_no FROM changed) c
"""


def replicate_holds_daily(spark: SparkSession, root: str) -> DataFrame:
    """The hold replica after daily three-phase runs, one per calendar day of the log.

    Each day removes rows matching its 'UPDATE-DEL' images (all four image
    keys, nulls equal), appends per image key the latest 'INSERT', else the
    latest 'UPDATE-INS' image, then removes every row whose hold number has a
    'DELETE' that day. Computed in one plan over all days.
    """
    log = load(spark, root, "hold_changes")
    empty = spark.createDataFrame([], HOLD_SCHEMA)
    return ops.apply_phased(empty, ops.applicable(log), HOLD_IMAGE_KEYS, HOLD_DELETE_KEYS, hold_image(), F.to_date("modify_ts"))


REPLICATE_HOLDS_DAILY_SQL = f"""
WITH {HOLD_LOG_SQL},
dated AS (SELECT *, CAST(modify_ts AS DATE) AS day FROM log),
img AS (
  SELECT *, row_number() OVER (PARTITION BY lot_no, hold_no, hold_code, equipment, day
                               ORDER BY (op = 'INSERT') DESC, seq DESC) AS rn
  FROM dated WHERE op IN ('INSERT', 'UPDATE-INS')
),
updel AS (SELECT hold_no, max(day) AS day FROM dated WHERE op = 'UPDATE-DEL' GROUP BY hold_no),
del AS (SELECT hold_no, max(day) AS day FROM dated WHERE op = 'DELETE' GROUP BY hold_no)
SELECT i.lot_no, i.hold_no, i.hold_code, i.equipment, i.hold_reason, i.hold_user, i.hold_ts, i.release_ts
FROM img i
LEFT JOIN updel u ON u.hold_no = i.hold_no
LEFT JOIN del d ON d.hold_no = i.hold_no
WHERE i.rn = 1 AND (u.day IS NULL OR u.day <= i.day) AND (d.day IS NULL OR d.day < i.day)
"""
