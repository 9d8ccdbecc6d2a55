"""Stock-movement jobs: what must be posted, replays, watermarks, posting log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.functions.columns import seconds_between, ts_literal
from lotflow.operators import stock as ops
from lotflow.operators.watermarks import high_watermarks as watermark_row
from lotflow.operators.watermarks import incremental_scan, late_arrivals, read_watermarks
from lotflow.session import run_folder
from lotflow.sources.sinks import append_table, materialize, path_exists
from lotflow.sources.tables import load

SITE = ops.Site()
# Orders replayed by the default replay run.
REPLAY_ORDERS = ["000000000001", "000000000002", "000000000003", "000000000010"]
# Run time stamped on requests and log rows by the default posting run.
POSTING_RUN_TS = dt.datetime(2024, 3, 21, 0, 10)


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and returns still to be posted since the last successful posting."""
    w_in, w_out = read_watermarks(load(spark, root, "outcome_log"))
    return ops.stock_movements(
        load(spark, root, "receipts"), load(spark, root, "work_orders"), load(spark, root, "return_events"), SITE, w_in, w_out
    )


def high_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful receipt and return posting times."""
    return watermark_row(load(spark, root, "outcome_log"))


def incremental_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt scans newer than the receipt watermark, all columns."""
    w_in, _ = read_watermarks(load(spark, root, "outcome_log"))
    return incremental_scan(load(spark, root, "receipts"), "scan_ts", w_in)


def late_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Scans stored after the watermark with an earlier scan time: never extracted."""
    w_in, _ = read_watermarks(load(spark, root, "outcome_log"))
    late = late_arrivals(load(spark, root, "receipts"), "scan_ts", "created_ts", w_in)
    lag = F.floor(seconds_between(F.col("scan_ts"), F.col("created_ts"))).cast("bigint")
    return late.select("batch_id", "order_no", "box_no", "scan_ts", "created_ts", lag.alias("lag_seconds"))


def latest_return(spark: SparkSession, root: str) -> DataFrame:
    """Latest return event per batch and order after the return watermark."""
    _, w_out = read_watermarks(load(spark, root, "outcome_log"))
    events = load(spark, root, "return_events").filter((F.col("tenant") == SITE.tenant) & (F.col("plant") == SITE.plant))
    return ops.latest_return(incremental_scan(events, "event_ts", w_out))


def cancel_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Return moves made redundant by an earlier combined move, whole history."""
    return ops.superseded_returns(load(spark, root, "receipts"), load(spark, root, "return_events"), SITE)


def replay_orders(spark: SparkSession, root: str) -> DataFrame:
    """Receipt moves of the listed orders, to resend them."""
    return ops.replay_orders(
        load(spark, root, "receipts"), load(spark, root, "work_orders"), load(spark, root, "return_events"), SITE, REPLAY_ORDERS
    )


def expand_actions(spark: SparkSession, root: str) -> DataFrame:
    """Service calls of the pending moves, in posting order per order."""
    return ops.expand_actions(stock_movements(spark, root))


def render_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request messages of the pending calls."""
    return ops.render_requests(expand_actions(spark, root), POSTING_RUN_TS)


def compact_log(spark: SparkSession, root: str) -> DataFrame:
    """The posting log condensed to failures and the latest successes."""
    return ops.compact_log(load(spark, root, "outcome_log"))


def attribute_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Posting-log rows rebuilt from the logged calls.

    The log's receipt rows act as receipt calls (keyed by box) and its return
    rows as return calls (keyed by order); each logged move then takes the
    latest outcome of its box or order.
    """
    log = load(spark, root, "outcome_log").filter(F.col("direction").isin("IN", "OUT"))
    calls = log.select(
        F.when(F.col("direction") == "IN", F.lit("RECEIPT")).otherwise(F.lit("RETURN")).alias("action"),
        "order_no",
        "box_no",
        "event_ts",
        (F.col("status") == "SUCCESS").alias("success"),
        "message",
    )
    moves = log.select(*ops.MOVE_COLUMNS).distinct()
    return ops.attribute_outcomes(moves, calls, POSTING_RUN_TS)


def net_stock_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Received minus returned quantity per work order, double scans counted once."""
    received = (
        load(spark, root, "receipts").filter(F.col("scan_status") == "F").distinct()
        .groupBy("order_no").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("received_qty"))
    )
    returned = (
        load(spark, root, "return_events").distinct()
        .groupBy("order_no").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("returned_qty"))
    )
    joined = received.join(returned, "order_no", "full_outer")
    rec, ret = F.coalesce("received_qty", F.lit(0)).cast("bigint"), F.coalesce("returned_qty", F.lit(0)).cast("bigint")
    return joined.select("order_no", rec.alias("received_qty"), ret.alias("returned_qty"), (rec - ret).alias("net_qty"))


def box_last_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Latest posting outcome and attempt count of every box."""
    log = load(spark, root, "outcome_log").filter(F.col("box_no").isNotNull())
    top = log.groupBy("box_no").agg(
        F.max(F.struct("event_ts", "run_ts", "status", "message", "order_no")).alias("_top"), F.count(F.lit(1)).alias("attempts")
    )
    return top.select("box_no", "_top.order_no", "_top.event_ts", "_top.status", "_top.message", "attempts")


def posting_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and failure share per day and direction."""
    log = load(spark, root, "outcome_log").filter(F.col("event_ts").isNotNull())
    grouped = log.groupBy(F.to_date("event_ts").alias("day"), "direction").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "FAIL").alias("failures")
    )
    return grouped.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def duplicate_scans(spark: SparkSession, root: str) -> DataFrame:
    """Receipt rows stored more than once, with their number of copies."""
    receipts = load(spark, root, "receipts")
    counted = receipts.groupBy(*receipts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1)


def distinct_boxes_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct boxes received per plant and day (HyperLogLog++)."""
    scans = load(spark, root, "receipts").filter((F.col("scan_status") == "F") & F.col("scan_ts").isNotNull())
    return scans.groupBy("plant", F.to_date("scan_ts").alias("day")).agg(
        F.approx_count_distinct("box_no", rsd=0.01).alias("boxes")
    )


_WATERMARKS_SQL = """
wm AS (
  SELECT date_trunc('second', max(CASE WHEN direction = 'IN' THEN event_ts END)) AS w_in,
         coalesce(date_trunc('second', max(CASE WHEN direction = 'OUT' THEN event_ts END)),
                  date_trunc('second', max(CASE WHEN direction = 'IN' THEN event_ts END))) AS w_out
  FROM outcome_log WHERE status = 'SUCCESS'
)"""

HIGH_WATERMARKS_SQL = f"WITH {_WATERMARKS_SQL} SELECT w_in AS in_watermark, w_out AS out_watermark FROM wm"

STOCK_MOVEMENTS_SQL = f"""
WITH {_WATERMARKS_SQL},
scope AS (
  SELECT order_no, coalesce(bool_or(controller = 'K2A'), false) AS scoped,
         bool_or(status IS DISTINCT FROM 'D') AS live
  FROM work_orders WHERE plant = 'P100' GROUP BY order_no
),
rec AS (
  SELECT r.order_no, r.box_no, r.customer_lot, r.scan_ts AS event_ts,
         CASE WHEN EXISTS (SELECT 1 FROM return_events e WHERE e.plant = 'P100' AND e.batch_id = r.batch_id)
              THEN 'IN_OUT' ELSE 'IN' END AS direction
  FROM receipts r, wm
  WHERE r.scan_status = 'F' AND r.tenant = '800' AND r.plant = 'P100' AND r.box_no IS NOT NULL
    AND r.scan_ts > wm.w_in AND r.order_no IN (SELECT order_no FROM scope WHERE scoped AND live)
),
ret AS (
  SELECT e.order_no, max(e.event_ts) AS event_ts
  FROM return_events e, wm
  WHERE e.tenant = '800' AND e.plant = 'P100' AND e.event_ts > wm.w_out
    AND e.order_no IN (SELECT order_no FROM scope WHERE scoped)
  GROUP BY e.batch_id, e.order_no
),
first_combined AS (SELECT order_no, min(event_ts) AS f FROM rec WHERE direction = 'IN_OUT' GROUP BY order_no)
SELECT DISTINCT * FROM (
  SELECT order_no, box_no, customer_lot, event_ts, direction FROM rec
  UNION ALL
  SELECT ret.order_no, NULL::VARCHAR, NULL::VARCHAR, ret.event_ts, 'OUT'
  FROM ret LEFT JOIN first_combined fc ON fc.order_no = ret.order_no
  WHERE fc.f IS NULL OR ret.event_ts <= fc.f
)
"""

INCREMENTAL_RECEIPTS_SQL = f"WITH {_WATERMARKS_SQL} SELECT r.* FROM receipts r, wm WHERE r.scan_ts > wm.w_in"

LATE_RECEIPTS_SQL = f"""
WITH {_WATERMARKS_SQL}
SELECT r.batch_id, r.order_no, r.box_no, r.scan_ts, r.created_ts,
       CAST(floor(epoch_us(r.created_ts - r.scan_ts) / 1000000) AS BIGINT) AS lag_seconds
FROM receipts r, wm WHERE r.scan_ts <= wm.w_in AND r.created_ts > wm.w_in
"""

LATEST_RETURN_SQL = f"""
WITH {_WATERMARKS_SQL}
SELECT e.batch_id, e.order_no, max(e.event_ts) AS event_ts
FROM return_events e, wm
WHERE e.tenant = '800' AND e.plant = 'P100' AND e.event_ts > wm.w_out
GROUP BY e.batch_id, e.order_no
"""

CANCEL_SUPERSEDED_SQL = """
WITH combined AS (
  SELECT r.order_no, min(r.scan_ts) AS first_combined_ts FROM receipts r
  WHERE r.scan_status = 'F' AND r.tenant = '800' AND r.plant = 'P100' AND r.box_no IS NOT NULL AND r.scan_ts IS NOT NULL
    AND r.batch_id IN (SELECT batch_id FROM return_events WHERE plant = 'P100')
  GROUP BY r.order_no
),
ret AS (
  SELECT DISTINCT order_no, event_ts FROM (
    SELECT batch_id, order_no, max(event_ts) AS event_ts FROM return_events
    WHERE tenant = '800' AND plant = 'P100' AND event_ts IS NOT NULL GROUP BY batch_id, order_no)
)
SELECT ret.order_no, ret.event_ts, c.first_combined_ts
FROM ret JOIN combined c ON c.order_no = ret.order_no WHERE ret.event_ts > c.first_combined_ts
"""

REPLAY_ORDERS_SQL = """
SELECT DISTINCT r.order_no, r.box_no, r.customer_lot, r.scan_ts AS event_ts,
       CASE WHEN r.batch_id IN (SELECT batch_id FROM return_events WHERE plant = 'P100') THEN 'IN_OUT' ELSE 'IN' END AS direction
FROM receipts r
WHERE r.order_no IN ('000000000001', '000000000002', '000000000003', '000000000010')
  AND r.scan_status = 'F' AND r.tenant = '800' AND r.plant = 'P100' AND r.box_no IS NOT NULL AND r.scan_ts IS NOT NULL
  AND r.order_no NOT IN (
    SELECT order_no FROM work_orders WHERE plant = 'P100' GROUP BY order_no
    HAVING bool_and(coalesce(status = 'D', false)))
"""

EXPAND_ACTIONS_SQL = f"""
WITH moves AS ({STOCK_MOVEMENTS_SQL})
SELECT order_no, box_no, customer_lot, event_ts, direction, 'RECEIPT' AS action, 1 AS step FROM moves WHERE direction IN ('IN', 'IN_OUT')
UNION ALL
SELECT order_no, box_no, customer_lot, event_ts, direction, 'RETURN', CASE WHEN direction = 'OUT' THEN 1 ELSE 2 END
FROM moves WHERE direction IN ('OUT', 'IN_OUT')
"""

COMPACT_LOG_SQL = """
WITH latest AS (
  SELECT direction, max(event_ts) AS ts FROM outcome_log
  WHERE status = 'SUCCESS' AND direction IN ('IN', 'OUT') GROUP BY direction
)
SELECT o.* FROM outcome_log o LEFT JOIN latest l ON l.direction = o.direction
WHERE o.direction IN ('IN', 'OUT') AND (o.status = 'FAIL' OR (o.status = 'SUCCESS' AND o.event_ts = l.ts))
"""

NET_STOCK_PER_ORDER_SQL = """
WITH rec AS (
  SELECT order_no, sum(coalesce(qty, 0)) AS q FROM (SELECT DISTINCT * FROM receipts WHERE scan_status = 'F') GROUP BY order_no
),
ret AS (SELECT order_no, sum(coalesce(qty, 0)) AS q FROM (SELECT DISTINCT * FROM return_events) GROUP BY order_no)
SELECT coalesce(rec.order_no, ret.order_no) AS order_no,
       CAST(coalesce(rec.q, 0) AS BIGINT) AS received_qty, CAST(coalesce(ret.q, 0) AS BIGINT) AS returned_qty,
       CAST(coalesce(rec.q, 0) - coalesce(ret.q, 0) AS BIGINT) AS net_qty
FROM rec FULL OUTER JOIN ret ON rec.order_no = ret.order_no
"""

BOX_LAST_OUTCOME_SQL = """
SELECT box_no, order_no, event_ts, status, message, attempts FROM (
  SELECT *, count(*) OVER (PARTITION BY box_no) AS attempts,
         row_number() OVER (PARTITION BY box_no ORDER BY event_ts DESC NULLS LAST, run_ts DESC NULLS LAST,
                            status DESC NULLS LAST, message DESC NULLS LAST, order_no DESC NULLS LAST) AS rn
  FROM outcome_log WHERE box_no IS NOT NULL)
WHERE rn = 1
"""

POSTING_FAILURE_RATES_SQL = """
SELECT CAST(event_ts AS DATE) AS day, direction, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAIL') AS failures,
       (count(*) FILTER (WHERE status = 'FAIL'))::DOUBLE / count(*) AS failure_rate
FROM outcome_log WHERE event_ts IS NOT NULL GROUP BY ALL
"""

DUPLICATE_SCANS_SQL = """
SELECT *, count(*) AS copies FROM receipts GROUP BY ALL HAVING count(*) > 1
"""

DISTINCT_BOXES_PER_DAY_APPROX_SQL = """
SELECT plant, CAST(scan_ts AS DATE) AS day, count(DISTINCT box_no) AS boxes
FROM receipts WHERE scan_status = 'F' AND scan_ts IS NOT NULL GROUP BY ALL
"""


def post_movements(moves: DataFrame, send, run_ts: dt.datetime, folder: str) -> DataFrame:
    """Renders, sends and logs pending moves; returns the log rows appended.

    The requests are written to an outbox first, so the calls made and the
    log rows derive from one stable set even if a task is retried. Calls of
    one order go out in time and step order from one task. Replies are
    written before they are used, then attributed to the moves, compacted
    as the posting log keeps them, and appended to ``folder/outcome_log``,
    which all runs share; the next run's watermarks come from that log. Each
    run keeps its moves, calls and replies in a folder of its own.
    """
    spark = moves.sparkSession
    log, folder = f"{folder}/outcome_log", f"{folder}/runs/{uuid.uuid4().hex}"
    moves.write.mode("errorifexists").parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    requests = ops.render_requests(ops.expand_actions(moves), run_ts)
    requests.write.mode("errorifexists").parquet(f"{folder}/outbox")
    outbox = spark.read.parquet(f"{folder}/outbox")
    ordered = outbox.repartition("order_no").sortWithinPartitions("order_no", "event_ts", "step", "box_no")
    ops.post_in_order(ordered, send).write.mode("errorifexists").parquet(f"{folder}/responses")
    replies = ops.parse_responses(spark.read.parquet(f"{folder}/responses"))
    calls = outbox.join(replies, "transaction_id", "inner").select("action", "order_no", "box_no", "event_ts", "success", "message")
    log_rows = ops.compact_log(ops.attribute_outcomes(moves, calls, run_ts))
    log_rows.write.mode("append").parquet(log)
    return spark.read.parquet(log)


def posting_outcomes_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per work order in the posting log: attempts, failures, boxes and the latest outcome.

    Only receipt and return rows ('IN', 'OUT') count. The latest outcome is
    the row with the greatest event time, then run time, then status.
    """
    log = load(spark, root, "outcome_log").filter(F.col("direction").isin("IN", "OUT"))
    grouped = log.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAIL").alias("failures"),
        F.count_distinct("box_no").alias("boxes"),
        F.max(F.struct("event_ts", "run_ts", "status")).alias("_last"),
    )
    return grouped.select(
        "order_no", "attempts", "failures", "boxes", F.col("_last.event_ts").alias("last_event_ts"), F.col("_last.status").alias("last_status")
    )


POSTING_OUTCOMES_BY_ORDER_SQL = """
SELECT order_no, attempts, failures, boxes, last_event_ts, last_status FROM (
  SELECT order_no, count(*) OVER w AS attempts, count(*) FILTER (WHERE status = 'FAIL') OVER w AS failures,
         event_ts AS last_event_ts, status AS last_status,
         row_number() OVER (PARTITION BY order_no ORDER BY event_ts DESC NULLS LAST, run_ts DESC NULLS LAST,
                            status DESC NULLS LAST) AS rn
  FROM outcome_log WHERE direction IN ('IN', 'OUT')
  WINDOW w AS (PARTITION BY order_no)
) x JOIN (
  SELECT order_no AS o, count(DISTINCT box_no) AS boxes FROM outcome_log WHERE direction IN ('IN', 'OUT') GROUP BY 1
) b ON b.o = x.order_no
WHERE rn = 1
"""


def box_posting_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per box: first finished scan, first successful receipt posting run, hours between.

    Boxes count when they have both; the posting time is the run time of the
    earliest successful 'IN' log row of the box.
    """
    scans = load(spark, root, "receipts").filter(
        (F.col("scan_status") == "F") & F.col("box_no").isNotNull() & F.col("scan_ts").isNotNull()
    ).groupBy("box_no").agg(F.min("scan_ts").alias("first_scan_ts"))
    posted = load(spark, root, "outcome_log").filter(
        (F.col("status") == "SUCCESS") & (F.col("direction") == "IN") & F.col("box_no").isNotNull() & F.col("run_ts").isNotNull()
    ).groupBy("box_no").agg(F.min("run_ts").alias("first_posted_ts"))
    joined = scans.join(posted, "box_no", "inner")
    return joined.withColumn("latency_hours", seconds_between(F.col("first_scan_ts"), F.col("first_posted_ts")) / F.lit(3600.0))


BOX_POSTING_LATENCY_SQL = """
WITH s AS (
  SELECT box_no, min(scan_ts) AS first_scan_ts FROM receipts
  WHERE scan_status = 'F' AND box_no IS NOT NULL AND scan_ts IS NOT NULL GROUP BY box_no
),
p AS (
  SELECT box_no, min(run_ts) AS first_posted_ts FROM outcome_log
  WHERE status = 'SUCCESS' AND direction = 'IN' AND box_no IS NOT NULL AND run_ts IS NOT NULL GROUP BY box_no
)
SELECT s.box_no, s.first_scan_ts, p.first_posted_ts,
       epoch_us(p.first_posted_ts - s.first_scan_ts) / 3600000000.0 AS latency_hours
FROM s JOIN p ON p.box_no = s.box_no
"""


def order_receipt_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per work order: finished boxes never posted successfully, and the oldest of their scans.

    A box counts as posted once the posting log holds a successful 'IN' row
    for it. Orders without unposted boxes give no row.
    """
    scans = load(spark, root, "receipts").filter(
        (F.col("scan_status") == "F") & F.col("box_no").isNotNull() & F.col("scan_ts").isNotNull()
    )
    posted = load(spark, root, "outcome_log").filter(
        (F.col("status") == "SUCCESS") & (F.col("direction") == "IN") & F.col("box_no").isNotNull()
    ).select("box_no").distinct()
    waiting = scans.join(posted, "box_no", "left_anti")
    return waiting.groupBy("order_no").agg(
        F.count_distinct("box_no").alias("unposted_boxes"), F.min("scan_ts").alias("oldest_scan_ts")
    )


ORDER_RECEIPT_BACKLOG_SQL = """
SELECT order_no, count(DISTINCT box_no) AS unposted_boxes, min(scan_ts) AS oldest_scan_ts
FROM receipts r
WHERE scan_status = 'F' AND box_no IS NOT NULL AND scan_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM outcome_log o WHERE o.status = 'SUCCESS' AND o.direction = 'IN' AND o.box_no = r.box_no)
GROUP BY order_no
"""


def recorded_outcomes(moves: DataFrame, replies: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct posting-log rows for ``moves`` from the service's recorded ``replies``.

    A receipt reply, and a failed return reply that names a box, tells of
    every move of that box; any other return reply of every move of its
    order. Equal outcomes of a box or order are merged before the join.
    """
    body = F.replace(F.replace(F.coalesce("body", F.lit("")), F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    found = lambda tag: F.regexp_extract(body, f"(?s)<{tag}>(.*?)</{tag}>", 1)
    done = F.coalesce((F.col("http_status") == 200) & (found("result") == "success"), F.lit(False))
    message = F.when(F.regexp_like(body, F.lit("(?s)<sysmsg>.*?</sysmsg>")), found("sysmsg")).otherwise("XML")
    told = replies.filter(F.col("direction").isin("IN", "OUT")).select(
        "order_no", "box_no", "direction", F.when(done, "SUCCESS").otherwise("FAIL").alias("status"), message.alias("message")
    )
    by_box = (F.col("direction") == "IN") | ((F.col("status") == "FAIL") & F.col("box_no").isNotNull())
    outcome = ["status", "direction", "message"]
    moves = moves.select("order_no", "box_no", "customer_lot", "event_ts").distinct()
    boxes = moves.join(told.filter(by_box).select("box_no", *outcome).distinct(), "box_no")
    orders = moves.join(told.filter(~by_box).select("order_no", *outcome).distinct(), "order_no")
    rows = boxes.select(*moves.columns, *outcome).union(orders.select(*moves.columns, *outcome)).distinct()
    return rows.withColumn("run_ts", ts_literal(run_ts))


def log_posting_run(
    receipts: DataFrame, work_orders: DataFrame, returns: DataFrame, log: DataFrame, replies: DataFrame, store: str, run_ts: dt.datetime
) -> DataFrame:
    """Appends one run's outcomes to the posting log in ``store``; returns the rows added.

    ``log`` holds what was posted before ``store`` was begun. Watermarks come
    from both, so the next run with this store resumes after this one.
    """
    spark, added = log.sparkSession, f"{store}/outcome_log"
    columns = [*ops.MOVE_COLUMNS[:4], "status", "direction", "message", "run_ts"]
    log = log.select(*columns)
    if path_exists(spark, added):
        log = log.unionByName(spark.read.parquet(added))
    moves = ops.stock_movements(receipts, work_orders, returns, SITE, *read_watermarks(log))
    rows = materialize(ops.compact_log(materialize(recorded_outcomes(moves, replies, run_ts))).select(*columns))
    append_table(rows, added)
    return rows


def record_posting_run(spark: SparkSession, root: str) -> DataFrame:
    """Logs the recorded replies to the pending moves in a new store; returns the rows added."""
    tables = [load(spark, root, t) for t in ("receipts", "work_orders", "return_events", "outcome_log", "service_replies")]
    return log_posting_run(*tables, run_folder(spark, "record_posting_run"), POSTING_RUN_TS)


RECORD_POSTING_RUN_SQL = f"""
WITH moves AS (SELECT DISTINCT order_no, box_no, customer_lot, event_ts FROM ({STOCK_MOVEMENTS_SQL})),
body AS (SELECT *, replace(replace(coalesce(body, ''), '&lt;', '<'), '&gt;', '>') AS b FROM service_replies),
told AS (
  SELECT order_no, box_no, direction,
         CASE WHEN http_status = 200 AND regexp_extract(b, '<result>(.*?)</result>', 1, 's') = 'success' THEN 'SUCCESS' ELSE 'FAIL' END AS status,
         CASE WHEN regexp_matches(b, '<sysmsg>.*?</sysmsg>', 's') THEN regexp_extract(b, '<sysmsg>(.*?)</sysmsg>', 1, 's') ELSE 'XML' END AS message
  FROM body
),
rows AS (
  SELECT DISTINCT m.*, t.status, t.direction, t.message FROM moves m JOIN told t
  ON CASE WHEN t.direction = 'IN' OR (t.status = 'FAIL' AND t.box_no IS NOT NULL) THEN t.box_no = m.box_no ELSE t.order_no = m.order_no END
)
SELECT *, TIMESTAMP '2024-03-21 00:10:00' AS run_ts FROM rows r
WHERE status = 'FAIL' OR event_ts = (SELECT max(event_ts) FROM rows x WHERE x.status = 'SUCCESS' AND x.direction = r.direction)
"""
