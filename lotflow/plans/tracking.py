"""Order and material tracking: work in progress, held orders, lot traces and scrap by material."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.operators.orders import FINISHED, process_steps
from lotflow.plans.replication import REPLICATE_HOLDS_SQL, phased_holds
from lotflow.plans.stock import NET_STOCK_PER_ORDER_SQL, net_stock_per_order
from lotflow.sources.tables import load

# First and last day of the default work-in-progress report.
WIP_DAYS = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def daily_wip(work_orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders and planned quantity per day, plant and status, as they stood at the end of each day.

    Each order is reduced to its last status per day it changed on. A status
    then adds the order on that day and takes it away on the day of the next,
    so the running sums need one row per plant, status and day, and no order
    is repeated for every day it waits.
    """
    order = ["plant", "order_no"]
    day = F.greatest(F.to_date("status_ts"), F.lit(first))
    per_day = work_orders.withColumn("day", F.when(F.col("status_ts").isNotNull(), day)).groupBy(*order, "day").agg(
        F.max(F.struct("status_ts", "status")).alias("_last"), F.max("planned_qty").alias("_planned")
    )
    following = Window.partitionBy(*order).orderBy("day")
    spans = per_day.select(
        "plant", F.col("_last.status").alias("status"), "day", F.lead("day").over(following).alias("_end"),
        F.coalesce(F.max("_planned").over(Window.partitionBy(*order)), F.lit(0)).alias("_qty"),
    ).filter(F.col("day") <= F.lit(last))
    change = lambda at, sign: F.struct(F.col(at).alias("day"), F.lit(sign).alias("n"), (F.col("_qty") * sign).alias("qty"))
    changes = spans.select("plant", "status", F.inline(F.array(change("day", 1), change("_end", -1))))
    steps = changes.filter("day is not null").groupBy("plant", "status", "day").agg(F.sum("n").alias("n"), F.sum("qty").alias("qty"))
    running = Window.partitionBy("plant", "status").orderBy("day")
    levels = steps.select(
        "plant", "status", "day", F.sum("n").over(running).alias("orders"), F.sum("qty").over(running).alias("planned_qty"),
        F.date_sub(F.coalesce(F.lead("day").over(running), F.date_add(F.lit(last), 1)), 1).alias("_until"),
    ).filter((F.col("orders") > 0) & (F.col("day") <= F.lit(last)))
    days = F.explode(F.sequence("day", F.least("_until", F.lit(last))))
    return levels.select(days.alias("day"), "plant", "status", "orders", "planned_qty")


def wip_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Work in progress at the end of each day of the default period."""
    return daily_wip(load(spark, root, "work_orders"), *WIP_DAYS)


def blocked_orders(holds: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Finished orders with lots still on hold, so that they are not closed too early."""
    still_open = holds.filter(F.col("release_ts").isNull()).groupBy(F.substring("lot_no", 1, 12).alias("mo_no")).agg(
        F.count_distinct("hold_no").alias("open_holds"), F.count_distinct("lot_no").alias("held_lots"), F.min("hold_ts").alias("oldest_hold_ts")
    )
    finished = work_orders.filter(F.col("status") == FINISHED).select("order_no", "mo_no").distinct()
    return finished.join(still_open, "mo_no").select("order_no", "mo_no", "open_holds", "held_lots", "oldest_hold_ts")


def orders_blocked_by_holds(spark: SparkSession, root: str) -> DataFrame:
    """Finished orders blocked by the open holds of the replicated hold table."""
    return blocked_orders(phased_holds(load(spark, root, "hold_changes")), load(spark, root, "work_orders"))


def material_lot_trace(spark: SparkSession, root: str) -> DataFrame:
    """Work orders that used each material lot, and their finished stock, for recalls."""
    used = load(spark, root, "confirmations").select("order_no", "event_ts", F.inline("components"))
    lots = used.filter("material is not null and material_lot is not null").groupBy(
        F.col("material").alias("component_material"), "material_lot", "order_no"
    ).agg(F.min("event_ts").alias("first_used_ts"), F.max("event_ts").alias("last_used_ts"))
    boxes = load(spark, root, "receipts").filter(F.col("scan_status") == "F").groupBy("order_no").agg(F.count_distinct("box_no").alias("boxes"))
    stock = net_stock_per_order(spark, root).select("order_no", "net_qty")
    return lots.join(boxes, "order_no", "left").join(stock, "order_no", "left").select(
        "component_material", "material_lot", "order_no", "first_used_ts", "last_used_ts",
        F.coalesce("boxes", F.lit(0)).alias("boxes"), F.coalesce("net_qty", F.lit(0)).alias("net_qty"),
    )


def component_scrap(confirmations: DataFrame) -> DataFrame:
    """Scrap rate per operation of rows that used a material against that of its other rows.

    The other rows' sums are the operation's less those of the material, which
    decimals give exactly; no row is compared with every material.
    """
    zero = F.lit(0).cast("decimal(13,3)")
    rows = confirmations.select(
        "operation_no", F.coalesce("scrap_qty", zero).alias("scrap"), (F.coalesce("yield_qty", zero) + F.coalesce("scrap_qty", zero)).alias("input"),
        F.array_distinct(F.col("components.material")).alias("materials"),
    )
    sums = [F.sum("scrap").alias("scrap"), F.sum("input").alias("input")]
    every = rows.groupBy(F.col("operation_no").alias("_op")).agg(F.sum("scrap").alias("all_scrap"), F.sum("input").alias("all_input"))
    using = rows.select("operation_no", "scrap", "input", F.explode("materials").alias("component_material"))
    using = using.filter("component_material is not null").groupBy("operation_no", "component_material").agg(F.count("*").alias("confirmations"), *sums)
    rate = lambda scrap, total: F.when(total != 0, scrap.cast("double") / total.cast("double"))
    rates = using.join(every, F.col("operation_no").eqNullSafe(F.col("_op"))).select(
        "operation_no", "component_material", "confirmations", rate(F.col("scrap"), F.col("input")).alias("scrap_rate"),
        rate(F.col("all_scrap") - F.col("scrap"), F.col("all_input") - F.col("input")).alias("other_scrap_rate"),
    )
    return rates.withColumn("ratio", F.when(F.col("other_scrap_rate") != 0, F.col("scrap_rate") / F.col("other_scrap_rate")))


def scrap_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Scrap with and without each component material, to find suspect materials."""
    return component_scrap(load(spark, root, "confirmations"))


WIP_BY_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)),
planned AS (SELECT plant, order_no, coalesce(max(planned_qty), 0) AS qty FROM work_orders GROUP BY ALL),
ranked AS (
  SELECT day, plant, order_no, status,
         row_number() OVER (PARTITION BY day, plant, order_no ORDER BY status_ts DESC, status DESC NULLS LAST) AS rn
  FROM days JOIN work_orders ON status_ts < day + INTERVAL 1 DAY
)
SELECT day, r.plant, status, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS planned_qty
FROM ranked r JOIN planned p ON p.plant IS NOT DISTINCT FROM r.plant AND p.order_no IS NOT DISTINCT FROM r.order_no
WHERE rn = 1 GROUP BY ALL
"""

ORDERS_BLOCKED_BY_HOLDS_SQL = f"""
WITH r AS ({REPLICATE_HOLDS_SQL})
SELECT w.order_no, w.mo_no, count(DISTINCT hold_no) AS open_holds, count(DISTINCT lot_no) AS held_lots, min(hold_ts) AS oldest_hold_ts
FROM (SELECT DISTINCT order_no, mo_no FROM work_orders WHERE status = '99') w
JOIN r ON substr(r.lot_no, 1, 12) = w.mo_no WHERE r.release_ts IS NULL GROUP BY ALL
"""

MATERIAL_LOT_TRACE_SQL = f"""
WITH net AS ({NET_STOCK_PER_ORDER_SQL}),
used AS (SELECT order_no, event_ts, unnest(components) AS c FROM confirmations),
lots AS (
  SELECT c.material AS m, c.material_lot AS l, order_no, min(event_ts) AS a, max(event_ts) AS z
  FROM used WHERE c.material IS NOT NULL AND c.material_lot IS NOT NULL GROUP BY ALL
)
SELECT m, l, order_no, a, z,
       (SELECT count(DISTINCT box_no) FROM receipts r WHERE r.scan_status = 'F' AND r.order_no = lots.order_no) AS boxes,
       coalesce((SELECT max(net_qty) FROM net WHERE net.order_no = lots.order_no), 0) AS net_qty
FROM lots
"""

SCRAP_BY_COMPONENT_SQL = """
WITH c AS (
  SELECT operation_no AS op, coalesce(scrap_qty, 0) AS s, coalesce(yield_qty, 0) + coalesce(scrap_qty, 0) AS i,
         coalesce(list_transform(components, lambda x: x.material), []) AS ms
  FROM confirmations
),
pairs AS (SELECT DISTINCT op, m FROM (SELECT op, unnest(ms) AS m FROM c) WHERE m IS NOT NULL),
sums AS (
  SELECT pairs.op, m, count(*) FILTER (WHERE list_contains(ms, m)) AS n,
         CAST(sum(s) FILTER (WHERE list_contains(ms, m)) AS DOUBLE) / nullif(CAST(sum(i) FILTER (WHERE list_contains(ms, m)) AS DOUBLE), 0) AS a,
         CAST(sum(s) FILTER (WHERE NOT list_contains(ms, m)) AS DOUBLE) / nullif(CAST(sum(i) FILTER (WHERE NOT list_contains(ms, m)) AS DOUBLE), 0) AS b
  FROM pairs JOIN c ON c.op IS NOT DISTINCT FROM pairs.op GROUP BY ALL
)
SELECT op, m, n, a, b, a / nullif(b, 0) FROM sums
"""


def order_process_map(spark: SparkSession, root: str) -> DataFrame:
    """How work orders flow from step to step: how often one activity follows another, in how many orders, after how long."""
    work_orders, confirmations, receipts, returns = (load(spark, root, t) for t in ("work_orders", "confirmations", "receipts", "return_events"))
    event = lambda df, activity, ts: df.select("order_no", activity.alias("activity"), F.col(ts).alias("ts"))
    return process_steps(
        event(work_orders.filter("status is not null"), F.concat(F.lit("STATUS "), "status"), "status_ts")
        .unionByName(event(confirmations, F.concat(F.lit("OPERATION "), "operation_no"), "event_ts"))
        .unionByName(event(receipts.filter("scan_status = 'F'"), F.lit("RECEIPT"), "scan_ts"))
        .unionByName(event(returns, F.lit("RETURN"), "event_ts"))
    )


ORDER_PROCESS_MAP_SQL = """
WITH events AS (
  SELECT order_no, 'STATUS ' || status AS activity, status_ts AS ts FROM work_orders WHERE status IS NOT NULL
  UNION SELECT order_no, 'OPERATION ' || operation_no, event_ts FROM confirmations
  UNION SELECT order_no, 'RECEIPT', scan_ts FROM receipts WHERE scan_status = 'F'
  UNION SELECT order_no, 'RETURN', event_ts FROM return_events
),
pairs AS (
  SELECT order_no, activity, lead(activity) OVER w AS next, epoch_us(lead(ts) OVER w - ts) AS us
  FROM events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY order_no ORDER BY ts, activity)
)
SELECT activity, next, count(*), count(DISTINCT order_no), avg(us) / 3600000000.0 FROM pairs WHERE next IS NOT NULL GROUP BY 1, 2
"""
