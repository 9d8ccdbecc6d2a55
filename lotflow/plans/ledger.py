"""Production-confirmation jobs: acknowledgements, ledger upkeep and submission."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.functions.timeparse import strict_compact_date
from lotflow.operators import ledger as ops
from lotflow.operators.stock import Site
from lotflow.session import job_folder, run_folder
from lotflow.sources.sinks import append_table, materialize, path_exists, publish_version
from lotflow.sources.tables import load

SITE = Site()
# Posting days covered by the default gating run (inclusive, 'yyyyMMdd').
FIRST_DAY, LAST_DAY = "20240301", "20240331"
# Calendar day of the default catch-up run, and the run's clock time.
TODAY = dt.date(2024, 4, 1)
RUN_TS = dt.datetime(2024, 4, 1, 0, 10)
# First posting day and orders of the default submission of chosen orders.
LISTED_FIRST_DAY = "20240311"
LISTED_ORDERS = ["000000000001", "000000000002", "000000000009", "000000000011", "999999999999"]


def _answers(spark: SparkSession, root: str, ledger: DataFrame) -> DataFrame:
    """Answers to the plant's pending confirmations.

    The first and last pending posting dates are read back, so the scan of
    the acknowledgements skips all others.
    """
    first, last = ops.pending_range(ledger, SITE.tenant).first()
    of_site = (F.col("tenant") == SITE.tenant) & (F.col("plant") == SITE.plant)
    return ops.rollup_acks(load(spark, root, "acks").filter(of_site & F.col("posting_date").between(F.lit(first), F.lit(last))))


def rollup_acks(spark: SparkSession, root: str) -> DataFrame:
    """One answer per acknowledged confirmation of the plant."""
    return ops.rollup_acks(load(spark, root, "acks").filter(F.col("plant") == SITE.plant))


def reconcile_status(spark: SparkSession, root: str) -> DataFrame:
    """New status of each pending ledger row from the acknowledgements."""
    ledger = load(spark, root, "ledger")
    return ops.reconcile_status(ledger, _answers(spark, root, ledger), SITE.tenant)


def refresh_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Reconciles the ledger and publishes it as a new version; returns that version."""
    ledger = load(spark, root, "ledger")
    target = publish_version(ops.refresh_ledger(ledger, _answers(spark, root, ledger), SITE.tenant), job_folder(spark, "ledger", root))
    return spark.read.parquet(target)


def pending_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last posting date still waiting for an answer."""
    return ops.pending_range(load(spark, root, "ledger"), SITE.tenant)


def last_posted_date(spark: SparkSession, root: str) -> DataFrame:
    """Last posting date already submitted."""
    return ops.last_posted_date(load(spark, root, "ledger"), SITE.tenant)


def catch_up_windows(spark: SparkSession, root: str) -> DataFrame:
    """Daily windows still to submit, through yesterday."""
    return ops.catch_up_windows(ops.last_posted_date(load(spark, root, "ledger"), SITE.tenant), TODAY)


def latest_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Most recent attempt per order, tenant and posting day."""
    return ops.latest_attempt(load(spark, root, "ledger")).select(
        "order_no", "tenant", "posting_date", "batch_id", "action", "status", "counter"
    )


def _days(confirmations: DataFrame, first: str, last: str) -> DataFrame:
    return confirmations.filter((F.col("plant") == SITE.plant) & F.col("posting_date").between(first, last))


def _gate(confirmations: DataFrame, ledger: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    candidates = _days(confirmations, first, last).select("order_no", "posting_date").distinct()
    return ops.resend_gate(candidates, ledger, SITE.tenant)


def resend_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order-day of the period may be submitted again."""
    return _gate(load(spark, root, "confirmations"), load(spark, root, "ledger"))


def counter_offset(spark: SparkSession, root: str) -> DataFrame:
    """Highest counter used per order and tenant."""
    return ops.counter_offset(load(spark, root, "ledger"))


def _admitted_tops(confirmations: DataFrame, ledger: DataFrame, first: str, last: str) -> DataFrame:
    """Admitted order-days with their highest local counter, from one aggregation."""
    tops = ops.highest_counters(_days(confirmations, first, last))
    return ops.resend_gate(tops, ledger, SITE.tenant).filter("admitted").select("order_no", "posting_date", "day_top")


def _rebased(confirmations: DataFrame, ledger: DataFrame, admitted: DataFrame, first: str, last: str) -> DataFrame:
    offsets = ops.counter_offset(ledger.filter(F.col("tenant") == SITE.tenant))
    return ops.rebase_counters(_days(confirmations, first, last), offsets, admitted)


def rebase_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counters of admitted order-days continued after the ledger and earlier days."""
    confirmations, ledger = load(spark, root, "confirmations"), load(spark, root, "ledger")
    rebased = _rebased(confirmations, ledger, _admitted_tops(confirmations, ledger, FIRST_DAY, LAST_DAY), FIRST_DAY, LAST_DAY)
    return rebased.select("order_no", "posting_date", "operation_no", "counter", "new_counter")


def assign_batch_ids(spark: SparkSession, root: str) -> DataFrame:
    """A new batch id per admitted order-day, after every id already used."""
    ledger = load(spark, root, "ledger")
    admitted = _gate(load(spark, root, "confirmations"), ledger).filter("admitted").select("order_no", "posting_date")
    stamp = ops.run_stamp(RUN_TS, ledger)
    return ops.assign_batch_ids(admitted, "order_no", ["order_no", "posting_date"], stamp)


def confirmation_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header record set of the period's confirmations."""
    return ops.header_rows(_days(load(spark, root, "confirmations"), FIRST_DAY, LAST_DAY), SITE.tenant)


def confirmation_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detail record set: consumed component lots of the period's confirmations."""
    return ops.detail_rows(_days(load(spark, root, "confirmations"), FIRST_DAY, LAST_DAY), SITE.tenant)


def stage_and_record(staged: DataFrame, store: str) -> DataFrame:
    """Writes the header, detail and control sets, then appends to the submission ledger.

    Each set is written on its own, in a folder of this run; a failed write
    marks every batch of the run as staging-failed ('004') so the next run may
    resend it. The ledger rows are written last, after the data they describe,
    to ``store/ledger_rows``, which ``submit`` reads. Returns the rows added.
    """
    spark = staged.sparkSession
    folder = f"{store}/runs/{uuid.uuid4().hex}"
    headers = staged.select(*ops.HEADER_COLUMNS, F.lit(SITE.tenant).alias("tenant"), "batch_id")
    details = ops.detail_rows(staged, SITE.tenant, extra=["batch_id"])
    control = ops.control_rows(headers)
    outcomes = []
    for name, frame in (("header", headers), ("detail", details), ("control", control)):
        try:
            frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
            outcomes.append(True)
        except Exception:  # the failure is recorded in the ledger, not raised
            outcomes.append(False)
    write_ok = staged.select("batch_id").distinct().withColumn("ok", F.lit(all(outcomes)))
    rows = materialize(ops.record_submission(staged, write_ok))
    append_table(rows, f"{store}/ledger_rows")
    return rows


def submit(
    confirmations: DataFrame, ledger: DataFrame, store: str, today: dt.date = TODAY,
    first_day: str | None = None, orders: list[str] | None = None,
) -> DataFrame:
    """Submits the days that are missing through yesterday; returns the ledger rows added.

    Days run from the one after the last posted date, or from ``first_day``
    ('yyyyMMdd'), for all orders or those listed. What earlier runs recorded
    in ``store`` counts as part of ``ledger``: pending confirmations are not sent again,
    and counters and batch ids continue after theirs. All days are processed
    in one plan: gate, rebase, number, stage, record. Confirmations without a
    counter cannot be answered and are left out.
    """
    if not SITE.tenant:
        raise ValueError("no tenant is set")
    spark = ledger.sparkSession
    if path_exists(spark, f"{store}/ledger_rows"):
        ledger = ledger.unionByName(spark.read.schema(ledger.schema).parquet(f"{store}/ledger_rows"))
    windows = ops.catch_up_windows(ops.last_posted_date(ledger, SITE.tenant), today)
    bounds = windows.agg(F.min("posting_date").alias("a"), F.max("posting_date").alias("b")).first()
    first, last = first_day or bounds["a"], (today - dt.timedelta(days=1)).strftime("%Y%m%d")
    if first is None or first > last:
        return spark.createDataFrame([], ledger.schema)
    confirmations = confirmations.filter("counter is not null")
    if orders is not None:
        confirmations = confirmations.filter(F.col("order_no").isin(*orders))
    admitted = materialize(_admitted_tops(confirmations, ledger, first, last))
    rebased = _rebased(confirmations, ledger, admitted, first, last)
    ids = ops.assign_batch_ids(admitted.select("order_no", "posting_date"), "order_no", ["order_no", "posting_date"], ops.run_stamp(RUN_TS, ledger))
    staged = materialize(
        rebased.join(ids, ["order_no", "posting_date"], "inner")
        .withColumn("counter", F.col("new_counter"))
        .drop("new_counter")
        .withColumn("tenant", F.lit(SITE.tenant))
    )
    return stage_and_record(staged, store)


def submit_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Daily catch-up submission into a new store; returns the ledger rows it recorded."""
    return submit(load(spark, root, "confirmations"), load(spark, root, "ledger"), run_folder(spark, "submit_confirmations"))


def submit_confirmations_listed(spark: SparkSession, root: str) -> DataFrame:
    """Submits chosen orders from a chosen day on; returns the ledger rows it recorded."""
    return submit(
        load(spark, root, "confirmations"), load(spark, root, "ledger"), run_folder(spark, "submit_confirmations_listed"),
        first_day=LISTED_FIRST_DAY, orders=LISTED_ORDERS,
    )


def ledger_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Order-days per posting day and submission state of the latest attempt."""
    return ops.status_by_day(load(spark, root, "ledger"), SITE.tenant)


def late_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations recorded on a later day than their posting date."""
    rows = load(spark, root, "confirmations")
    posted = strict_compact_date(F.col("posting_date"))
    recorded = F.to_date("event_ts")
    late = rows.filter(posted.isNotNull() & F.col("event_ts").isNotNull() & (recorded > posted))
    return late.select(
        "order_no", "operation_no", "counter", "posting_date", "event_ts", F.datediff(recorded, posted).cast("int").alias("days_late")
    )


_ANSWERS = """
answers AS (
  SELECT batch_id, order_no, counter, tenant, posting_date, action,
         CASE WHEN bool_and(coalesce(status = 'F', false)) THEN 'F' ELSE 'E' END AS result
  FROM acks WHERE tenant = '800' AND plant = 'P100' GROUP BY 1, 2, 3, 4, 5, 6
)"""
_ANSWER_JOIN = """v.batch_id = l.batch_id AND v.order_no = l.order_no AND v.counter = l.counter
  AND v.tenant = l.tenant AND v.posting_date = l.posting_date AND v.action = l.action"""

ROLLUP_ACKS_SQL = """
SELECT batch_id, order_no, counter, tenant, posting_date, action,
       CASE WHEN bool_and(coalesce(status = 'F', false)) THEN 'F' ELSE 'E' END AS result, count(*) AS lines
FROM acks WHERE plant = 'P100' GROUP BY 1, 2, 3, 4, 5, 6
"""

RECONCILE_STATUS_SQL = f"""
WITH {_ANSWERS},
l AS (SELECT DISTINCT batch_id, order_no, counter, posting_date, tenant, action, original_posting_date
      FROM ledger WHERE tenant = '800' AND status = '001')
SELECT l.*, CASE v.result WHEN 'F' THEN '003' WHEN 'E' THEN '002' ELSE '001' END AS new_status
FROM l LEFT JOIN answers v ON {_ANSWER_JOIN}
"""

REFRESH_LEDGER_SQL = f"""
WITH {_ANSWERS}
SELECT DISTINCT l.batch_id, l.order_no, l.counter, l.posting_date, l.tenant, l.action,
       CASE WHEN l.tenant = '800' AND l.status = '001'
            THEN CASE v.result WHEN 'F' THEN '003' WHEN 'E' THEN '002' ELSE '001' END
            ELSE l.status END AS status,
       l.original_posting_date
FROM ledger l LEFT JOIN answers v ON {_ANSWER_JOIN}
"""

PENDING_RANGE_SQL = """
SELECT min(posting_date) AS first_date, max(posting_date) AS last_date FROM ledger WHERE tenant = '800' AND status = '001'
"""

LAST_POSTED_DATE_SQL = """
SELECT max(posting_date) AS last_date FROM ledger WHERE tenant = '800' AND original_posting_date IS NULL
"""

CATCH_UP_WINDOWS_SQL = """
WITH l AS (
  SELECT CAST(try_strptime(max(posting_date), '%Y%m%d') AS DATE) AS d
  FROM ledger WHERE tenant = '800' AND original_posting_date IS NULL
)
SELECT strftime(d, '%Y%m%d') AS posting_date, CAST(d AS TIMESTAMP) AS window_start,
       CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS window_end
FROM (SELECT unnest(generate_series(CAST((SELECT d FROM l) + INTERVAL 1 DAY AS TIMESTAMP), TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS d)
"""

LATEST_ATTEMPT_SQL = """
SELECT order_no, tenant, posting_date, batch_id, action, status, counter FROM (
  SELECT *, row_number() OVER (PARTITION BY order_no, tenant, posting_date
            ORDER BY batch_id DESC NULLS LAST, action DESC NULLS LAST, status DESC NULLS LAST, counter DESC NULLS LAST) AS rn
  FROM ledger)
WHERE rn = 1
"""

_GATE = """
candidates AS (
  SELECT DISTINCT order_no, posting_date FROM confirmations
  WHERE plant = 'P100' AND posting_date BETWEEN '20240301' AND '20240331'
),
attempts AS (
  SELECT order_no, posting_date, action, status,
         coalesce((action = 'C' AND status = '003') OR (action = 'A' AND status IN ('002', '004')), false) AS admits,
         row_number() OVER (PARTITION BY order_no, posting_date
                            ORDER BY batch_id DESC, action DESC, admits DESC, status DESC NULLS LAST) AS rn
  FROM ledger WHERE tenant = '800'
),
gate AS (
  SELECT c.order_no, c.posting_date, coalesce(a.admits, true) AS admitted, a.action AS last_action, a.status AS last_status
  FROM candidates c LEFT JOIN attempts a ON a.order_no = c.order_no AND a.posting_date = c.posting_date AND a.rn = 1
)"""

RESEND_GATE_SQL = f"WITH {_GATE} SELECT * FROM gate"

COUNTER_OFFSET_SQL = """
SELECT order_no, tenant, coalesce(max(counter) FILTER (WHERE status IS DISTINCT FROM '004'), 0) AS base_counter
FROM ledger GROUP BY 1, 2
"""

REBASE_COUNTERS_SQL = f"""
WITH {_GATE},
rows AS (
  SELECT c.order_no, c.posting_date, c.operation_no, c.counter FROM confirmations c
  JOIN gate g ON g.order_no = c.order_no AND g.posting_date = c.posting_date AND g.admitted
  WHERE c.plant = 'P100' AND c.posting_date BETWEEN '20240301' AND '20240331'
),
offsets AS (
  SELECT order_no, coalesce(max(counter) FILTER (WHERE status IS DISTINCT FROM '004'), 0) AS base
  FROM ledger WHERE tenant = '800' GROUP BY 1
),
day_max AS (SELECT order_no, posting_date, max(counter) AS m FROM rows GROUP BY 1, 2),
shifts AS (
  SELECT order_no, posting_date,
         coalesce(sum(coalesce(m, 0)) OVER (PARTITION BY order_no ORDER BY posting_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM day_max
)
SELECT r.order_no, r.posting_date, r.operation_no, r.counter, r.counter + coalesce(o.base, 0) + s.earlier AS new_counter
FROM rows r JOIN shifts s ON s.order_no = r.order_no AND s.posting_date = r.posting_date
LEFT JOIN offsets o ON o.order_no = r.order_no
"""

CONFIRMATION_HEADER_ROWS_SQL = """
SELECT plant, order_no, operation_no, counter, rework_flag, yield_qty, scrap_qty, posting_date, event_ts, '800' AS tenant
FROM confirmations WHERE plant = 'P100' AND posting_date BETWEEN '20240301' AND '20240331'
"""

CONFIRMATION_DETAIL_ROWS_SQL = """
SELECT plant, order_no, operation_no, counter, posting_date, comp.material AS material, comp.material_lot AS material_lot,
       '800' AS tenant
FROM (SELECT plant, order_no, operation_no, counter, posting_date, unnest(components) AS comp
      FROM confirmations WHERE plant = 'P100' AND posting_date BETWEEN '20240301' AND '20240331')
"""

LEDGER_STATUS_BY_DAY_SQL = """
SELECT posting_date, status, count(*) AS order_days FROM (
  SELECT posting_date, status, row_number() OVER (PARTITION BY order_no, posting_date
         ORDER BY batch_id DESC, action DESC, status DESC NULLS LAST) AS rn
  FROM ledger WHERE tenant = '800')
WHERE rn = 1 GROUP BY 1, 2
"""

LATE_CONFIRMATIONS_SQL = """
SELECT order_no, operation_no, counter, posting_date, event_ts,
       CAST(date_diff('day', CAST(try_strptime(posting_date, '%Y%m%d') AS DATE), CAST(event_ts AS DATE)) AS INTEGER) AS days_late
FROM confirmations
WHERE regexp_full_match(posting_date, '[0-9]{8}') AND try_strptime(posting_date, '%Y%m%d') IS NOT NULL
  AND event_ts IS NOT NULL AND CAST(event_ts AS DATE) > CAST(try_strptime(posting_date, '%Y%m%d') AS DATE)
"""


def confirmation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and posting day: confirmations, and order-days unsent, pending or answered.

    An order-day's state is that of its latest ledger attempt for the tenant;
    order-days without an attempt are unsent.
    """
    confirmations = load(spark, root, "confirmations")
    order_days = confirmations.groupBy("plant", "posting_date", "order_no").agg(F.count(F.lit(1)).alias("_rows"))
    attempts = load(spark, root, "ledger").filter(F.col("tenant") == SITE.tenant)
    latest = attempts.groupBy("order_no", "posting_date").agg(F.max(F.struct("batch_id", "action", "status")).alias("_top"))
    joined = order_days.join(latest, ["order_no", "posting_date"], "left")
    return joined.groupBy("plant", "posting_date").agg(
        F.sum("_rows").cast("bigint").alias("confirmations"),
        F.count(F.lit(1)).alias("order_days"),
        F.count_if(F.col("_top").isNull()).alias("unsent"),
        F.count_if(F.col("_top.status") == ops.PENDING).alias("pending"),
        F.count_if(F.col("_top.status").isin(ops.ACCEPTED, ops.REJECTED, ops.STAGING_FAILED)).alias("answered"),
    )


CONFIRMATION_BACKLOG_SQL = """
WITH od AS (SELECT plant, posting_date, order_no, count(*) AS n FROM confirmations GROUP BY 1, 2, 3),
latest AS (
  SELECT order_no, posting_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, posting_date
           ORDER BY batch_id DESC, action DESC, status DESC NULLS LAST) AS rn
    FROM ledger WHERE tenant = '800')
  WHERE rn = 1
)
SELECT od.plant, od.posting_date, sum(od.n) AS confirmations, count(*) AS order_days,
       count(*) FILTER (WHERE l.order_no IS NULL) AS unsent,
       count(*) FILTER (WHERE l.status = '001') AS pending,
       count(*) FILTER (WHERE l.status IN ('002', '003', '004')) AS answered
FROM od LEFT JOIN latest l ON l.order_no = od.order_no AND l.posting_date = od.posting_date
GROUP BY 1, 2
"""
