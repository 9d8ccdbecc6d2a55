"""Yield files after their delivery: corrections, and the history of what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import yields as ops
from lotflow.session import job_folder
from lotflow.sources.dayfiles import next_batch, write_day_files
from lotflow.sources.partitions import merge_partitions, read_partitions
from lotflow.sources.sinks import materialize, quote_text
from lotflow.sources.tables import load

DAILY_YIELD_SCHEMA = (
    "plant string, operation_no string, posting_date string, input_qty decimal(23,3), output_qty decimal(23,3), "
    "reject_qty decimal(23,3), defect_qty decimal(23,3), yield decimal(12,4), defect_rate decimal(12,4)"
)
HISTORY_SCHEMA = DAILY_YIELD_SCHEMA.replace("posting_date string, ", "")
REVISED = [
    *ops.YIELD_KEYS, "late_confirmations", "delivered_output_qty", "output_qty", "delivered_reject_qty", "reject_qty",
    "delivered_defect_qty", "defect_qty", "delivered_yield", "yield",
]


def write_yield_files(figures: DataFrame, outbox: str, log: str, suffix: str = "") -> None:
    """One file ``yield_<run date><suffix>.csv`` in ``outbox`` per posting day of ``figures``, in the dialect of the yield extract.

    ``figures`` has the layout of ``DAILY_YIELD_SCHEMA``. The run date is the day
    after the posting day. All files are written in one job, one task per file.
    """
    names = ["plant", "operation_no", *ops.MEASURES]
    day = F.date_format(F.date_add(F.to_date("posting_date", "yyyyMMdd"), 1), "yyyyMMdd")
    file = F.concat(F.lit("yield_"), day, F.lit(suffix)).alias("file")
    line = F.concat_ws(",", *map(quote_text, map(F.col, names)), F.lit('""')).alias("line")
    header = F.lit(",".join(f'"{n}"' for n in [*names, ""])).alias("line")
    lines = figures.select(file, line, "plant", "operation_no", F.lit(1).alias("part"))
    headers = figures.select(file).distinct().select("file", header, F.lit("").alias("plant"), F.lit("").alias("operation_no"), F.lit(0).alias("part"))
    spark = figures.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_day_files(headers.unionByName(lines), ["file"], outbox, log, next_batch(spark, log), tasks, ["part", "plant", "operation_no"], lines=True)


def correct_yields(confirmations: DataFrame, store: str) -> DataFrame:
    """Brings the stored daily yield figures up to date and writes corrected files.

    ``store/figures`` begins with what was delivered. Only posting days with a
    figure that differs from the stored one are renewed there, and each of them
    gets a corrected file in ``store/outbox``, with all rows of the day. A second
    run over the same confirmations finds nothing to write.

    Returns the groups whose quantities differ from the delivered ones.
    """
    spark, stored = confirmations.sparkSession, f"{store}/figures"
    revisions = materialize(ops.yield_revisions(confirmations))
    known = read_partitions(spark, stored, DAILY_YIELD_SCHEMA, "posting_date")
    if known.isEmpty():
        delivered = ops.with_rates(revisions.filter("delivered_rows > 0"), "delivered_")
        merge_partitions(delivered, stored, DAILY_YIELD_SCHEMA, ops.YIELD_KEYS, "posting_date")
        known = read_partitions(spark, stored, DAILY_YIELD_SCHEMA, "posting_date")
    changed = materialize(ops.with_rates(revisions, "").select(known.columns).exceptAll(known))
    merge_partitions(changed, stored, DAILY_YIELD_SCHEMA, ops.YIELD_KEYS, "posting_date")
    if not changed.isEmpty():
        now = read_partitions(spark, stored, DAILY_YIELD_SCHEMA, "posting_date")
        write_yield_files(now.join(changed.select("posting_date").distinct(), "posting_date", "left_semi"), f"{store}/outbox", f"{store}/log", "_corrected")
    differs = " or ".join(f"{q} <> delivered_{q}" for q in ("output_qty", "reject_qty", "defect_qty"))
    return revisions.filter(differs).select(*REVISED)


def yield_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Delivered yield figures that late confirmations have changed since."""
    return correct_yields(load(spark, root, "confirmations"), job_folder(spark, "yield_corrections", root))


def load_delivered_yields(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Adds new yield files below ``folder`` to the history in ``store`` and returns the whole history.

    The stream's checkpoint remembers the names of files read before, however
    old, so a run reads new files only, and a file that is delivered again under
    its name adds nothing. Corrected files are not part of what was delivered first.
    """
    text = ", ".join(f"{c.split()[0]} string" for c in HISTORY_SCHEMA.replace("decimal(23,3)", "string").replace("decimal(12,4)", "string").split(", "))
    files = (
        spark.readStream.schema(f"{text}, _end string").format("csv")
        .options(header=True, escape='"', multiLine=True, recursiveFileLookup=True, pathGlobFilter="yield_????????.csv", fileNameOnly=True, maxFileAge="36500d")
        .load(folder)
    )
    kinds = {f.name: f.dataType for f in spark.createDataFrame([], HISTORY_SCHEMA).schema}
    run_date = F.to_date(F.substring("_metadata.file_name", 7, 8), "yyyyMMdd").alias("run_date")
    rows = files.select(run_date, *(F.col(c).try_cast(kind).alias(c) for c, kind in kinds.items()))
    writer = rows.writeStream.format("parquet").option("path", f"{store}/history").option("checkpointLocation", f"{store}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(f"run_date date, {HISTORY_SCHEMA}").parquet(f"{store}/history")


_REVISED_SUMS = """
  count(*) FILTER (WHERE late) AS late_confirmations,
  sum(yield_qty) AS o, sum(coalesce(scrap_qty, 0)) AS r, coalesce(sum(yield_qty) FILTER (WHERE rework_flag = 'X'), 0) AS d,
  coalesce(sum(yield_qty) FILTER (WHERE NOT late), 0) AS o0, coalesce(sum(coalesce(scrap_qty, 0)) FILTER (WHERE NOT late), 0) AS r0,
  coalesce(sum(yield_qty) FILTER (WHERE NOT late AND rework_flag = 'X'), 0) AS d0
"""


def _yield_sql(o: str, r: str) -> str:
    """``o / (o + r)`` rounded half away from zero to four places, in exact integers."""
    total = f"CAST(({o} + {r}) * 1000 AS HUGEINT)"
    return f"""CASE WHEN {o} + {r} <> 0 THEN CAST(sign({o}) * sign({o} + {r}) * ((abs(CAST({o} * 1000 AS HUGEINT)) * 20000 + abs({total}))
      // (2 * abs({total}))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) END"""


YIELD_CORRECTIONS_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(posting_date, '[0-9]{{8}}')
    THEN try_cast(posting_date[1:4] || '-' || posting_date[5:6] || '-' || posting_date[7:8] AS DATE) END AS day FROM confirmations
),
sums AS (
  SELECT plant, operation_no, posting_date, {_REVISED_SUMS}
  FROM (SELECT *, event_ts >= day + INTERVAL 32 HOUR AS late FROM dated WHERE day IS NOT NULL) GROUP BY 1, 2, 3
)
SELECT plant, operation_no, posting_date, late_confirmations, o0, o, r0, r, d0, d, {_yield_sql("o0", "r0")}, {_yield_sql("o", "r")}
FROM sums WHERE o <> o0 OR r <> r0 OR d <> d0
"""
