"""Finished-goods stock movements: receipts, returns and their posting.

A receipt move is a packed box scanned into stock; a return move is the latest
return event of a receipt batch. A receipt whose batch was also returned is
posted as ``IN_OUT`` (receipt, then return). Returns of an order that are later
than a combined move of the same order are redundant and are cancelled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import ts_literal
from lotflow.operators.watermarks import incremental_scan

MOVE_COLUMNS = ["order_no", "box_no", "customer_lot", "event_ts", "direction"]


@dataclass(frozen=True)
class Site:
    """Codes that scope a run to one ERP tenant, plant and MRP controller."""

    tenant: str = "800"
    plant: str = "P100"
    controller: str = "K2A"


def order_scope(work_orders: DataFrame, plant: str, controller: str | None) -> DataFrame:
    """Per order of the plant: is it in the controller's scope, is it live.

    ``scoped``: some row of the order has the plant and the controller.
    ``live``: not every row of the order for the plant has status 'D' (a null
    status is not 'D'). One aggregation, combined map-side.
    """
    rows = work_orders.filter(F.col("plant") == plant)
    scoped = F.bool_or(F.col("controller") == controller) if controller is not None else F.lit(True)
    return rows.groupBy("order_no").agg(
        F.coalesce(scoped, F.lit(False)).alias("scoped"),
        F.bool_or(~F.col("status").eqNullSafe("D")).alias("live"),
    )


def returned_batches(return_events: DataFrame, plant: str) -> DataFrame:
    """Distinct batch ids with a return event at the plant."""
    return return_events.filter(F.col("plant") == plant).select("batch_id").distinct()


def flag_returned(receipts: DataFrame, returned: DataFrame) -> DataFrame:
    """Adds ``direction``: 'IN_OUT' when the receipt's batch was returned, else 'IN'."""
    marked = returned.select("batch_id", F.lit(True).alias("_returned"))
    joined = receipts.join(marked, "batch_id", "left")
    return joined.withColumn(
        "direction", F.when(F.col("_returned"), F.lit("IN_OUT")).otherwise(F.lit("IN"))
    ).drop("_returned")


def receipt_candidates(receipts: DataFrame, site: Site) -> DataFrame:
    """Finished scans of the tenant and plant that carry a box and a time."""
    return receipts.filter(
        (F.col("scan_status") == "F")
        & (F.col("tenant") == site.tenant)
        & (F.col("plant") == site.plant)
        & F.col("box_no").isNotNull()
        & F.col("scan_ts").isNotNull()
    )


def receipt_moves(receipts: DataFrame, scope: DataFrame, returned: DataFrame) -> DataFrame:
    """Receipt moves of in-scope, live orders with their direction."""
    orders = scope.filter(F.col("scoped") & F.col("live")).select("order_no")
    kept = receipts.join(orders, "order_no", "left_semi")
    flagged = flag_returned(kept, returned)
    return flagged.select("order_no", "box_no", "customer_lot", F.col("scan_ts").alias("event_ts"), "direction")


def latest_return(return_events: DataFrame) -> DataFrame:
    """Latest return time per returned batch and order (null times ignored)."""
    return (
        return_events.filter(F.col("event_ts").isNotNull())
        .groupBy("batch_id", "order_no")
        .agg(F.max("event_ts").alias("event_ts"))
    )


def return_moves(latest_returns: DataFrame) -> DataFrame:
    """Return moves in move layout: no box, no customer lot."""
    return latest_returns.select(
        "order_no",
        F.lit(None).cast("string").alias("box_no"),
        F.lit(None).cast("string").alias("customer_lot"),
        "event_ts",
        F.lit("OUT").alias("direction"),
    )


def cancel_superseded(moves: DataFrame) -> DataFrame:
    """Drops each 'OUT' move strictly later than some 'IN_OUT' move of its order.

    Equal times survive. The earliest combined move per order is enough to
    decide, so this is one aggregate and one join, never a pairing of moves.
    """
    first_combined = (
        moves.filter(F.col("direction") == "IN_OUT").groupBy("order_no").agg(F.min("event_ts").alias("_first_combined"))
    )
    joined = moves.join(first_combined, "order_no", "left")
    keep = (F.col("direction") != "OUT") | F.col("_first_combined").isNull() | (F.col("event_ts") <= F.col("_first_combined"))
    return joined.filter(keep).drop("_first_combined")


def stock_movements(
    receipts: DataFrame,
    work_orders: DataFrame,
    return_events: DataFrame,
    site: Site,
    in_watermark: dt.datetime | None,
    out_watermark: dt.datetime | None,
) -> DataFrame:
    """Moves still to be posted since the watermarks, superseded returns removed.

    Nothing when there is no receipt watermark. Rows are distinct and sorted
    by time, the order in which they are posted.
    """
    if in_watermark is None:
        return receipts.sparkSession.createDataFrame([], _MOVE_SCHEMA)
    scope = order_scope(work_orders, site.plant, site.controller)
    returned = returned_batches(return_events, site.plant)
    receipts_new = incremental_scan(receipt_candidates(receipts, site), "scan_ts", in_watermark)
    rec = receipt_moves(receipts_new, scope, returned)
    events = return_events.filter((F.col("tenant") == site.tenant) & (F.col("plant") == site.plant))
    events = incremental_scan(events, "event_ts", out_watermark)
    events = events.join(scope.filter(F.col("scoped")).select("order_no"), "order_no", "left_semi")
    ret = return_moves(latest_return(events))
    moves = cancel_superseded(rec.unionByName(ret)).distinct()
    return moves.orderBy("event_ts", "order_no", "direction", "box_no", "customer_lot")


_MOVE_SCHEMA = "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string"


def replay_orders(
    receipts: DataFrame, work_orders: DataFrame, return_events: DataFrame, site: Site, orders: list[str]
) -> DataFrame:
    """Receipt moves of listed orders, ignoring watermarks and controller.

    Orders whose rows for the plant are all deleted are left out; an order
    without rows for the plant is kept. No return moves, no cancellation.
    """
    listed = receipt_candidates(receipts, site).filter(F.col("order_no").isin(*orders))
    status = order_scope(work_orders.filter(F.col("order_no").isin(*orders)), site.plant, None)
    deleted = status.filter(~F.col("live")).select("order_no")
    kept = listed.join(deleted, "order_no", "left_anti")
    moves = flag_returned(kept, returned_batches(return_events, site.plant)).select(
        "order_no", "box_no", "customer_lot", F.col("scan_ts").alias("event_ts"), "direction"
    )
    return moves.distinct().orderBy("event_ts", "order_no", "box_no", "customer_lot", "direction")


def superseded_returns(receipts: DataFrame, return_events: DataFrame, site: Site) -> DataFrame:
    """Over the whole history: return moves later than the order's first combined move."""
    returned = returned_batches(return_events, site.plant)
    combined = receipt_candidates(receipts, site).join(returned, "batch_id", "left_semi")
    first = combined.groupBy("order_no").agg(F.min("scan_ts").alias("first_combined_ts"))
    events = return_events.filter((F.col("tenant") == site.tenant) & (F.col("plant") == site.plant))
    returns = latest_return(events).select("order_no", "event_ts").distinct()
    return returns.join(first, "order_no", "inner").filter(F.col("event_ts") > F.col("first_combined_ts"))


def expand_actions(moves: DataFrame) -> DataFrame:
    """The service calls of each move, laid out for ordered posting.

    'IN' gives a receipt, 'OUT' a return, 'IN_OUT' a receipt (step 1) then a
    return (step 2); the return is made even if the receipt fails. Rows are
    hash-partitioned by order and sorted by time and step inside each
    partition, the order in which they are sent.
    """
    receipt = F.struct(F.lit("RECEIPT").alias("action"), F.lit(1).alias("step"))
    ret_first = F.struct(F.lit("RETURN").alias("action"), F.lit(1).alias("step"))
    ret_second = F.struct(F.lit("RETURN").alias("action"), F.lit(2).alias("step"))
    calls = (
        F.when(F.col("direction") == "IN", F.array(receipt))
        .when(F.col("direction") == "OUT", F.array(ret_first))
        .when(F.col("direction") == "IN_OUT", F.array(receipt, ret_second))
    )
    expanded = moves.withColumn("_call", F.explode(calls))
    return (
        expanded.select(*MOVE_COLUMNS, F.col("_call.action").alias("action"), F.col("_call.step").cast("int").alias("step"))
        .repartition("order_no")
        .sortWithinPartitions("order_no", "event_ts", "step", "box_no")
    )


def xml_escape(col) -> F.Column:
    """Escapes text for an XML element body."""
    escaped = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return escaped


def render_requests(actions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Adds ``transaction_id``, ``send_time`` and the ``request`` XML of each call.

    The transaction id is derived from the call itself, so a call that is sent
    again after a failure carries the same id and the service can recognise a
    repeat. Calls that have an id already keep it.
    """
    identity = F.concat_ws(
        "|", "order_no", F.coalesce("box_no", F.lit("")), F.col("event_ts").cast("string"), "action", F.col("step").cast("string")
    )
    send_time = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))
    tid = F.col("transaction_id") if "transaction_id" in actions.columns else F.upper(F.substring(F.sha2(identity, 256), 1, 32))

    def element(tag: str, value) -> F.Column:
        return F.concat(F.lit(f"<{tag}>"), xml_escape(F.coalesce(value, F.lit(""))), F.lit(f"</{tag}>"))

    common = [element("TransactionId", tid), element("SendTime", send_time), element("OrderNo", F.col("order_no"))]
    receipt = F.concat(F.lit("<GoodsReceipt>"), *common, element("Item", F.lit("1")), element("BoxNo", F.col("box_no")), F.lit("</GoodsReceipt>"))
    ret = F.concat(F.lit("<GoodsReturn>"), *common, F.lit("</GoodsReturn>"))
    return actions.withColumns(
        {
            "transaction_id": tid,
            "send_time": send_time,
            "request": F.when(F.col("action") == "RECEIPT", receipt).otherwise(ret),
        }
    )


RESPONSE_SCHEMA = "transaction_id string, http_status int, body string"


def post_in_order(requests: DataFrame, send: Callable[[str], tuple[int, str]]) -> DataFrame:
    """Sends each request with ``send`` and records one reply per call.

    Calls of one order go out from one task in time and step order (the
    input comes from ``expand_actions``). A failing call becomes a reply with
    a null status and the error text, so one bad call does not stop the rest.
    Delivery is at least once: a retried task resends its calls with the same
    transaction ids.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for request in batch["request"]:
                try:
                    status, body = send(request)
                except Exception as error:  # a transport error is a failed call, not a failed job
                    status, body = None, f"{type(error).__name__}: {error}"
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame(
                {"transaction_id": batch["transaction_id"], "http_status": pd.array(statuses, dtype="Int32"), "body": bodies}
            )

    return requests.select("transaction_id", "request").mapInPandas(run, RESPONSE_SCHEMA)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``success`` and ``message`` from the service reply.

    The body is unescaped, then ``result`` and ``sysmsg`` are read. Success
    needs HTTP 200 and the result 'success'; a missing result is a failure.
    The message is ``sysmsg``, or 'XML' when the reply has none.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    for entity, raw in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        body = F.replace(body, F.lit(entity), F.lit(raw))
    result_re, msg_re = r"(?s)<result>(.*?)</result>", r"(?s)<sysmsg>(.*?)</sysmsg>"
    result = F.when(F.regexp_like(body, F.lit(result_re)), F.regexp_extract(body, result_re, 1))
    message = F.when(F.regexp_like(body, F.lit(msg_re)), F.regexp_extract(body, msg_re, 1)).otherwise(F.lit("XML"))
    success = F.coalesce((F.col("http_status") == 200) & (F.trim(result) == "success"), F.lit(False))
    return responses.withColumns({"result": result, "success": success, "message": message})


def attribute_outcomes(moves: DataFrame, calls: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Posting-log rows: each call's outcome copied onto the moves it covers.

    A receipt call's outcome goes to every receipt-bearing move ('IN',
    'IN_OUT') of the same box, as direction 'IN'; a return call's outcome to
    every return-bearing move ('OUT', 'IN_OUT') of the same order, as 'OUT'.
    A failed return that names its box goes to that box's moves only.
    ``calls`` holds action, order_no, box_no, event_ts, success and message.
    All outcomes are kept, so a failure followed by a success leaves both;
    calls of a box or order with the same outcome and message count once.
    """
    status = F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAIL"))
    told = calls.withColumn("status", status)
    own_box = F.col("box_no").isNotNull() & ((F.col("action") == "RECEIPT") | (F.col("status") == "FAIL"))
    by_box = told.filter(own_box).select("action", "box_no", "status", "message").distinct()
    by_order = told.filter((F.col("action") == "RETURN") & ~own_box).select("order_no", "status", "message").distinct()
    ins = moves.filter(F.col("direction").isin("IN", "IN_OUT"))
    outs = moves.filter(F.col("direction").isin("OUT", "IN_OUT"))

    def rows(joined: DataFrame, direction: str, box: F.Column) -> DataFrame:
        return joined.select(
            "order_no", box.alias("box_no"), "customer_lot", "event_ts", "status", F.lit(direction).alias("direction"), "message",
            ts_literal(run_ts).alias("run_ts"),
        )

    received = rows(ins.join(by_box.filter("action = 'RECEIPT'"), "box_no"), "IN", F.col("box_no"))
    returned = rows(outs.join(by_order, "order_no"), "OUT", F.lit(None).cast("string"))
    refused = rows(outs.join(by_box.filter("action = 'RETURN'"), "box_no"), "OUT", F.col("box_no"))
    return received.unionByName(returned).unionByName(refused)


def compact_log(outcomes: DataFrame) -> DataFrame:
    """What the posting log keeps of a run's outcomes.

    All failures, plus per direction ('IN', 'OUT') the successes at that
    direction's latest success time, ties kept. The two latest times are read
    back as literals (two values), then one filter runs over the rows.
    """
    moves = outcomes.filter(F.col("direction").isin("IN", "OUT"))
    latest = moves.filter(F.col("status") == "SUCCESS").agg(
        F.max(F.when(F.col("direction") == "IN", F.col("event_ts"))).alias("in_ts"),
        F.max(F.when(F.col("direction") == "OUT", F.col("event_ts"))).alias("out_ts"),
    ).first()
    keep = F.col("status") == "FAIL"
    for direction, ts in (("IN", latest["in_ts"]), ("OUT", latest["out_ts"])):
        if ts is not None:
            keep = keep | ((F.col("status") == "SUCCESS") & (F.col("direction") == direction) & (F.col("event_ts") == ts_literal(ts)))
    return moves.filter(keep)
