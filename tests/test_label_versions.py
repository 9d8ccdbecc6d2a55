"""Label history and withdrawal."""

from pyspark.sql import functions as F

from lotflow.functions.columns import lot_prefix
from lotflow.plans import replication
from lotflow.sources.sinks import publish_buckets
from lotflow.sources.tables import load
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_versions_still_valid_are_the_replicated_rows(spark):
    root = data_root("odd")
    valid = replication.label_history(spark, root).filter("valid_to is null").drop("valid_from", "valid_to")
    assert_same_rows(spark_rows(valid), spark_rows(replication.replicate_labels_sequence(spark, root).distinct()), "valid versions")


def test_withdrawal_does_not_shuffle_the_replica(spark, tmp_path):
    labels = load(spark, data_root("sf0.01"), "lot_labels").withColumn("mo_no", lot_prefix(F.col("lot_no")))
    replica = publish_buckets(labels, f"{tmp_path}/labels", "mo_no", replication.LABEL_BUCKETS)
    withdrawn = replica.select("mo_no").distinct().limit(7)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a long list of withdrawn orders
    try:
        rest = replication.delete_by_keys(replica, spark.createDataFrame([r for r in withdrawn.collect()], "mo_no string"), ["mo_no"])
        plan = rest._jdf.queryExecution().executedPlan().toString()
        kept = replication.withdraw(replica, withdrawn, f"{tmp_path}/labels")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    left = plan[plan.index("Join") :].split("Exchange")[0]
    assert "FileScan" in left and "Bucketed: true" in left
    assert kept.count() == rest.count() < replica.count()
