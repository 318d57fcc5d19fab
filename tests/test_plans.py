"""Physical-plan properties and equivalences between operators."""

import os

from pyspark.sql import functions as F

from linestats.operators import cooccurrence as C
from linestats.operators import logs as LG
from linestats.operators import text as TX
from linestats.plans import jobs as J
from linestats.plans import queries as Q
from linestats.session import staged


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_with_partial_aggregates(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df in (
        Q.pair_counts(spark, base),
        Q.documents_word_count(spark, base),
        Q.host_sum_count(spark, base),
        Q._click_path_counts(spark, base),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "partial_" in plan
    # Its counts and totals are written as tables before this last join.
    plan = _plan(Q.click_path_relative_frequency(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "Join" in plan


def test_log_scan_reads_only_needed_columns(spark, data_root):
    df = Q.parse_access_log(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_exploded_stripes_equal_pair_rows(spark, data_root):
    lines = Q._text_lines(spark, os.path.join(data_root, "sf0.001"))
    counts = J.text_pair_counts(lines)
    stripes = C.relative_frequency_stripes(counts)
    exploded = stripes.select("term", "total", F.explode("stripe").alias("neighbor", "freq"))
    pairs = J.text_relative_frequency(lines).select("term", "total", "neighbor", "freq")
    a = sorted(tuple(r) for r in exploded.select("term", "total", "neighbor", "freq").collect())
    b = sorted(tuple(r) for r in pairs.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lines = Q._text_lines(spark, os.path.join(data_root, "sf0.001"))
    one = sorted(tuple(r) for r in TX.word_count(lines.coalesce(1)).collect())
    many = sorted(tuple(r) for r in TX.word_count(lines.repartition(13)).collect())
    assert one == many
    logs = Q._log_lines(spark, os.path.join(data_root, "sf0.001"))
    a = sorted(tuple(r) for r in LG.avg_bytes_per_host(LG.good_lines(logs.coalesce(1))).collect())
    b = sorted(tuple(r) for r in LG.avg_bytes_per_host(LG.good_lines(logs.repartition(11))).collect())
    assert a == b


def test_a_hot_term_is_split_in_the_join_with_totals(spark):
    low = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.files.maxPartitionBytes": "8k", "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in low.items():
        spark.conf.set(name, value)
    try:
        rows = [("hot", f"n{i}", 1) for i in range(20000)] + [(f"t{i}", "x", 1) for i in range(500)]
        counts = staged(spark.createDataFrame(rows, "term string, neighbor string, n long").repartition(8), "counts")
        found = C.relative_frequency(counts)
        assert len(found.collect()) == len(rows)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in low:
            spark.conf.unset(name)
