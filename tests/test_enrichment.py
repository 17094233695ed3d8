"""Purchases enriched with a changing user table, on a small made-up scenario."""

from __future__ import annotations

import datetime as dt

from logrows import T0, make_log
from keyflow.plans import enrichment as EN

# (second, log, key, value), made up for the test. "fox" is deleted and comes back,
# "owl" changes in the very second of a purchase, "elk" never has a profile.
EVENTS = [
    (0, "purchases", "owl", "lamp"), (2, "users", "fox", "vixen"), (2, "users", "owl", ""), (3, "purchases", "owl", "desk"),
    (5, "users", "fox", None), (6, "purchases", "fox", "rug"), (8, "users", "fox", "cub"), (9, "purchases", "fox", "bowl"),
    (9, "users", "owl", "hooter"), (9, "purchases", "owl", "perch"), (10, "purchases", "elk", "salt"), (12, "users", "owl", None),
]


def _logs(spark):
    def rows(name):
        return [(k, v, 0, i, T0 + dt.timedelta(seconds=at)) for i, (at, log, k, v) in enumerate(EVENTS) if log == name]

    return make_log(spark, rows("purchases")), make_log(spark, rows("users"))


def _values(df):
    return {r.offset: r.value for r in df.collect()}


def test_asof_join_sees_version_in_force(spark):
    purchases, users = _logs(spark)
    assert _values(EN.purchase_enrichment_asof_left(purchases, users)) == {
        0: "Purchase=lamp,UserInfo=null", 3: "Purchase=desk,UserInfo=[]", 5: "Purchase=rug,UserInfo=null",
        7: "Purchase=bowl,UserInfo=[cub]", 9: "Purchase=perch,UserInfo=[hooter]", 10: "Purchase=salt,UserInfo=null",
    }
    assert sorted(_values(EN.purchase_enrichment_asof_inner(purchases, users))) == [3, 7, 9]
    misses = {r.offset: r.reason for r in EN.enrichment_misses(purchases, users).collect()}
    assert misses == {0: "not yet created", 5: "deleted", 10: "unknown user"}


def test_final_table_join(spark):
    purchases, users = _logs(spark)
    assert {k for k, v in _values(EN.purchase_enrichment_left(purchases, users)).items() if v.endswith("[cub]")} == {5, 7}
    assert sorted(_values(EN.purchase_enrichment_inner(purchases, users))) == [5, 7]
    outputs = [r.output for r in EN.purchase_enrichment(purchases, users).collect()]
    assert (outputs.count("inner"), outputs.count("left")) == (2, 6)


def test_user_table_versions_and_deletes(spark):
    _, users = _logs(spark)
    assert [tuple(r)[:2] for r in EN.current_user_table(users).collect()] == [("fox", "cub")]
    assert [r.key for r in EN.deleted_users(users).collect()] == ["owl"]
    assert {r.key: r.value for r in EN.user_log_compact(users).collect()} == {"fox": "cub", "owl": None}
    ends = {(r.key, r.value): r.valid_to and r.valid_to.second for r in EN.user_versions(users).collect() if r.value is not None}
    assert ends == {("fox", "vixen"): 5, ("fox", "cub"): None, ("owl", ""): 9, ("owl", "hooter"): 12}


def test_purchase_counts_per_current_user(spark):
    purchases, users = _logs(spark)
    assert [(r.key, r.purchases) for r in EN.purchase_counts_by_user(purchases, users).collect()] == [("fox", 2)]


def test_compacted_log_read_as_table_is_the_current_table(spark, data_dir):
    from keyflow.operators.tables import table_latest
    from keyflow.sources.logs import log_table

    users = log_table(spark, f"{data_dir}/sf0.001", "user_changes")
    compacted = EN.user_log_compact(users)
    again = sorted(tuple(r) for r in table_latest(compacted).collect())
    assert again == sorted(tuple(r) for r in EN.current_user_table(users).collect())


def test_intervals_of_a_busy_user_equal_the_asof_join(spark):
    from pyspark.sql import functions as F

    # Made up: one user with 100,000 profile versions, most of them a millisecond long, and a quiet one.
    at = lambda ms: F.timestamp_millis(F.lit(1_700_000_000_000) + ms)
    gaps = F.when(F.col("id") % 1000 == 0, F.col("id") * 50).otherwise(F.col("id") * 50 - F.lit(49) * (F.col("id") % 1000))
    users = spark.range(100_000).select(
        F.when(F.col("id") < 3, "quiet").otherwise("busy").alias("key"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("v"), "id")).alias("value"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), at(gaps).alias("timestamp"))
    bought = spark.range(20_000).select(
        F.when(F.col("id") % 9 == 0, "quiet").otherwise("busy").alias("key"), F.lit("pen").alias("value"), F.lit(1).alias("partition"),
        F.col("id").alias("offset"), at(F.col("id") * 300 - 1000).alias("timestamp"))
    found = EN.checked_purchase_versions(bought, users)
    assert found.count() == 20_000 and found.where("version_offset is not null").count() > 10_000


def test_frequent_users_are_matched_in_chunks_with_the_same_result(spark):
    from keyflow.operators.joins import asof_join

    bought, users = _logs(spark)
    joined = [
        sorted(map(repr, asof_join(bought, users, "key", "timestamp", ["partition", "offset"], ["offset"], ["value"], frequent=n).collect()))
        for n in (0, 4, 1000)]
    assert joined[0] == joined[1] == joined[2] and len(joined[0]) == bought.count()


def test_interval_join_does_not_multiply_records(spark):
    from keyflow.operators.joins import interval_join

    bought, users = _logs(spark)
    versions = EN.user_versions(users)
    joined = interval_join(bought, versions, "key", "timestamp", "valid_from", "valid_to", ["partition", "offset"], ["value"])
    assert "Generate" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert {r.offset: r.interval and r.interval.value for r in joined.collect()} == {0: None, 3: "", 5: None, 7: "cub", 9: "hooter", 10: None}
