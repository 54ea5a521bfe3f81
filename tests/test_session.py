"""Session settings: adaptive execution with skew handling, UTC time, and reuse of a live session."""

from __future__ import annotations

from tidewire.session import build_session, cluster_conf


def test_cluster_conf_enables_adaptive_skew_handling():
    conf = cluster_conf(shuffle_partitions=123)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.sql.shuffle.partitions"] == "123"


def test_active_session_is_reused_untouched(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("again") is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
