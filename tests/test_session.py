"""Test which Spark settings the library overrides and which it preserves."""

import pytest

from stoplag import session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_local_mode_caps_state_partitions_at_core_count(spark, configure):
    configure({SHUFFLE_PARTITIONS_KEY: "200"})
    with session.stream_settings(spark):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(
            spark.sparkContext.defaultParallelism
        )


def test_cluster_preserves_user_settings(spark, configure, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    user_conf = {
        SHUFFLE_PARTITIONS_KEY: "2",
        STATE_STORE_PROVIDER_KEY: "example.OwnProvider",
    }
    configure(user_conf)
    with session.stream_settings(spark):
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf


def test_stream_settings_are_reverted_after_failure(spark, configure):
    configure({SHUFFLE_PARTITIONS_KEY: "200"})
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), session.stream_settings(spark):
        raise OSError("power cut")
    assert spark.conf.getAll == original_conf
