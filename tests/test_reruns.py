"""Jobs run again into the same folder after their input changed."""

import pytest

from meterflow import session
from meterflow.functions.columns import in_scope
from meterflow.operators.invoicing import lifetime_usage


def test_lifetime_starts_from_the_counter_before_the_first_period(spark):
    # The second month's opening value already holds the first month's 10 minutes.
    rows = spark.createDataFrame([("a", "2025-01", 10, 100), ("a", "2025-02", 5, 110)],
                                 "client_number string, period string, period_minutes long, opening long")
    assert [r.lifetime for r in lifetime_usage(rows).orderBy("period").collect()] == [110, 115]


def test_the_house_account_is_out_of_scope_however_it_is_written(spark):
    rows = spark.createDataFrame([("10000",), ("010000",), ("10001",)], "n string")
    assert [r.n for r in rows.where(in_scope("n")).collect()] == ["10001"]


def test_a_cluster_needs_a_shared_work_folder():
    class Cluster:
        master = "spark://host:7077"
        def getConf(self): return {}
        def getCheckpointDir(self): return None

    class Session:
        conf, sparkContext = {}, Cluster()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
