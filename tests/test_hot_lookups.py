"""Test that a hot key with a third of all rows is split across tasks, even without tuning."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from cofilter.functions.ratings import BUSINESS
from cofilter.operators import graph
from cofilter.operators.ratings import compute_rating_deviations, rating_stats
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

# Spark defaults, with broadcast joins disabled and size thresholds scaled down for test data.
UNOPTIMIZED_JOIN_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
}


def _build_business_stats(ratings_df):
    return materialize(rating_stats(ratings_df, BUSINESS))


def _build_listings(ratings_df):
    columns = (
        "4D stars",
        "'town' city",
        "array('food') categories",
        "9 review_count",
        "1 is_open",
    )
    return _build_business_stats(ratings_df).selectExpr("business_id", *columns)


def _build_star_graph(ratings_df):
    return ratings_df.filter("business_id = 'hot'").selectExpr(
        "user_id node_1", "business_id node_2"
    )


@pytest.fixture(scope="module")
def ratings(spark):
    session = spark.newSession()
    for name, value in UNOPTIMIZED_JOIN_CONFIG.items():
        session.conf.set(name, value)
    return materialize(
        session.range(30_000, numPartitions=4).selectExpr(
            "id AS seq",
            "md5(string(id DIV 3)) AS user_id",
            "IF(id % 3 = 0, 'hot', string(id % 4001)) AS business_id",
            "double(4 + id % 2) AS stars",
        )
    )


@pytest.fixture
def split(monkeypatch):
    """Count, per join key, the subsequent Parquet writes whose plan has a skew join on that key."""
    original_write = DataFrameWriter.parquet
    skew_join_counts = Counter()

    def record_skew_joins(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute()
        skew_join_counts.update(
            set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan.toString()))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_skew_joins)
    return skew_join_counts


class TestGiantComponent:
    """Both graphs are one long chain, so component labelling is stubbed to skip its iterations."""

    @pytest.fixture(autouse=True)
    def one_component(self, monkeypatch):
        def assign_single_component(edges):
            nodes = edges.selectExpr(
                "explode(array(node_1, node_2)) AS node"
            ).distinct()
            return materialize(nodes.repartition(4).withColumn("component", lit(0)))

        monkeypatch.setattr(graph, "connected_components", assign_single_component)

    def test_group_assignment_uses_skew_join(self, ratings, split):
        chain = ratings.selectExpr(
            "seq",
            "string(seq DIV 3 + seq % 3) user_id",
            "string(seq DIV 3) business_id",
            "stars",
        )
        assert (
            graph.find_similar_groups(chain).filter("group_size = 10000").count()
            == 10_000
        )
        assert split["component"]

    def test_cascading_removal_uses_skew_join(self, ratings, split):
        edges = ratings.selectExpr("seq AS node_1", "seq + 1 AS node_2")
        nodes = ratings.selectExpr("seq AS node")
        assert (
            graph._cascade_removals(nodes.filter("node = 0"), nodes, edges).count()
            == 30_000
        )
        assert split["component"]


def test_salted_join_balances_partitions_without_aqe(ratings):
    session = ratings.sparkSession.newSession()
    for name, value in (
        UNOPTIMIZED_JOIN_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        session.conf.set(name, value)
    df = materialize(ratings, session)
    joined = salted_join(
        df, _build_business_stats(df), ["business_id"], "n_ratings", ["seq"]
    )
    partition_by_seq = dict(joined.select("seq", spark_partition_id()).collect())
    assert len(partition_by_seq) == joined.count() == 30_000
    assert max(Counter(partition_by_seq.values()).values()) < 2 * 30_000 / 40
