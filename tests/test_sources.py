"""Reading inputs: tables, topics and the folder that jobs write to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incidentflow import session
from incidentflow.sources.tables import read_table
from incidentflow.sources.topic import kafka_options, read_topic


def test_tables_are_dealt_anew_only_when_asked(spark, small):
    assert read_table(spark, small, "location_docs", partitions=5).rdd.getNumPartitions() == 5
    assert read_table(spark, small, "location_docs").rdd.getNumPartitions() == 1


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda key, default=None: "spark://host:7077" if key == "spark.master" else default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Cluster)


def test_a_topic_is_dealt_over_tasks(spark, small):
    path = f"{small}/crime_messages.parquet"
    dealt = read_topic(spark, path, partitions=5)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 2 * min(sizes) and sum(sizes) == read_topic(spark, path).count()


def test_options_for_busy_partitions():
    common = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "crime", "startingOffsets": "earliest"}
    assert kafka_options("crime", "broker:9092") == common | {"endingOffsets": "latest"}
    assert kafka_options("crime", "broker:9092", 40, 1000, stream=True) == common | {"minPartitions": "40", "maxOffsetsPerTrigger": "1000"}
