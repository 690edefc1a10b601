"""Tests that table schemas are cached for unchanged files and refreshed when a file changes."""

import pyarrow.parquet as pq
import pytest

from shelfline.sources.tables import read_table, table_path


def test_rereading_unchanged_file_triggers_no_spark_job(spark, sample):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    first_df = read_table(spark, sample, "shop_orders")
    assert first_df.count() > 0
    job_ids_before = set(get_job_ids())
    assert read_table(spark, sample, "shop_orders").schema == first_df.schema
    assert set(get_job_ids()) <= job_ids_before


def test_schema_is_revalidated_after_file_is_replaced(spark, sample, tmp_path):
    data_dir = str(tmp_path)
    orders = pq.read_table(table_path(sample, "shop_orders"))
    pq.write_table(orders, table_path(data_dir, "shop_orders"))
    assert read_table(spark, data_dir, "shop_orders").count() == len(orders)
    pq.write_table(orders.drop_columns("status"), table_path(data_dir, "shop_orders"))
    with pytest.raises(ValueError, match="status"):
        read_table(spark, data_dir, "shop_orders")
