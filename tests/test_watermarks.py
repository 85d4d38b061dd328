"""Control state of a warehouse with many batches."""

from datetime import datetime

from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse


def test_committed_batches_come_back_as_ranges(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.committed_batches() == [] and wh.watermarks() == {} and wh.last_micro_batch() is None
    ids = spark.range(1, 10_001).filter("id not in (1, 500, 501, 9000)")
    rows = ids.withColumn("table_name", F.explode(F.array(F.lit("orders"), F.lit("products")))).selectExpr(
        "table_name", "id * 10 last_row_version", "id batch_id", "if(table_name = 'orders', id - 1, null) micro_batch_id"
    )
    schema = wh.watermark_rows().schema
    rows = rows.withColumn(schema[4].name, F.lit(datetime(2024, 1, 1)))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(wh.table_path("watermarks"))
    wh.refresh()
    assert wh.committed_batches() == [(2, 499), (502, 8999), (9001, 10000)]
    assert wh.watermarks()["products"]["last_row_version"] == 100_000 and wh.last_micro_batch() == 9999
    wh.write_watermarks({"orders": 7}, 10_001, datetime(2024, 1, 2))
    assert wh.committed_batches()[-1] == (9001, 10_001) and wh.watermarks()["orders"]["batch_id"] == 10_001
    assert wh.last_micro_batch() == 9999
