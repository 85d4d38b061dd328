"""How order lines are written to files."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.operators.facts import FACT_SCHEMA
from starmart.plans.warehouse import Warehouse


def test_order_lines_are_written_without_dictionaries(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = spark.range(1000).select(
        *[(F.col("id") if f.name == "order_id" else F.lit(1)).cast(f.dataType).alias(f.name)
          for f in FACT_SCHEMA if f.name != "created_date"],
        F.lit("2025-01-01").cast("timestamp_ntz").alias("created_date"),
    )
    assert wh.write_snapshot("staging/orders", lines, 1) == 1000
    assert wh.append_fact(lines, 1) == 1000
    for table in ("staging/orders", "fact_orders"):
        files = list((tmp_path / "wh" / table).rglob("*.parquet"))
        assert files
        for file in files:
            group = pq.ParquetFile(file).metadata.row_group(0)
            assert not any(group.column(i).has_dictionary_page for i in range(group.num_columns))
