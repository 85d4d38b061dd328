"""The order-line fact: surrogate-key resolution and append-only loading.

One fact row per distinct (order_id, product_id). Keys that cannot be
resolved become the unknown member -1; dates outside the calendar, or null,
get date key 0. The fact is append-only: a line already loaded is never
appended again nor updated, so a later change to a loaded line (for example a
new shipped date) does not reach the fact. What an order only learns later, its
total after more lines and a customer, employee or shipper that arrives after
it, is kept in one correction row per order and applied when the fact is read.
A product that arrives after its lines is looked up when the fact is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import date_key
from starmart.functions.text import business_key
from starmart.operators.dimensions import UNKNOWN_CUSTOMER_ID, UNKNOWN_KEY

SOURCE_SYSTEM = "order-entry"

FACT_COLUMNS = (
    "order_id", "product_id", "customer_id", "employee_id", "shipper_id", "customer_key", "product_key",
    "employee_key", "shipper_key", "date_key_order", "date_key_required", "date_key_shipped", "quantity",
    "unit_price", "discount", "freight", "line_total", "order_total", "order_year", "etl_batch_id",
)

STORED_FACT_COLUMNS = FACT_COLUMNS + ("created_date", "source_system")

# Schema of the stored fact as read back (partition columns last).
FACT_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in ("order_id", "product_id")],
        T.StructField("customer_id", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in ("employee_id", "shipper_id", "customer_key", "product_key",
                                                    "employee_key", "shipper_key")],
        *[T.StructField(c, T.IntegerType()) for c in ("date_key_order", "date_key_required", "date_key_shipped")],
        T.StructField("quantity", T.DecimalType(18, 4)),
        T.StructField("unit_price", T.DecimalType(19, 4)),
        T.StructField("discount", T.DecimalType(5, 4)),
        T.StructField("freight", T.DecimalType(19, 4)),
        T.StructField("line_total", T.DecimalType(19, 4)),
        T.StructField("order_total", T.DecimalType(19, 4)),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("etl_batch_id", T.LongType()),
        T.StructField("order_year", T.IntegerType()),
    ]
)

# Columns that all lines of an order share and that can change after a line was loaded.
ORDER_COLUMNS = (
    "customer_id", "customer_key", "employee_id", "employee_key", "shipper_id", "shipper_key", "order_total",
)

CORRECTION_SCHEMA = T.StructType(
    [
        FACT_SCHEMA["order_id"],
        *[FACT_SCHEMA[c] for c in ORDER_COLUMNS],
        T.StructField("replaced", T.BooleanType()),
        FACT_SCHEMA["etl_batch_id"],
    ]
)


def resolve_fact_lines(
    staged_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
    dim_shipper: DataFrame,
    batch_id: int,
    now: datetime,
) -> DataFrame:
    """Turn staged order lines into fact rows with surrogate and date keys.

    The customer resolves to its current dimension row by trimmed, upper-cased
    id (only validated customers are in the dimension), otherwise to ``UNK``
    and key -1. Employee and shipper ids are kept when their row exists,
    otherwise -1. The shipper lookup is a fixed-size table and is broadcast;
    the growing dimensions are joined on their keys and left to adaptive
    execution, which broadcasts them only when measured small and splits
    skewed partitions of a hot key otherwise.
    """
    unk = F.lit(UNKNOWN_KEY).cast("long")
    cur = dim_customer.filter(F.col("is_current") & (F.col("customer_key") != unk)).select(
        F.col("customer_id").alias("_ck"), "customer_key"
    )
    prod = dim_product.filter(F.col("product_key") != unk).select(F.col("product_id").alias("_pid"), "product_key")
    emp = dim_employee.filter(F.col("employee_key") != unk).select(F.col("employee_id").alias("_eid"), "employee_key")
    shp = F.broadcast(
        dim_shipper.filter(F.col("shipper_key") != unk).select(F.col("shipper_id").alias("_sid"), "shipper_key")
    )
    s = staged_orders.withColumn("_ck", business_key("customer_id"))
    j = (
        s.join(cur, "_ck", "left")
        .join(prod, s["product_id"] == prod["_pid"], "left")
        .join(emp, s["employee_id"] == emp["_eid"], "left")
        .join(shp, s["shipper_id"] == shp["_sid"], "left")
    )
    return j.select(
        "order_id",
        "product_id",
        F.when(F.col("customer_key").isNotNull(), F.col("_ck")).otherwise(F.lit(UNKNOWN_CUSTOMER_ID)).alias("customer_id"),
        F.when(F.col("employee_key").isNotNull(), F.col("employee_id")).otherwise(unk).alias("employee_id"),
        F.when(F.col("shipper_key").isNotNull(), F.col("shipper_id")).otherwise(unk).alias("shipper_id"),
        F.coalesce(F.col("customer_key"), unk).alias("customer_key"),
        F.coalesce(F.col("product_key"), unk).alias("product_key"),
        F.coalesce(F.col("employee_key"), unk).alias("employee_key"),
        F.coalesce(F.col("shipper_key"), unk).alias("shipper_key"),
        date_key("order_date").alias("date_key_order"),
        date_key("required_date").alias("date_key_required"),
        date_key("shipped_date").alias("date_key_shipped"),
        F.col("quantity").cast("decimal(18,4)").alias("quantity"),
        F.col("unit_price").cast("decimal(19,4)").alias("unit_price"),
        F.col("discount").cast("decimal(5,4)").alias("discount"),
        F.col("freight").cast("decimal(19,4)").alias("freight"),
        F.col("line_total").cast("decimal(19,4)").alias("line_total"),
        F.col("order_total").cast("decimal(19,4)").alias("order_total"),
        F.year("order_date").cast("int").alias("order_year"),
        F.lit(int(batch_id)).cast("long").alias("etl_batch_id"),
        F.lit(now).cast("timestamp_ntz").alias("created_date"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
    )


def unloaded_orders(order_headers: DataFrame, order_details: DataFrame, loaded: DataFrame) -> DataFrame:
    """``order_id`` of orders with a line that is not among the ``loaded`` lines (``order_id, products``).

    Both sides hold one row per order before they are joined. Lines without an order don't count.
    """
    present = order_details.groupBy("order_id").agg(F.collect_set("product_id").alias("present"))
    known = F.coalesce("products", F.array().cast("array<long>"))
    new = present.join(loaded, "order_id", "left").filter(F.size(F.array_except("present", known)) > 0)
    return new.select("order_id").join(order_headers.select("order_id"), "order_id", "left_semi")


def new_fact_lines(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Candidates whose product is not among the ``loaded`` lines (``order_id, products``) of their order."""
    new = F.col("products").isNull() | ~F.array_contains("products", F.col("product_id"))
    return candidates.join(loaded, "order_id", "left").filter(new).drop("products")


def order_corrections(
    fact: DataFrame,
    staged_orders: DataFrame | None,
    order_headers: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_shipper: DataFrame,
    shared: DataFrame,
) -> DataFrame:
    """``order_id`` and ``ORDER_COLUMNS`` of loaded orders whose total or resolved ids have changed.

    Looks at orders that were staged again and at those with a customer, employee or shipper still unknown. An id once
    resolved stays as it is, but for customer ids that turn out to be ``shared`` by several customers: they belong to
    none of them.
    """
    unk = F.lit(UNKNOWN_KEY).cast("long")
    if staged_orders is None:
        seen = fact.withColumn("new_total", F.lit(None).cast("decimal(19,4)"))
    else:
        totals = staged_orders.groupBy("order_id").agg(F.max("order_total").cast("decimal(19,4)").alias("new_total"))
        seen = fact.join(totals, "order_id", "left")
    unknown = (F.col("customer_key") == unk) | (F.col("employee_key") == unk) | (F.col("shipper_key") == unk)
    seen = seen.join(shared.withColumn("is_shared", F.lit(True)), "customer_id", "left")
    open_lines = seen.filter(unknown | F.col("new_total").isNotNull() | F.col("is_shared"))
    stored = open_lines.select("order_id", *ORDER_COLUMNS, "new_total", "is_shared").distinct()
    headers = order_headers.select(
        F.col("order_id").alias("_oid"),
        business_key("customer_id").alias("_ck"),
        F.col("employee_id").alias("_eid"),
        F.col("ship_via").alias("_sid"),
    )
    open_orders = stored.join(headers, stored["order_id"] == headers["_oid"])
    known = {}
    for name, dim, key in (
        ("customer", dim_customer.filter("is_current"), "_ck"),
        ("employee", dim_employee, "_eid"),
        ("shipper", dim_shipper, "_sid"),
    ):
        rows = dim.filter(F.col(f"{name}_key") != unk)
        rows = rows.select(F.col(f"{name}_id").alias(key), F.col(f"{name}_key").alias(f"new_{name}"))
        open_orders = open_orders.join(rows, key, "left")
        found = (F.col(f"{name}_key") == unk) & F.col(f"new_{name}").isNotNull()
        known[f"{name}_id"] = F.when(found, F.col(key)).otherwise(F.col(f"{name}_id"))
        known[f"{name}_key"] = F.when(found, F.col(f"new_{name}")).otherwise(F.col(f"{name}_key"))
    known["customer_id"] = F.when(F.col("is_shared"), F.lit(UNKNOWN_CUSTOMER_ID)).otherwise(known["customer_id"])
    known["customer_key"] = F.when(F.col("is_shared"), unk).otherwise(known["customer_key"])
    known["order_total"] = F.coalesce("new_total", "order_total")
    changed = F.lit(False)
    for column, value in known.items():
        changed = changed | ~value.eqNullSafe(F.col(column))
    return open_orders.filter(changed).select("order_id", *[known[c].alias(c) for c in ORDER_COLUMNS])


def with_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Fact lines with the newest correction of their order that is younger than the line.

    Lines older than a correction that says ``replaced`` are left out: a later batch loaded their order anew.
    """
    replaced, batch = F.coalesce("replaced", F.lit(False)), F.col("etl_batch_id")
    newest = corrections.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max(F.when(~replaced, F.struct("etl_batch_id", *ORDER_COLUMNS))).alias("_new"),
        F.max(F.when(replaced, batch)).alias("_anew"),
    )
    joined = fact.join(newest, fact["order_id"] == newest["_oid"], "left").filter(F.coalesce(F.col("_anew") <= batch, F.lit(True)))
    younger = F.col("_new.etl_batch_id") > batch
    fixed = {c: F.when(younger, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ORDER_COLUMNS}
    return joined.select(*[fixed.get(c, F.col(c)) for c in fact.columns])


def with_late_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines with the key of a product that came into the dimension after its lines.

    Only lines with an unknown product are joined, so the others are not shuffled.
    """
    unk = F.lit(UNKNOWN_KEY).cast("long")
    products = dim_product.filter(F.col("product_key") != unk).select(
        F.col("product_id").alias("_pid"), F.col("product_key").alias("_new")
    )
    unknown = fact.filter(F.col("product_key") == unk)
    found = unknown.join(products, unknown["product_id"] == products["_pid"], "left")
    found = found.withColumn("product_key", F.coalesce("_new", "product_key")).select(*fact.columns)
    return fact.filter(F.col("product_key") != unk).unionByName(found)
