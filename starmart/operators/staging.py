"""Staging transforms: denormalize the source into one row per business entity.

Each function takes the source tables (optionally already cut to a version
window) and returns the staged DataFrame; writing it, with the batch id and
load time, is the loader's job. Lookups of fixed size are broadcast; joins to
tables that grow with the data are left to adaptive execution, which
broadcasts them only when their measured size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TYPE, line_total
from starmart.functions.text import business_key, ci_key
from starmart.operators.changes import latest_per_key

CUSTOMER_ATTRIBUTES = (
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "phone",
    "fax",
    "customer_desc",
)

EMPLOYEE_ATTRIBUTES = (
    "last_name",
    "first_name",
    "title",
    "title_of_courtesy",
    "birth_date",
    "hire_date",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "home_phone",
    "extension",
    "reports_to",
    "manager_name",
    "territory_description",
    "region_description",
)

PRODUCT_ATTRIBUTES = (
    "product_name",
    "category_name",
    "supplier_name",
    "quantity_per_unit",
    "unit_price",
    "units_in_stock",
    "units_on_order",
    "reorder_level",
    "discontinued",
)

SHIPPER_ATTRIBUTES = ("company_name", "phone")


def stage_customers(customers: DataFrame, bridge: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per stored customer id with its lowest demographic type.

    The type is the smallest ``customer_type_id`` of the customer's bridge rows
    (matched ignoring case and trailing spaces); its description is null when
    the customer has no type or the type is not a known demographic. The id is
    trimmed and upper-cased; rows are not validated here.
    """
    cust = latest_per_key(customers, ["customer_id"])
    lowest = (
        bridge.groupBy(ci_key("customer_id").alias("_k"))
        .agg(F.min("customer_type_id").alias("customer_type_id"))
    )
    demo = F.broadcast(
        latest_per_key(demographics, ["customer_type_id"]).select(
            ci_key("customer_type_id").alias("_t"), "customer_desc"
        )
    )
    typed = lowest.join(demo, ci_key(F.col("customer_type_id")) == F.col("_t"), "left")
    staged = cust.join(typed, ci_key(cust["customer_id"]) == typed["_k"], "left")
    return staged.select(
        business_key(cust["customer_id"]).alias("customer_id"),
        *[F.col(c) for c in CUSTOMER_ATTRIBUTES[:-1]],
        "customer_desc",
        cust["row_version"],
    )


def shared_customer_ids(customers: DataFrame) -> DataFrame:
    """Trimmed, upper-cased ids that belong to more than one customer, as ``customer_id``."""
    stored = customers.select("customer_id").distinct()
    return stored.groupBy(business_key("customer_id").alias("id")).count().filter("count > 1").select(F.col("id").alias("customer_id"))


def stage_employees(
    employees: DataFrame, employee_territories: DataFrame, territories: DataFrame, managers: DataFrame | None = None
) -> DataFrame:
    """One row per employee with manager name, territory and region.

    ``manager_name`` is the first and last name of the manager among
    ``managers`` (all employees, when ``employees`` are only some of them),
    ``N/A`` when there is none or the manager does not exist. Territory and region are independent
    minimums over the employee's existing territories (the region as text), and
    ``N/A`` when it has none.
    """
    emp = latest_per_key(employees, ["employee_id"])
    terr = F.broadcast(
        latest_per_key(territories, ["territory_id"]).select(
            ci_key("territory_id").alias("_tk"),
            F.rtrim("territory_description").alias("territory_description"),
            "region_id",
        )
    )
    per_emp = (
        employee_territories.select("employee_id", ci_key("territory_id").alias("_tk"))
        .join(terr, "_tk")
        .groupBy("employee_id")
        .agg(
            F.min("territory_description").alias("territory_description"),
            F.min("region_id").alias("region_id"),
        )
    )
    mgr = (emp if managers is None else latest_per_key(managers, ["employee_id"])).select(
        F.col("employee_id").alias("_mid"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("_mname"),
    )
    out = emp.join(mgr, F.col("reports_to") == F.col("_mid"), "left").join(per_emp, "employee_id", "left")
    return out.select(
        "employee_id",
        "last_name",
        "first_name",
        "title",
        "title_of_courtesy",
        "birth_date",
        "hire_date",
        "address",
        "city",
        "region",
        "postal_code",
        "country",
        "home_phone",
        "extension",
        "reports_to",
        F.coalesce(F.col("_mname"), F.lit("N/A")).alias("manager_name"),
        F.coalesce(F.col("territory_description"), F.lit("N/A")).alias("territory_description"),
        F.coalesce(F.col("region_id").cast("string"), F.lit("N/A")).alias("region_description"),
        emp["row_version"],
    )


def stage_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with category and supplier names; missing figures become 0.

    A missing or unknown category or supplier gives the name ``Unknown``.
    """
    prod = latest_per_key(products, ["product_id"])
    cat = F.broadcast(
        latest_per_key(categories, ["category_id"]).select(
            F.col("category_id").alias("_cid"), F.col("category_name").alias("_cname")
        )
    )
    sup = latest_per_key(suppliers, ["supplier_id"]).select(
        F.col("supplier_id").alias("_sid"), F.col("company_name").alias("_sname")
    )
    out = prod.join(cat, prod["category_id"] == cat["_cid"], "left").join(
        sup, prod["supplier_id"] == sup["_sid"], "left"
    )
    zero = F.lit(0).cast("short")
    return out.select(
        "product_id",
        "product_name",
        F.coalesce(F.col("_cname"), F.lit("Unknown")).alias("category_name"),
        F.coalesce(F.col("_sname"), F.lit("Unknown")).alias("supplier_name"),
        "quantity_per_unit",
        F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY_TYPE)).alias("unit_price"),
        F.coalesce(F.col("units_in_stock"), zero).alias("units_in_stock"),
        F.coalesce(F.col("units_on_order"), zero).alias("units_on_order"),
        F.coalesce(F.col("reorder_level"), zero).alias("reorder_level"),
        F.coalesce(F.col("discontinued"), F.lit(False)).alias("discontinued"),
        "row_version",
    )


def stage_shippers(shippers: DataFrame) -> DataFrame:
    """Id, name, phone and version of every shipper."""
    return latest_per_key(shippers, ["shipper_id"]).select("shipper_id", *SHIPPER_ATTRIBUTES, "row_version")


def distinct_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with repeated deliveries of the same line removed.

    Rows equal in (order_id, product_id) are copies of one line, so a plain
    ``distinct`` over the line's columns removes them; audit columns are left
    out so copies written at different times still collapse. Lines that are
    already partitioned by order are not shuffled again.
    """
    return order_details.select("order_id", "product_id", "unit_price", "quantity", "discount").distinct()


def distinct_sorted_lines(order_details: DataFrame) -> DataFrame:
    """The rows of ``distinct_lines``, found by sorting each order's lines and dropping those equal to the one before.

    Faster where all lines are joined to their orders, because that join needs
    them sorted anyway and no hash table of money values is built.
    """
    values = ["product_id", "unit_price", "quantity", "discount"]
    line = F.struct(*values)
    previous = F.lag(line).over(Window.partitionBy("order_id").orderBy(*values))
    lines = order_details.select("order_id", *values).withColumn("_previous", previous)
    return lines.filter(~F.col("_previous").eqNullSafe(line)).drop("_previous")


def stage_orders(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Order headers joined to their distinct lines.

    Null freight becomes 0. ``line_total`` is rounded to 4 decimals and
    ``order_total`` sums the order's line totals; both freight and order total
    repeat on every line of the order. Orders without lines and lines without
    an order drop out. ``order_id`` is the headers' primary key, so headers are
    taken as given (a change feed passes the latest version per order).
    """
    hdr = order_headers.select(
        "order_id",
        "customer_id",
        "employee_id",
        F.col("ship_via").alias("shipper_id"),
        "order_date",
        "required_date",
        "shipped_date",
        F.coalesce(F.col("freight"), F.lit(0).cast(MONEY_TYPE)).alias("freight"),
        F.col("row_version").alias("order_row_version"),
    )
    # Lines are hash-partitioned by order once: the de-duplication, the join
    # to headers and the per-order total then all reuse that partitioning.
    lines = distinct_sorted_lines(order_details.repartition("order_id")).select(
        "order_id",
        "product_id",
        "unit_price",
        "quantity",
        "discount",
        line_total("quantity", "unit_price", "discount").alias("line_total"),
    )
    joined = hdr.join(lines, "order_id")
    per_order = Window.partitionBy("order_id")
    return joined.withColumn("order_total", F.sum("line_total").over(per_order).cast(MONEY_TYPE))


def stage_replace_by_key(current: DataFrame, delta: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Replace all staged rows of changed keys with their current rows.

    Keys come from ``changed`` (for orders: the changed headers), so a key that
    lost every row is cleared too.
    """
    return current.join(changed.select(key).distinct(), key, "left_anti").unionByName(delta)


def reconcile_extract(source_rows: int, staged_rows: int, start: int, end: int) -> dict[str, int | str]:
    """Compare the number of source rows in the window with the staged rows."""
    return {
        "source_rows": int(source_rows),
        "staged_rows": int(staged_rows),
        "watermark_before": int(start),
        "watermark_after": int(end),
        "status": "MATCHED" if int(source_rows) == int(staged_rows) else "MISMATCH",
    }


def staged_sources(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage all five entities from the given source tables."""
    return {
        "customer": stage_customers(src["customers"], src["customer_customer_demo"], src["customer_demographics"]),
        "employee": stage_employees(src["employees"], src["employee_territories"], src["territories"]),
        "product": stage_products(src["products"], src["categories"], src["suppliers"]),
        "shipper": stage_shippers(src["shippers"]),
        "order": stage_orders(src["order_headers"], src["order_details"]),
    }
