"""Operational views and parameterized queries over the source tables.

These read the order-entry tables directly. Repeated deliveries of the same
order line count once; text ids match ignoring case and trailing spaces.
Extended price rounds each line to 2 decimals. Queries that the source ran
for one key take a set of keys here (a list or a DataFrame of keys; ``None``
means all), keeping the key in the output, so one call serves any number of
keys as a semi join instead of one query per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TYPE, exact_line_amount, extended_price, line_total
from starmart.functions.text import ci_key
from starmart.operators.staging import distinct_lines

Keys = Sequence | DataFrame | None

DEFAULT_YEAR = 2020
DEFAULT_ALLOWED_YEARS = tuple(range(2016, 2026))


def _keep_keys(df: DataFrame, col: str, keys: Keys, text: bool = False) -> DataFrame:
    """Rows whose ``col`` is among ``keys`` (all rows when ``keys`` is None)."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        kcol = keys.columns[0]
        left = ci_key(df[col]) if text else df[col]
        right = keys.select((ci_key(kcol) if text else F.col(kcol)).alias("_key")).distinct()
        return df.join(right, left == right["_key"], "left_semi")
    values = list(keys)
    if text:
        return df.filter(ci_key(col).isin([str(v).rstrip(" ").upper() for v in values]))
    return df.filter(F.col(col).isin(values))


def _year_range(col: str, year: int) -> Column:
    """``year-01-01 00:00 <= col <= year-12-31 00:00`` (later on 31 December is out)."""
    lo = F.lit(datetime(int(year), 1, 1)).cast("timestamp_ntz")
    hi = F.lit(datetime(int(year), 12, 31)).cast("timestamp_ntz")
    return F.col(col).between(lo, hi)


def _lines(src: Mapping[str, DataFrame], orders: DataFrame | None = None) -> DataFrame:
    """Distinct order lines; with ``orders``, only theirs, chosen before the lines are compared."""
    lines = src["order_details"]
    if orders is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return distinct_lines(lines).select("order_id", "product_id", "unit_price", "quantity", "discount")


def active_products_with_category(src: Mapping[str, DataFrame]) -> DataFrame:
    """Products not discontinued, with all their columns and category name."""
    p = src["products"].filter(~F.col("discontinued"))
    c = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
    return p.join(c, p["category_id"] == c["_cid"]).select(
        "product_id", "product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price",
        "units_in_stock", "units_on_order", "reorder_level", "discontinued", "category_name",
    )


def current_products(src: Mapping[str, DataFrame]) -> DataFrame:
    """Id and name of every product not discontinued."""
    return src["products"].filter(~F.col("discontinued")).select("product_id", "product_name")


def products_by_category(src: Mapping[str, DataFrame]) -> DataFrame:
    """Active products with category, pack size, stock and discontinued flag."""
    p = src["products"].filter(~F.col("discontinued"))
    c = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
    return p.join(c, p["category_id"] == c["_cid"]).select(
        "product_id", "category_name", "product_name", "quantity_per_unit", "units_in_stock", "discontinued"
    )


def products_above_average_price(src: Mapping[str, DataFrame]) -> DataFrame:
    """Products priced above the exact mean price (price * count > sum, no division)."""
    p = src["products"]
    stats = p.agg(F.sum("unit_price").alias("s"), F.count("unit_price").alias("n"))
    total, count = stats.select("s").scalar(), stats.select("n").scalar()
    return p.filter(F.col("unit_price") * count > total).select("product_id", "product_name", "unit_price")


def contacts_by_city(src: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct city, company and contact of customers and suppliers, tagged by kind."""
    cols = ["city", "company_name", "contact_name"]
    c = src["customers"].select(*cols, F.lit("Customers").alias("relationship"))
    s = src["suppliers"].select(*cols, F.lit("Suppliers").alias("relationship"))
    return c.unionByName(s).distinct()


def orders_with_customer(src: Mapping[str, DataFrame]) -> DataFrame:
    """Order headers with the ordering customer's name and address."""
    o = src["order_headers"]
    c = src["customers"].select(
        ci_key("customer_id").alias("_ck"), "company_name", "address", "city", "region", "postal_code", "country"
    )
    return o.join(c, ci_key(o["customer_id"]) == c["_ck"]).select(
        "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via",
        "freight", "company_name", "address", "city", "region", "postal_code", "country",
    )


def order_details_extended(src: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct order lines with product name and 2-decimal extended price."""
    lines = _lines(src)
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name")
    return lines.join(p, lines["product_id"] == p["_pid"]).select(
        "order_id", "product_id", "product_name", "unit_price", "quantity", "discount",
        extended_price("quantity", "unit_price", "discount").alias("extended_price"),
    )


def order_subtotals(src: Mapping[str, DataFrame], orders: DataFrame | None = None) -> DataFrame:
    """Sum of 2-decimal extended prices per order present in the lines (only of ``orders`` when given)."""
    return _lines(src, orders).groupBy("order_id").agg(
        F.sum(extended_price("quantity", "unit_price", "discount")).cast(MONEY_TYPE).alias("subtotal")
    )


def invoices(src: Mapping[str, DataFrame]) -> DataFrame:
    """Invoice lines: order, customer, salesperson, shipper and product, all inner-joined."""
    o = src["order_headers"]
    c = src["customers"].select(
        ci_key("customer_id").alias("_ck"), F.col("customer_id").alias("_cid"), F.col("company_name").alias("customer_name"),
        "address", "city", "region", "postal_code", "country",
    )
    e = src["employees"].select(
        F.col("employee_id").alias("_eid"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("salesperson"),
    )
    s = F.broadcast(src["shippers"].select(F.col("shipper_id").alias("_sid"), F.col("company_name").alias("shipper_name")))
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name")
    lines = _lines(src)
    j = (
        o.join(c, ci_key(o["customer_id"]) == c["_ck"])
        .join(e, o["employee_id"] == e["_eid"])
        .join(s, o["ship_via"] == s["_sid"])
        .join(lines, "order_id")
        .join(p, F.col("product_id") == p["_pid"])
    )
    return j.select(
        "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country",
        o["customer_id"], "customer_name", "address", "city", "region", "postal_code", "country", "salesperson",
        "order_id", "order_date", "required_date", "shipped_date", "shipper_name", "product_id", "product_name",
        "unit_price", "quantity", "discount", extended_price("quantity", "unit_price", "discount").alias("extended_price"),
        "freight",
    )


def _product_sales(src: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Extended sales of the given orders per product id, so that a product with many lines joins as one row."""
    return _lines(src, orders).groupBy(F.col("product_id").alias("_pid")).agg(
        F.sum(extended_price("quantity", "unit_price", "discount")).alias("_sales")
    )


def _category_sales(src: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    p = src["products"].select("product_id", "product_name", F.col("category_id").alias("_pcat"))
    c = F.broadcast(src["categories"].select("category_id", "category_name"))
    sales = _product_sales(src, orders)
    return sales.join(p, sales["_pid"] == p["product_id"]).join(c, F.col("_pcat") == c["category_id"])


def product_sales_for_year(src: Mapping[str, DataFrame], year: int = DEFAULT_YEAR) -> DataFrame:
    """Extended sales per category and product for orders shipped in ``year``."""
    o = src["order_headers"].filter(_year_range("shipped_date", year))
    return _category_sales(src, o).groupBy("category_name", "product_name").agg(
        F.sum("_sales").cast(MONEY_TYPE).alias("product_sales")
    )


def category_sales_for_year(src: Mapping[str, DataFrame], year: int = DEFAULT_YEAR) -> DataFrame:
    """Extended sales per category for orders shipped in ``year``."""
    return product_sales_for_year(src, year).groupBy("category_name").agg(
        F.sum("product_sales").cast(MONEY_TYPE).alias("category_sales")
    )


def sales_by_category(src: Mapping[str, DataFrame], year: int = DEFAULT_YEAR) -> DataFrame:
    """Extended sales per category and product for orders placed in ``year``."""
    o = src["order_headers"].filter(_year_range("order_date", year))
    return _category_sales(src, o).groupBy("category_id", "category_name", "product_name").agg(
        F.sum("_sales").cast(MONEY_TYPE).alias("product_sales")
    )


def customers_with_orders(src: Mapping[str, DataFrame], year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct ordering customers of ``year``; orders without a known customer add one all-null row."""
    o = src["order_headers"].filter(_year_range("order_date", year)).select(ci_key("customer_id").alias("_ok"))
    c = src["customers"].select(
        ci_key("customer_id").alias("_ck"), "customer_id", "company_name", "city", "country"
    )
    return c.join(o, c["_ck"] == o["_ok"], "right").select("customer_id", "company_name", "city", "country").distinct()


def large_orders(src: Mapping[str, DataFrame], year: int = DEFAULT_YEAR, threshold: float = 2500) -> DataFrame:
    """Orders shipped in ``year`` with a known customer and a subtotal above ``threshold``."""
    o = src["order_headers"].filter(_year_range("shipped_date", year))
    c = src["customers"].select(ci_key("customer_id").alias("_ck"), "company_name")
    j = o.join(c, ci_key(o["customer_id"]) == c["_ck"]).join(order_subtotals(src, o), "order_id")
    return j.filter(F.col("subtotal") > F.lit(threshold)).select("order_id", "subtotal", "company_name", "shipped_date")


def shipped_order_subtotals(src: Mapping[str, DataFrame]) -> DataFrame:
    """Shipped date, order and subtotal of every shipped order with lines."""
    o = src["order_headers"].filter(F.col("shipped_date").isNotNull()).select("order_id", "shipped_date")
    return o.join(order_subtotals(src), "order_id").select("shipped_date", "order_id", "subtotal")


def customer_product_history(src: Mapping[str, DataFrame], customers: Keys = None) -> DataFrame:
    """Total quantity each customer bought per product name."""
    c = _keep_keys(src["customers"], "customer_id", customers, text=True).select(
        ci_key("customer_id").alias("_ck"), "customer_id"
    )
    o = src["order_headers"].select("order_id", ci_key("customer_id").alias("_ok"))
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name")
    lines = _lines(src)
    # Totals per product id come first, so a product on many lines is one row per customer when names are joined.
    bought = c.join(o, c["_ck"] == o["_ok"]).join(lines, "order_id").groupBy("customer_id", "product_id")
    named = bought.agg(F.sum("quantity").alias("quantity")).join(p, F.col("product_id") == p["_pid"])
    return named.groupBy("customer_id", "product_name").agg(F.sum("quantity").cast("long").alias("total"))


def customer_orders(src: Mapping[str, DataFrame], customers: Keys = None) -> DataFrame:
    """Order ids and dates for the given customers (all when None)."""
    o = src["order_headers"].filter(F.col("customer_id").isNotNull())
    o = _keep_keys(o, "customer_id", customers, text=True)
    return o.select("customer_id", "order_id", "order_date", "required_date", "shipped_date")


def order_line_prices(src: Mapping[str, DataFrame], orders: Keys = None) -> DataFrame:
    """Lines of the given orders with rounded price, whole discount percent and line total."""
    lines = _keep_keys(_lines(src), "order_id", orders)
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name")
    ext = F.round(F.round(exact_line_amount("quantity", "unit_price", "discount"), 4), 2)
    return lines.join(p, lines["product_id"] == p["_pid"]).select(
        "order_id", "product_id", "product_name", F.round("unit_price", 2).cast("decimal(19,2)").alias("unit_price"),
        "quantity", (F.col("discount") * F.lit(100)).cast("int").alias("discount_pct"),
        ext.cast("decimal(19,2)").alias("extended_price"),
    )


def _shipped_between(src: Mapping[str, DataFrame], begin: datetime, end: datetime) -> DataFrame:
    lo, hi = F.lit(begin).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return src["order_headers"].filter(F.col("shipped_date").between(lo, hi))


def employee_sales_by_country(src: Mapping[str, DataFrame], begin: datetime, end: datetime) -> DataFrame:
    """Order subtotals with the employee's country and name, shipped between ``begin`` and ``end``."""
    o = _shipped_between(src, begin, end)
    e = src["employees"].select(F.col("employee_id").alias("_eid"), "country", "last_name", "first_name")
    j = o.join(e, o["employee_id"] == e["_eid"]).join(order_subtotals(src, o), "order_id")
    return j.select("country", "last_name", "first_name", "shipped_date", "order_id", "subtotal")


def shipped_sales_between(src: Mapping[str, DataFrame], begin: datetime, end: datetime) -> DataFrame:
    """Order subtotals shipped between ``begin`` and ``end``, with the year as text."""
    o = _shipped_between(src, begin, end)
    j = o.join(order_subtotals(src, o), "order_id")
    return j.select("shipped_date", "order_id", "subtotal", F.date_format("shipped_date", "yyyy").alias("year"))


def category_purchases(
    src: Mapping[str, DataFrame],
    category: str,
    year: int = DEFAULT_YEAR,
    allowed_years: Sequence[int] = DEFAULT_ALLOWED_YEARS,
) -> DataFrame:
    """Per product name of one category: 2-decimal line amounts summed, rounded to whole units.

    A year outside ``allowed_years`` is replaced by the last allowed year.
    """
    allowed = list(allowed_years)
    y = int(year) if int(year) in allowed else allowed[-1]
    o = src["order_headers"].filter(F.year("order_date") == F.lit(y))
    cats = src["categories"].filter(ci_key("category_name") == F.lit(category.rstrip(" ").upper()))
    sales = _product_sales(src, o)
    p = src["products"].select("product_id", "product_name", "category_id")
    wanted = p.join(F.broadcast(cats.select("category_id")), "category_id", "left_semi")
    return sales.join(wanted, sales["_pid"] == wanted["product_id"]).groupBy("product_name").agg(
        F.round(F.sum("_sales"), 0).cast("decimal(14,0)").alias("total_purchase")
    )


def most_expensive_products(src: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` highest-priced products, ties to the smaller id (top-k, not a global sort)."""
    p = src["products"].filter(F.col("unit_price").isNotNull()).select("product_id", "product_name", "unit_price")
    order = [F.col("unit_price").desc(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_id",
                      "product_name", "unit_price")


def customer_order_lines(
    src: Mapping[str, DataFrame],
    customers: Keys = None,
    from_date: datetime | None = None,
    to_date: datetime | None = None,
) -> DataFrame:
    """Order lines of the given customers (all when None), optionally bounded by order date."""
    o = _keep_keys(src["order_headers"], "customer_id", customers, text=True)
    if from_date is not None:
        o = o.filter(F.col("order_date") >= F.lit(from_date).cast("timestamp_ntz"))
    if to_date is not None:
        o = o.filter(F.col("order_date") <= F.lit(to_date).cast("timestamp_ntz"))
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name", F.col("category_id").alias("_pcat"))
    c = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
    s = F.broadcast(src["shippers"].select(F.col("shipper_id").alias("_sid"), F.col("company_name").alias("shipper_name")))
    j = (
        o.join(_lines(src), "order_id")
        .join(p, F.col("product_id") == p["_pid"])
        .join(c, F.col("_pcat") == c["_cid"])
        .join(s, o["ship_via"] == s["_sid"], "left")
    )
    return j.select(
        "customer_id", "order_id", "order_date", "required_date", "shipped_date", "product_id", "product_name",
        "category_name", "shipper_name", "unit_price", "quantity", "discount",
        line_total("quantity", "unit_price", "discount").alias("line_total"), "freight",
    )


def low_stock_products(src: Mapping[str, DataFrame], threshold: int | None = None) -> DataFrame:
    """Active products at or below ``threshold`` units, or their own reorder level."""
    p = src["products"].filter(~F.col("discontinued"))
    limit = F.lit(int(threshold)) if threshold is not None else F.col("reorder_level")
    p = p.filter(F.col("units_in_stock") <= limit)
    c = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
    s = src["suppliers"].select(F.col("supplier_id").alias("_sid"), F.col("company_name").alias("supplier_name"))
    j = p.join(c, p["category_id"] == c["_cid"], "left").join(s, p["supplier_id"] == s["_sid"], "left")
    return j.select("product_id", "product_name", "category_name", "supplier_name", "units_in_stock",
                    "units_on_order", "reorder_level")


def order_summary_header(src: Mapping[str, DataFrame], orders: Keys = None) -> DataFrame:
    """Header of the given orders with customer, sales representative and shipper."""
    o = _keep_keys(src["order_headers"], "order_id", orders)
    c = src["customers"].select(ci_key("customer_id").alias("_ck"), "company_name", "contact_name")
    e = src["employees"].select(
        F.col("employee_id").alias("_eid"), F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("sales_rep")
    )
    s = F.broadcast(src["shippers"].select(F.col("shipper_id").alias("_sid"), F.col("company_name").alias("shipper_name")))
    j = (
        o.join(c, ci_key(o["customer_id"]) == c["_ck"], "left")
        .join(e, o["employee_id"] == e["_eid"], "left")
        .join(s, o["ship_via"] == s["_sid"], "left")
    )
    return j.select(
        "order_id", "order_date", "required_date", "shipped_date", "freight", "ship_name", "ship_city", "ship_country",
        "company_name", "contact_name", "sales_rep", "shipper_name",
    )


def order_summary_lines(src: Mapping[str, DataFrame], orders: Keys = None) -> DataFrame:
    """Lines of the given orders with product, category and line total."""
    lines = _keep_keys(_lines(src), "order_id", orders)
    p = src["products"].select(F.col("product_id").alias("_pid"), "product_name", F.col("category_id").alias("_pcat"))
    c = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
    j = lines.join(p, lines["product_id"] == p["_pid"]).join(c, F.col("_pcat") == c["_cid"])
    return j.select(
        "order_id", "product_id", "product_name", "category_name", "unit_price", "quantity", "discount",
        line_total("quantity", "unit_price", "discount").alias("line_total"),
    )
