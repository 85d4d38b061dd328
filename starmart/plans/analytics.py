"""Sales analytics over the star schema.

Every query reads the committed fact and joins only the dimensions it needs,
so the Parquet scan reads only the fact columns used. The calendar (fixed
size: one row per day) and the shipper dimension (a fixed-size lookup) are
broadcast; customer, product and employee dimensions grow with the data and
are joined on their surrogate keys, left to adaptive execution. Aggregates are
partial before the shuffle, so a hot customer or product key is combined
map-side rather than gathered into one task. Windows run only over
aggregated rows (one per month, year or group).

Conventions: revenue = sum of ``line_total``; units = sum of ``quantity``;
orders = exact distinct ``order_id``; averages and ratios divide with
``money_div`` (truncated toward zero at 4 decimals). "Dated" means an order
date key > 0.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TYPE, exact_discount_amount, money_div, percent_2dp
from starmart.operators.keys import assign_surrogate_keys
from starmart.plans.warehouse import Warehouse

UNITS_TYPE = "decimal(28,4)"


def _fact(wh: Warehouse) -> DataFrame:
    return wh.fact()


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date_key_order") > 0)


def _cal(wh: Warehouse, prefix: str = "") -> DataFrame:
    cal = wh.calendar()
    return F.broadcast(cal.select(*[F.col(c).alias(prefix + c) for c in cal.columns]))


def revenue() -> Column:
    """Sum of line totals, as money."""
    return F.sum("line_total").cast(MONEY_TYPE)


def units() -> Column:
    """Sum of quantities."""
    return F.sum("quantity").cast(UNITS_TYPE)


def orders() -> Column:
    """Exact number of distinct orders."""
    return F.countDistinct("order_id").cast("long")


def avg_line() -> Column:
    """Average line total, truncated at 4 decimals."""
    return money_div(F.sum("line_total"), F.count(F.lit(1)))


def discount_amount() -> Column:
    """Sum of discount * unit price * quantity, exact, rounded to 4 decimals."""
    return F.round(F.sum(exact_discount_amount("quantity", "unit_price", "discount")), 4).cast(MONEY_TYPE)


def per_key_totals(f: DataFrame, key: str) -> DataFrame:
    """Additive totals per surrogate key, combined map-side before any shuffle.

    Every order has one customer, employee and shipper, so order counts per
    key add up exactly to order counts of any grouping of keys. Joining these
    per-key rows (one per key) to a dimension keeps a hot key out of the join.
    """
    return f.groupBy(key).agg(
        F.countDistinct("order_id").alias("_orders"),
        F.sum("line_total").alias("_rev"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("freight").alias("_freight"),
    )


def per_product_name(f: DataFrame, wh: Warehouse) -> DataFrame:
    """Totals per product name and category: ``orders, _rev, _units, _lines, _prices, _priced``.

    Lines are totalled per product key before names are joined, so a hot product stays out of the join. An order can
    hold several products of one name, which must count once: only lines of such products are joined to their names.
    """
    name = ["product_name", "category_name"]
    prod = wh.dimension("product").select("product_key", *name)
    # Sums are apart from the order counts, so that only keys are shuffled for every line, not its amounts.
    sums = f.groupBy("product_key").agg(
        F.sum("line_total").alias("_rev"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines"),
        F.sum("unit_price").alias("_prices"), F.count("unit_price").alias("_priced"),
    )
    totals = f.groupBy("product_key").agg(F.countDistinct("order_id").alias("orders")).join(sums, "product_key")
    same_name = Window.partitionBy(*name)
    sharing = prod.select("product_key", F.min("product_key").over(same_name).alias("first_key"), F.count(F.lit(1)).over(same_name).alias("keys"))
    # Minus the number of times that an order was counted again under the same name; the name's first product stands for it.
    held = f.join(sharing.filter("keys > 1"), "product_key").groupBy("first_key", "order_id")
    again = held.agg(F.countDistinct("product_key").alias("times")).filter("times > 1").groupBy(F.col("first_key").alias("product_key"))
    again = again.agg((F.count(F.lit(1)) - F.sum("times")).alias("orders"))
    return (
        totals.unionByName(again, allowMissingColumns=True).join(prod, "product_key").drop("product_key")
        .groupBy(*name).agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])
    )


def _rolled() -> list[Column]:
    return [
        F.sum("_orders").cast("long").alias("orders"),
        F.sum("_rev").cast(MONEY_TYPE).alias("revenue"),
        F.sum("_lines").alias("_lines"),
        F.sum("_units").cast(UNITS_TYPE).alias("units"),
        F.sum("_freight").alias("_freight"),
    ]


def key_to_date(k: Column) -> Column:
    """Calendar key ``yyyymmdd`` back to a date (null for key 0 or null)."""
    return F.when(k > 0, F.to_date(k.cast("string"), "yyyyMMdd"))


# ---------------------------------------------------------------------------
# Warehouse views
# ---------------------------------------------------------------------------


def sales_by_date(wh: Warehouse) -> DataFrame:
    """Daily sales per order date key, the unknown date 0 included."""
    f = _fact(wh)
    agg = f.groupBy("date_key_order").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"),
        avg_line().alias("avg_line"), F.sum("freight").cast(MONEY_TYPE).alias("freight"),
        discount_amount().alias("discount_amount"),
    )
    cal = _cal(wh)
    out = agg.join(cal, agg["date_key_order"] == cal["date_key"], "left")
    return out.select(
        F.col("date_key_order").alias("date_key"), "year", "quarter", "month", "month_name", "quarter_name",
        "orders", "units", "revenue", "avg_line", "freight", "discount_amount",
    )


def sales_by_customer(wh: Warehouse) -> DataFrame:
    """Per current customer version: sales and first and last order date.

    Sales recorded against closed versions of a customer drop out.
    """
    f = _fact(wh)
    cur = wh.dimension("customer").filter(F.col("is_current")).select(
        "customer_key", "customer_id", "company_name", "city", "country"
    )
    agg = f.groupBy("customer_key").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"), avg_line().alias("avg_line"),
        F.min(F.when(F.col("date_key_order") > 0, F.col("date_key_order"))).alias("_first"),
        F.max(F.when(F.col("date_key_order") > 0, F.col("date_key_order"))).alias("_last"),
    )
    out = agg.join(cur, "customer_key")
    return out.select(
        "customer_id", "company_name", "city", "country", "orders", "units", "revenue", "avg_line",
        key_to_date(F.col("_first")).alias("first_order"), key_to_date(F.col("_last")).alias("last_order"),
    )


def sales_by_employee(wh: Warehouse) -> DataFrame:
    """Per employee dimension row reached by the fact: orders, units, revenue, average line."""
    f = _fact(wh)
    emp = wh.dimension("employee").select("employee_key", "employee_id", "full_name", "title", "country")
    agg = f.groupBy("employee_key").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"), avg_line().alias("avg_line")
    )
    return agg.join(emp, "employee_key").select(
        "employee_id", "full_name", "title", "country", "orders", "units", "revenue", "avg_line"
    )


def sales_by_product(wh: Warehouse) -> DataFrame:
    """Per product dimension row reached by the fact: sales, average price and discount amount."""
    f = _fact(wh)
    prod = wh.dimension("product").select(
        "product_key", "product_id", "product_name", "category_name", "supplier_name", "discontinued"
    )
    agg = f.groupBy("product_key").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"),
        money_div(F.sum("unit_price"), F.count("unit_price")).alias("avg_price"),
        discount_amount().alias("discount_amount"),
    )
    return agg.join(prod, "product_key").select(
        "product_id", "product_name", F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
        F.coalesce("supplier_name", F.lit("Unknown")).alias("supplier_name"), "discontinued",
        "orders", "units", "revenue", "avg_price", "discount_amount",
    )


def sales_by_shipper(wh: Warehouse) -> DataFrame:
    """Per shipper reached by the fact: sales and freight, counted once per line."""
    f = _fact(wh)
    shp = F.broadcast(wh.dimension("shipper").select("shipper_key", "shipper_id", "company_name"))
    agg = f.groupBy("shipper_key").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"),
        F.sum("freight").cast(MONEY_TYPE).alias("total_freight"),
        money_div(F.sum("freight"), F.count(F.lit(1))).alias("avg_freight"),
    )
    return agg.join(shp, "shipper_key").select(
        "shipper_id", "company_name", "orders", "units", "revenue", "total_freight", "avg_freight"
    )


def monthly_revenue_trend(wh: Warehouse) -> DataFrame:
    """Dated revenue, orders, units and average line per calendar month."""
    f = _dated(_fact(wh))
    cal = _cal(wh)
    j = f.join(cal, f["date_key_order"] == cal["date_key"])
    return j.groupBy("year", "month", "month_name", "quarter").agg(
        revenue().alias("revenue"), orders().alias("orders"), units().alias("units"), avg_line().alias("avg_line")
    ).select("year", "month", "month_name", "quarter", "revenue", "orders", "units", "avg_line")


def _top(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """Top ``n`` rows by ``order`` with ``rank_no`` 1..n (a top-k, not a global sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` product rows with the highest revenue, ties to the smaller product id."""
    f = _fact(wh)
    prod = wh.dimension("product").select("product_key", "product_id", "product_name", "category_name")
    agg = f.groupBy("product_key").agg(revenue().alias("revenue"), units().alias("units"), orders().alias("orders"))
    j = agg.join(prod, "product_key")
    t = _top(j, n, [F.col("revenue").desc(), F.col("product_id").asc()])
    return t.select("rank_no", "product_id", "product_name", "category_name", "revenue", "units", "orders")


def kpi_summary(wh: Warehouse) -> DataFrame:
    """One row of headline figures over dated sales."""
    f = _dated(_fact(wh))
    return f.agg(
        orders().alias("orders"),
        F.countDistinct("customer_key").cast("long").alias("customers"),
        F.countDistinct("product_key").cast("long").alias("products"),
        revenue().alias("revenue"),
        F.sum("freight").cast(MONEY_TYPE).alias("freight"),
        discount_amount().alias("discount_amount"),
        avg_line().alias("avg_line"),
        units().alias("units"),
        key_to_date(F.min("date_key_order")).alias("first_date"),
        key_to_date(F.max("date_key_order")).alias("last_date"),
    )


# ---------------------------------------------------------------------------
# Analytical queries
# ---------------------------------------------------------------------------


def revenue_by_quarter(wh: Warehouse) -> DataFrame:
    """Dated revenue, orders, units and average line per year and quarter."""
    f = _dated(_fact(wh))
    cal = _cal(wh)
    j = f.join(cal, f["date_key_order"] == cal["date_key"])
    return j.groupBy("year", "quarter_name").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue"), avg_line().alias("avg_line")
    )


def _monthly_revenue(wh: Warehouse) -> DataFrame:
    f = _dated(_fact(wh))
    cal = _cal(wh)
    j = f.join(cal, f["date_key_order"] == cal["date_key"])
    return j.groupBy("year", "month").agg(revenue().alias("revenue"))


def monthly_yoy_growth(wh: Warehouse) -> DataFrame:
    """Monthly revenue against the same month of the latest earlier year present."""
    m = _monthly_revenue(wh)
    prior = F.lag("revenue").over(Window.partitionBy("month").orderBy("year"))
    m = m.withColumn("prior_revenue", prior.cast(MONEY_TYPE))
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        F.round((F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue") * F.lit(100), 2),
    ).cast("decimal(19,2)")
    return m.select("year", "month", "revenue", "prior_revenue", growth.alias("growth_pct"))


def top_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` current customers with the highest revenue (the unknown member competes)."""
    cur = wh.dimension("customer").filter(F.col("is_current")).select("customer_key", "customer_id", "company_name", "country")
    g = per_key_totals(_fact(wh), "customer_key").join(cur, "customer_key").groupBy(
        "customer_id", "company_name", "country").agg(*_rolled())
    t = _top(g, n, [F.col("revenue").desc(), F.col("customer_id").asc()])
    return t.select("rank_no", "customer_id", "company_name", "country", "orders", "revenue",
                    money_div(F.col("revenue"), F.col("_lines")).alias("avg_line"))


def sales_by_country(wh: Warehouse) -> DataFrame:
    """Per current customer's country: customers, orders, revenue, average line."""
    cur = wh.dimension("customer").filter(F.col("is_current")).select("customer_key", "customer_id", "country")
    g = per_key_totals(_fact(wh), "customer_key").join(cur, "customer_key").groupBy("country").agg(
        F.countDistinct("customer_id").cast("long").alias("customers"), *_rolled())
    return g.select("country", "customers", "orders", "revenue",
                    money_div(F.col("revenue"), F.col("_lines")).alias("avg_line"))


def _rank_with_gaps(df: DataFrame, col: str, out: str) -> DataFrame:
    """``1 + number of rows with a strictly higher value`` (rank with gaps; null is lowest).

    Rows are numbered across range partitions, highest value first, and equal
    values share the lowest of their numbers, so no task sorts all rows.
    """
    falling = df.withColumns({"_none": F.col(col).isNull(), "_falling": -F.col(col)})
    order = ["_none", "_falling", *[c for c in df.columns if c != col]]
    numbered = assign_surrogate_keys(falling, "_row", order)
    ranks = numbered.groupBy(F.col(col).alias("_value")).agg(F.min("_row").cast("int").alias(out))
    return numbered.join(ranks, F.col(col).eqNullSafe(F.col("_value"))).select(*df.columns, out)


def employee_ranking(wh: Warehouse) -> DataFrame:
    """Employees grouped by full name and title, ranked by revenue with gaps after ties."""
    emp = wh.dimension("employee").select("employee_key", "full_name", "title")
    g = per_key_totals(_fact(wh), "employee_key").join(emp, "employee_key").groupBy("full_name", "title").agg(
        *_rolled()).select("full_name", "title", "orders", "revenue")
    return _rank_with_gaps(g, "revenue", "revenue_rank").select("full_name", "title", "orders", "revenue", "revenue_rank")


def category_revenue_share(wh: Warehouse) -> DataFrame:
    """Per product category: products, units, revenue and share of total revenue."""
    prod = wh.dimension("product").select("product_key", F.coalesce("category_name", F.lit("Unknown")).alias("category_name"))
    per_product = _fact(wh).groupBy("product_key").agg(F.sum("quantity").alias("_u"), F.sum("line_total").alias("_r"))
    g = per_product.join(prod, "product_key").groupBy("category_name").agg(
        F.countDistinct("product_key").cast("long").alias("products"),
        F.sum("_u").cast(UNITS_TYPE).alias("units"), F.sum("_r").cast(MONEY_TYPE).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, percent_2dp(money_div(F.col("revenue"), total)))
    return g.select("category_name", "products", "units", "revenue", share.cast("decimal(19,2)").alias("share_pct"))


def top_products_by_name(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` (product name, category) groups with the highest revenue."""
    g = per_product_name(_fact(wh), wh).select(
        "product_name", "category_name", F.col("_rev").cast(MONEY_TYPE).alias("revenue"),
        F.col("_units").cast(UNITS_TYPE).alias("units"), "orders", money_div(F.col("_prices").cast(UNITS_TYPE), F.col("_priced")).alias("avg_price"),
    )
    t = _top(g, n, [F.col("revenue").desc(), F.col("product_name").asc(), F.col("category_name").asc()])
    return t.select("rank_no", "product_name", "category_name", "revenue", "units", "orders", "avg_price")


def discount_band(d: Column) -> Column:
    """Discount band of a line; ranges are inclusive, so values between bands fall to ``> 20%``."""
    return (
        F.when(d == 0, F.lit("No Discount"))
        .when(d.between(0.01, 0.05), F.lit("1%-5%"))
        .when(d.between(0.06, 0.10), F.lit("6%-10%"))
        .when(d.between(0.11, 0.20), F.lit("11%-20%"))
        .otherwise(F.lit("> 20%"))
    )


def discount_bands(wh: Warehouse) -> DataFrame:
    """Lines, orders, revenue and discount amount per discount band."""
    f = _fact(wh)
    return f.groupBy(discount_band(F.col("discount")).alias("discount_band")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), orders().alias("orders"), revenue().alias("revenue"),
        discount_amount().alias("discount_amount"),
    )


def order_value_by_country(wh: Warehouse) -> DataFrame:
    """Per current customer's country: orders, revenue and revenue per order."""
    cur = wh.dimension("customer").filter(F.col("is_current")).select("customer_key", "country")
    g = per_key_totals(_fact(wh), "customer_key").join(cur, "customer_key").groupBy("country").agg(*_rolled())
    rpo = F.round(money_div(F.col("revenue"), F.col("orders")), 2).cast("decimal(19,2)")
    return g.select("country", "orders", "revenue", rpo.alias("revenue_per_order"))


def shipper_performance(wh: Warehouse) -> DataFrame:
    """Per shipper name: orders, total and average freight per line, revenue."""
    shp = F.broadcast(wh.dimension("shipper").select("shipper_key", F.col("company_name").alias("shipper_name")))
    g = per_key_totals(_fact(wh), "shipper_key").join(shp, "shipper_key").groupBy("shipper_name").agg(*_rolled())
    return g.select(
        "shipper_name", "orders", F.col("_freight").cast(MONEY_TYPE).alias("total_freight"),
        money_div(F.col("_freight"), F.col("_lines")).alias("avg_freight"), "revenue",
    )


def quarterly_pivot(wh: Warehouse) -> DataFrame:
    """Dated revenue per year with one column per quarter and the yearly total."""
    f = _dated(_fact(wh))
    cal = _cal(wh)
    j = f.join(cal, f["date_key_order"] == cal["date_key"])
    zero = F.lit(0).cast(MONEY_TYPE)
    qs = [F.sum(F.when(F.col("quarter") == i, F.col("line_total")).otherwise(zero)).cast(MONEY_TYPE).alias(f"q{i}")
          for i in range(1, 5)]
    return j.groupBy("year").agg(*qs, revenue().alias("total"))


def execution_history(wh: Warehouse) -> DataFrame:
    """The run log, newest execution first."""
    return wh.execution_log().select(
        "execution_id", "batch_id", "procedure_name", "start_time", "end_time",
        F.when(F.col("end_time").isNotNull(), F.col("duration_seconds")).cast("long").alias("duration_seconds"),
        "status", "rows_extracted", "rows_inserted", "rows_updated",
    ).orderBy(F.col("execution_id").desc())


def rolling_revenue(wh: Warehouse, months: int = 3) -> DataFrame:
    """Monthly revenue with sum and mean over the months present in the last ``months`` calendar months."""
    m = _monthly_revenue(wh).withColumn("_mi", F.col("year") * 12 + F.col("month"))
    w = Window.orderBy("_mi").rangeBetween(-(months - 1), 0)
    m = m.withColumns({"_s": F.sum("revenue").over(w), "_n": F.count(F.lit(1)).over(w)})
    return m.select(
        "year", "month", "revenue", F.col("_s").cast(MONEY_TYPE).alias("rolling_sum"),
        money_div(F.col("_s"), F.col("_n")).alias("rolling_avg"), F.col("_n").cast("int").alias("months_in_window"),
    )


def retention_cohorts(wh: Warehouse) -> DataFrame:
    """Distinct customers per (first-order year, active year), over all customer versions."""
    f = _dated(_fact(wh)).filter(F.col("customer_key") != -1)
    active = f.select("customer_id", (F.col("date_key_order") / 10000).cast("int").alias("active_year")).distinct()
    first = active.groupBy("customer_id").agg(F.min("active_year").alias("cohort_year"))
    return active.join(first, "customer_id").groupBy("cohort_year", "active_year").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )


def late_shipments(wh: Warehouse) -> DataFrame:
    """Per shipper, at order grain: orders with both dates, late orders and mean days late."""
    f = _fact(wh).filter((F.col("date_key_required") > 0) & (F.col("date_key_shipped") > 0))
    o = f.select("order_id", "shipper_key", "date_key_required", "date_key_shipped").distinct()
    late_days = F.datediff(key_to_date(F.col("date_key_shipped")), key_to_date(F.col("date_key_required")))
    o = o.withColumn("_late", late_days)
    g = o.groupBy("shipper_key").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.count_if(F.col("_late") > 0).cast("long").alias("late_orders"),
        F.sum(F.when(F.col("_late") > 0, F.col("_late"))).alias("_days"),
    )
    shp = F.broadcast(wh.dimension("shipper").select("shipper_key", "shipper_id", "company_name"))
    return g.join(shp, "shipper_key").select(
        "shipper_id", "company_name", "orders", "late_orders",
        money_div(F.col("_days").cast("decimal(20,0)"), F.col("late_orders")).alias("avg_days_late"),
    )


# ---------------------------------------------------------------------------
# Model measures
# ---------------------------------------------------------------------------

MEASURES = {
    "total_sales": lambda: F.sum("line_total").cast(MONEY_TYPE),
    "total_units_sold": lambda: F.sum("quantity").cast(UNITS_TYPE),
    "total_discount": lambda: F.sum("discount").cast("decimal(15,4)"),
    "total_order_sales": lambda: F.sum("order_total").cast(MONEY_TYPE),
    "total_units": lambda: F.sum("quantity").cast(UNITS_TYPE),
    "orders": lambda: F.countDistinct("order_id").cast("long"),
}

# Where each sliceable attribute lives: (dimension, column in it).
SLICE_ATTRIBUTES = {
    "customer_id": ("customer", "customer_id"),
    "company_name": ("customer", "company_name"),
    "city": ("customer", "city"),
    "country": ("customer", "country"),
    "product_name": ("product", "product_name"),
    "category_name": ("product", "category_name"),
    "supplier_name": ("product", "supplier_name"),
    "full_name": ("employee", "full_name"),
    "title": ("employee", "title"),
    "shipper_name": ("shipper", "company_name"),
    "year": ("date", "year"),
    "quarter": ("date", "quarter"),
    "quarter_name": ("date", "quarter_name"),
    "month": ("date", "month"),
    "month_name": ("date", "month_name"),
}


def core_measures(wh: Warehouse) -> DataFrame:
    """The four model measures per order year (null when undated) and product category.

    All four are sums, so they are first totalled per (year, product key) and
    only those rows are joined to the product dimension.
    """
    f = _fact(wh).withColumn(
        "order_year", F.when(F.col("date_key_order") > 0, (F.col("date_key_order") / 10000).cast("int"))
    )
    per_product = f.groupBy("order_year", "product_key").agg(
        F.sum("line_total").alias("line_total"), F.sum("quantity").alias("quantity"),
        F.sum("discount").alias("discount"), F.sum("order_total").alias("order_total"),
    )
    prod = wh.dimension("product").select("product_key", "category_name")
    names = ("total_sales", "total_units_sold", "total_discount", "total_order_sales")
    return per_product.join(prod, "product_key").groupBy("order_year", "category_name").agg(
        *[MEASURES[k]().alias(k) for k in names])


def _resolves(df: DataFrame, condition: Column) -> bool:
    """Whether ``df`` has all columns that the condition names."""
    try:
        return bool(df.filter(condition).schema)
    except AnalysisException:
        return False


def _order_slices(
    f: DataFrame, by: tuple[str, ...], measures: tuple[str, ...], subtotals: str | None, sums: list[Column]
) -> DataFrame:
    """Measures of lines with attributes ``by``, totalled per order first, so that each order counts once in a group."""
    sizes = {None: [len(by)], "rollup": range(len(by) + 1), "cube": range(len(by) + 1)}[subtotals]
    groups = [g for n in sizes for g in (combinations(by, n) if subtotals == "cube" else [by[:n]])]
    per_order = f.groupingSets([[*g, "order_id"] for g in groups], *by, "order_id").agg(
        # The order is in every group, so its own bit, the last one, is always 0.
        F.shiftright(F.grouping_id(), 1).cast("int").alias("level"), *sums
    )
    aggs = [F.count(F.lit(1)).cast("long").alias(m) if m == "orders" else MEASURES[m]().alias(m) for m in measures]
    return per_order.groupBy("level", *by).agg(*aggs).select(*(["level"] if subtotals else []), *by, *measures)


def slice_measures(
    wh: Warehouse,
    by: tuple[str, ...] = ("country", "category_name"),
    measures: tuple[str, ...] = ("total_sales", "total_units"),
    subtotals: str | None = "rollup",
    role: str = "order",
    filters: Column | None = None,
) -> DataFrame:
    """Measures by any dimension attributes, joining only the dimensions named.

    ``subtotals`` is ``"rollup"``, ``"cube"`` or None; with subtotals, ``level``
    is the grouping id (0 for detail rows; for a rollup of two attributes, 1
    for first-attribute subtotals and 3 for the grand total). Date attributes
    come from the calendar through the ``role`` date key (order, required or
    shipped); the unknown date is a group of its own (year 1900). Customer
    attributes come from the version the fact row points at.

    Measures that are sums are first totalled per combination of the keys used,
    so the joins and the subtotals see those rows instead of every line. With
    order counts by dates and shippers, whose small tables are broadcast, lines
    are first totalled per order, so that counting orders is counting rows. A
    filter on the lines' own columns applies before. Only filters on attributes,
    and order counts by other dimensions, join every line to a growing table.
    """
    f = _fact(wh)
    needed = {SLICE_ATTRIBUTES[a][0] for a in by}
    if filters is not None and _resolves(f, filters):
        f, filters = f.filter(filters), None
    keys = {"customer": "customer_key", "product": "product_key", "employee": "employee_key", "shipper": "shipper_key"}
    sums = [F.sum(c).alias(c) for c in ("line_total", "quantity", "discount", "order_total")]
    used = [f"date_key_{role}" if d == "date" else keys[d] for d in sorted(needed)]
    per_order = filters is None and "orders" in measures and needed <= {"date", "shipper"}
    if filters is None and "orders" not in measures:
        f = f.groupBy(*used).agg(*sums)
    for dim in sorted(needed - {"date"}):
        cols = {SLICE_ATTRIBUTES[a][1]: a for a in by if SLICE_ATTRIBUTES[a][0] == dim}
        d = wh.dimension(dim).select(keys[dim], *[F.col(c).alias(a) for c, a in cols.items()])
        f = f.join(F.broadcast(d) if dim == "shipper" else d, keys[dim], "left")
    if "date" in needed:
        cal = _cal(wh)
        cols = [F.col(SLICE_ATTRIBUTES[a][1]).alias(a) for a in by if SLICE_ATTRIBUTES[a][0] == "date"]
        f = f.join(cal.select("date_key", *cols), f[f"date_key_{role}"] == cal["date_key"], "left")
    if filters is not None:
        f = f.filter(filters)
    if per_order:
        return _order_slices(f, by, measures, subtotals, sums)
    aggs = [MEASURES[m]().alias(m) for m in measures]
    if subtotals is None:
        return f.groupBy(*by).agg(*aggs)
    grouped = f.rollup(*by) if subtotals == "rollup" else f.cube(*by)
    return grouped.agg(F.grouping_id(*by).cast("int").alias("level"), *aggs).select("level", *by, *measures)


def measures_by_date_role(wh: Warehouse, role: str = "shipped") -> DataFrame:
    """Sales, units and orders per calendar year and month of another date role."""
    return slice_measures(wh, ("year", "month"), ("total_sales", "total_units", "orders"), None, role)


# ---------------------------------------------------------------------------
# Yearly report datasets
# ---------------------------------------------------------------------------


def _of_year(wh: Warehouse, year: int) -> DataFrame:
    return _fact(wh).filter(F.col("order_year") == F.lit(int(year)))


def report_sales_by_year(wh: Warehouse, year: int = 2020) -> DataFrame:
    """One row for the year, even when it has no sales."""
    f = _of_year(wh, year)
    return f.agg(
        orders().alias("total_orders"), units().alias("total_units"), revenue().alias("revenue"),
        avg_line().alias("avg_order_value"),
    ).select(F.lit(str(int(year))).alias("sales_year"), "total_orders", "total_units", "revenue", "avg_order_value")


def report_top_customers(wh: Warehouse, year: int = 2020, n: int = 10) -> DataFrame:
    """Top ``n`` current customers of one year by revenue."""
    cur = wh.dimension("customer").filter(F.col("is_current")).select("customer_key", "customer_id", "company_name", "country")
    g = per_key_totals(_of_year(wh, year), "customer_key").join(cur, "customer_key").groupBy(
        "customer_id", "company_name", "country").agg(*_rolled())
    t = _top(g, n, [F.col("revenue").desc(), F.col("customer_id").asc()])
    return t.select(
        "rank_no", "customer_id", "company_name", "country", F.col("orders").alias("total_orders"),
        F.col("units").alias("total_quantity"), F.col("revenue").alias("total_revenue"),
        money_div(F.col("revenue"), F.col("_lines")).alias("avg_order"),
    )


def report_product_sales(wh: Warehouse, year: int = 2020) -> DataFrame:
    """One year's sales per product name and category."""
    return per_product_name(_of_year(wh, year), wh).select(
        "product_name", "category_name", F.col("orders").alias("total_orders"),
        F.col("_units").cast(UNITS_TYPE).alias("units_sold"), F.col("_rev").cast(MONEY_TYPE).alias("total_revenue"),
        money_div(F.col("_rev").cast(MONEY_TYPE), F.col("_lines")).alias("avg_sale"),
    )


def report_employee_performance(wh: Warehouse, year: int = 2020) -> DataFrame:
    """One year's orders, quantity and revenue per employee dimension row."""
    f = _of_year(wh, year)
    emp = wh.dimension("employee").select("employee_key", "employee_id", "full_name", "title")
    g = f.groupBy("employee_key").agg(
        orders().alias("orders_handled"), units().alias("total_quantity"), revenue().alias("total_revenue"),
        avg_line().alias("avg_order"),
    )
    return g.join(emp, "employee_key").select(
        "employee_id", "full_name", "title", "orders_handled", "total_quantity", "total_revenue", "avg_order"
    )


# ---------------------------------------------------------------------------
# Deployment checks
# ---------------------------------------------------------------------------


def deployment_health_report(wh: Warehouse) -> DataFrame:
    """Row counts of warehouse tables, fact rows with dangling keys, failed steps."""
    counted = {
        "dim_customer": wh.dimension("customer"),
        "dim_employee": wh.dimension("employee"),
        "dim_product": wh.dimension("product"),
        "dim_shipper": wh.dimension("shipper"),
        "dim_date": wh.calendar(),
        "fact_orders": wh.fact(),
        "watermarks": wh.watermark_rows(),
        "execution_log": wh.execution_log(),
        "error_log": wh.error_log(),
    }
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
            F.lit("row_count").alias("check"), F.lit(name).alias("object"), "value"
        )
        for name, df in counted.items()
    ]
    f = wh.fact()
    for check, key, dim in (("orphan_customer_key", "customer_key", "customer"),
                            ("orphan_product_key", "product_key", "product")):
        keys = wh.dimension(dim).select(key).distinct()
        used = f.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        n = used.join(keys, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("value"))
        parts.append(n.select(F.lit(check).alias("check"), F.lit("fact_orders").alias("object"), "value"))
    failed = wh.execution_log().agg(F.count_if(F.col("status") == "FAILED").cast("long").alias("value"))
    parts.append(failed.select(F.lit("failed_steps").alias("check"), F.lit("execution_log").alias("object"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unresolved_fact_lines(wh: Warehouse) -> DataFrame:
    """Fact lines and revenue that resolved to an unknown member, per reference kind.

    One aggregate over the fact: lines whose customer, product, employee or
    shipper key is -1, or whose order, required or shipped date key is 0.
    """
    f = _fact(wh)
    kinds = [
        ("customer", F.col("customer_key") == -1), ("product", F.col("product_key") == -1),
        ("employee", F.col("employee_key") == -1), ("shipper", F.col("shipper_key") == -1),
        ("order_date", F.col("date_key_order") == 0), ("required_date", F.col("date_key_required") == 0),
        ("shipped_date", F.col("date_key_shipped") == 0),
    ]
    aggs = []
    for i, (_, cond) in enumerate(kinds):
        aggs += [F.count_if(cond).cast("long").alias(f"l{i}"),
                 F.sum(F.when(cond, F.col("line_total"))).alias(f"r{i}")]
    row = f.agg(F.count(F.lit(1)).cast("long").alias("_all"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("reference"), F.col(f"l{i}").alias("lines"),
                 F.coalesce(F.col(f"r{i}"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"))
        for i, (k, _) in enumerate(kinds)
    ]))
    return row.select("_all", stacked.alias("s")).select(
        "s.reference", "s.lines", "s.revenue", F.col("_all").alias("all_lines"))


def failed_steps(wh: Warehouse) -> DataFrame:
    """Logged load steps that failed."""
    return wh.execution_log().filter(F.col("status") == "FAILED").select(
        "execution_id", "procedure_name", "status", "error_message", "start_time"
    )


def products_bought_together(src: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of products that share orders, with the orders of both and of each, and the lift over chance.

    Only orders and products that exist count, and repeated lines count once. Pairs are made within an order only.
    """
    lines = src["order_details"].select("order_id", "product_id").distinct()
    held = lines.join(src["order_headers"], "order_id", "left_semi").join(src["products"], "product_id", "left_semi").checkpoint()
    orders = held.select("order_id").distinct().count()
    a = held.select("order_id", F.col("product_id").alias("product_id_a"))
    b = held.select("order_id", F.col("product_id").alias("product_id_b"))
    pairs = a.join(b, "order_id").filter("product_id_a < product_id_b").groupBy("product_id_a", "product_id_b")
    counts = held.groupBy("product_id").count()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.agg(F.count("order_id").alias("orders_together"))
        .join(counts.toDF("product_id_a", "orders_a"), "product_id_a")
        .join(counts.toDF("product_id_b", "orders_b"), "product_id_b")
        .select(
            "product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / chance).alias("lift"),
        )
    )
