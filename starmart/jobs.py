"""Runnable jobs: one function of ``(spark, source_dir)`` per published query.

``source_dir`` holds one Parquet folder or file per source table
(``<source_dir>/<table>.parquet``). Queries over the warehouse load it once
per Spark application into a warehouse under the session's work folder (see
``starmart.session``) and reuse it; load jobs that return what they wrote use
a fresh warehouse each call.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import changes
from starmart.operators.calendar import build_calendar
from starmart.operators.calendar import observed_dates as observed_dates_op
from starmart.operators.dimensions import DIM_SCHEMAS, UNKNOWN_KEY
from starmart.operators.hierarchy import reporting_chain
from starmart.operators.quality import (
    GATE_CHECKS,
    QualityGateFailed,
    audit_checks,
    audit_columns,
    audit_foreign_keys,
    source_key_audit as audit_source_keys,
)
from starmart.plans import analytics, monitoring, operational
from starmart.plans.loads import (
    check_staging,
    fact_of_batch,
    full_load,
    incremental_load,
    route_customer_changes,
    seed_dimensions,
    sync_dimension,
    validate_customers,
)
from starmart.plans.warehouse import Warehouse
from starmart.session import ensure_checkpoint_dir, new_run_dir, work_root
from starmart.sources.reader import SourceTables, read_source

DEFAULT_YEAR = 2020
DEFAULT_BEGIN = datetime(2020, 1, 1)
DEFAULT_END = datetime(2020, 12, 31)
DEFAULT_CATEGORY = "Seafood"
#: Value of the row-version counter at the start of 2020.
DEFAULT_VERSION = 63115200000000


def sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """The source tables under ``source_dir``, read lazily with their declared schemas."""
    return SourceTables(spark, source_dir)


# Warehouses loaded by this application, by path; each keeps its control
# state (watermarks) cached between queries.
_LOADED: dict[str, Warehouse] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The application's warehouse over ``source_dir``, fully loaded on first use."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    path = f"{work_root(spark)}/warehouse-{app}-{tag}"
    wh = _LOADED.get(path)
    if wh is None or wh.spark is not spark:
        wh = Warehouse(spark, path)
        if not wh.committed_batches():
            full_load(sources(spark, source_dir), wh)
        _LOADED[path] = wh
    return wh


def refresh_warehouse(spark: SparkSession, source_dir: str) -> None:
    """Load what changed in ``source_dir`` since the application's warehouse was last loaded."""
    incremental_load(sources(spark, source_dir), loaded_warehouse(spark, source_dir))


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse under the session's work folder."""
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


# -- loads -------------------------------------------------------------------


def full_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a new warehouse; returns the fact rows it wrote."""
    wh = fresh_warehouse(spark)
    res = full_load(sources(spark, source_dir), wh)
    return fact_of_batch(wh, res.batch_id)


def _dimension_sync(spark: SparkSession, source_dir: str, entity: str, dim: str, columns: list[str]) -> DataFrame:
    wh = fresh_warehouse(spark)
    sync_dimension(entity, sources(spark, source_dir), wh)
    return wh.dimension(dim).select(*columns)


def customer_dimension_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer dimension synced from the customer tables into a new warehouse."""
    cols = [f.name for f in DIM_SCHEMAS["customer"].fields if f.name not in ("created_date", "modified_date")]
    return _dimension_sync(spark, source_dir, "customers", "customer", cols)


def employee_dimension_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 employee dimension (manager, territory, region) synced into a new warehouse."""
    cols = [f.name for f in DIM_SCHEMAS["employee"].fields if f.name not in ("created_date", "modified_date")]
    return _dimension_sync(spark, source_dir, "employees", "employee", cols)


def shipper_dimension_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 shipper dimension synced into a new warehouse, with the unknown member."""
    return _dimension_sync(spark, source_dir, "shippers", "shipper", ["shipper_key", "shipper_id", "company_name", "phone"])


def product_dimension_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 product dimension with category and supplier names, synced into a new warehouse."""
    columns = ["product_key", "product_id", "product_name", "category_name", "supplier_name", "quantity_per_unit",
               "unit_price", "units_in_stock", "units_on_order", "reorder_level", "discontinued"]
    products = _dimension_sync(spark, source_dir, "products", "product", columns)
    return products.withColumnRenamed("supplier_name", "supplier_company_name")


def calendar_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar 1990-2030, the unknown date and out-of-range order days."""
    return build_calendar(spark, sources(spark, source_dir)["order_headers"])


def initial_dimension_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-time seed of empty dimensions: rows written per dimension and business id."""
    return seed_dimensions(sources(spark, source_dir), fresh_warehouse(spark))


def staging_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gate over a full staging of the tables, against empty dimensions; fired checks are logged."""
    verdict = check_staging(sources(spark, source_dir), fresh_warehouse(spark))
    return spark.createDataFrame(
        [(verdict["error_count"], verdict["warning_count"], verdict["validation_result"])],
        "error_count int, warning_count int, validation_result string",
    )


def quality_gate_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each of the ten gate checks with its level, offending rows and whether it fired.

    The same staging and empty dimensions as ``staging_quality_gate``, but per
    check, so a failed gate shows which rule fired and how widely.
    """
    found = check_staging(sources(spark, source_dir), fresh_warehouse(spark))["findings"]
    rows = [(name, level, desc, int(found[name]), found[name] > 0) for name, level, desc in GATE_CHECKS]
    return spark.createDataFrame(rows, "check string, level string, description string, offending_rows bigint, fired boolean")


def customer_row_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged customer with its row-rule verdict and messages; rejected ones are logged."""
    validated = validate_customers(sources(spark, source_dir), fresh_warehouse(spark))
    return validated.select("customer_id", "is_valid", "validation_message")


def customer_version_history(
    spark: SparkSession,
    source_dir: str,
    first_load: datetime = datetime(2026, 7, 1),
    second_load: datetime = datetime(2027, 1, 1),
) -> DataFrame:
    """Every version of every customer after a full load and one of the changes in ``customers_later``."""
    wh = fresh_warehouse(spark)
    src = sources(spark, source_dir)
    sync_dimension("customers", src, wh, now=first_load)
    later = read_source(spark, f"{source_dir.rstrip('/')}/customers_later.parquet", "customers")
    sync_dimension("customers", src.replace(customers=later), wh, now=second_load)
    versions = wh.dimension("customer").filter(F.col("customer_key") != UNKNOWN_KEY)
    return versions.drop("customer_key", "created_date", "modified_date")


def customer_change_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each changed customer of ``customers_later`` goes: known ones to staging, new ones into the dimension."""
    wh = fresh_warehouse(spark)
    customers = sources(spark, source_dir)["customers"]
    route_customer_changes(customers, wh)
    later = read_source(spark, f"{source_dir.rstrip('/')}/customers_later.parquet", "customers")
    newest = changes.high_water_marks({"customers": customers})["customers"]
    routed = route_customer_changes(changes.version_window(later, newest), wh)
    return routed.drop("created_date", "updated_date")


def customer_extract_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every customer between the extracts ``customers`` and ``customers_later``."""
    later = read_source(spark, f"{source_dir.rstrip('/')}/customers_later.parquet", "customers")
    return changes.compare_extracts(sources(spark, source_dir)["customers"], later)


# -- warehouse views and queries ---------------------------------------------


def _over_warehouse(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(loaded_warehouse(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_date = _over_warehouse(analytics.sales_by_date)
sales_by_customer = _over_warehouse(analytics.sales_by_customer)
sales_by_employee = _over_warehouse(analytics.sales_by_employee)
sales_by_product = _over_warehouse(analytics.sales_by_product)
sales_by_shipper = _over_warehouse(analytics.sales_by_shipper)
monthly_revenue_trend = _over_warehouse(analytics.monthly_revenue_trend)
top_products = _over_warehouse(analytics.top_products)
kpi_summary = _over_warehouse(analytics.kpi_summary)
revenue_by_quarter = _over_warehouse(analytics.revenue_by_quarter)
monthly_yoy_growth = _over_warehouse(analytics.monthly_yoy_growth)
top_customers = _over_warehouse(analytics.top_customers)
sales_by_country = _over_warehouse(analytics.sales_by_country)
employee_ranking = _over_warehouse(analytics.employee_ranking)
category_revenue_share = _over_warehouse(analytics.category_revenue_share)
top_products_by_name = _over_warehouse(analytics.top_products_by_name)
discount_bands = _over_warehouse(analytics.discount_bands)
order_value_by_country = _over_warehouse(analytics.order_value_by_country)
shipper_performance = _over_warehouse(analytics.shipper_performance)
quarterly_pivot = _over_warehouse(analytics.quarterly_pivot)
execution_history = _over_warehouse(analytics.execution_history)
rolling_revenue = _over_warehouse(analytics.rolling_revenue)
retention_cohorts = _over_warehouse(analytics.retention_cohorts)
late_shipments = _over_warehouse(analytics.late_shipments)
core_measures = _over_warehouse(analytics.core_measures)
measure_slices = _over_warehouse(analytics.slice_measures)
deployment_health_report = _over_warehouse(analytics.deployment_health_report)
unresolved_fact_lines = _over_warehouse(analytics.unresolved_fact_lines)


def measures_by_shipped_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and orders per year and month of the shipped date."""
    return analytics.measures_by_date_role(loaded_warehouse(spark, source_dir), "shipped")


def report_sales_by_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly sales report: one row of orders, units, revenue and average line."""
    return analytics.report_sales_by_year(loaded_warehouse(spark, source_dir), year)


def report_top_customers(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Top ten current customers of one year by revenue."""
    return analytics.report_top_customers(loaded_warehouse(spark, source_dir), year)


def report_product_sales(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Product sales of one year per product name and category."""
    return analytics.report_product_sales(loaded_warehouse(spark, source_dir), year)


def report_employee_performance(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders, quantity and revenue handled per employee in one year."""
    return analytics.report_employee_performance(loaded_warehouse(spark, source_dir), year)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue conserved from source to fact, per order year."""
    return monitoring.revenue_reconciliation(sources(spark, source_dir), loaded_warehouse(spark, source_dir))


# -- source-side queries -----------------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers and orders per month, exact in small months."""
    return monitoring.approx_monthly_active_customers(sources(spark, source_dir)["order_headers"])


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key and unique-name violations of the source tables."""
    return audit_source_keys(sources(spark, source_dir))


def source_foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows per declared source reference."""
    return audit_foreign_keys(sources(spark, source_dir))


def source_check_audit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Violations of the declared check constraints of the source tables."""
    return audit_checks(sources(spark, source_dir), now or datetime.now().replace(microsecond=0))


def source_column_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and maximum-length violations per declared source column."""
    return audit_columns(sources(spark, source_dir))


def observed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every day used by an order, required or shipped date."""
    return observed_dates_op(sources(spark, source_dir)["order_headers"])


def employee_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top manager, depth, direct and all reports of every employee."""
    return reporting_chain(sources(spark, source_dir)["employees"])


def _over_sources(fn, **defaults):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(sources(spark, source_dir), **defaults)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


active_products_with_category = _over_sources(operational.active_products_with_category)
current_products = _over_sources(operational.current_products)
products_by_category = _over_sources(operational.products_by_category)
products_above_average_price = _over_sources(operational.products_above_average_price)
contacts_by_city = _over_sources(operational.contacts_by_city)
orders_with_customer = _over_sources(operational.orders_with_customer)
order_details_extended = _over_sources(operational.order_details_extended)
order_subtotals = _over_sources(operational.order_subtotals)
invoices = _over_sources(operational.invoices)
product_sales_for_year = _over_sources(operational.product_sales_for_year, year=DEFAULT_YEAR)
category_sales_for_year = _over_sources(operational.category_sales_for_year, year=DEFAULT_YEAR)
sales_by_category = _over_sources(operational.sales_by_category, year=DEFAULT_YEAR)
customers_with_orders = _over_sources(operational.customers_with_orders, year=DEFAULT_YEAR)
large_orders = _over_sources(operational.large_orders, year=DEFAULT_YEAR, threshold=2500)
shipped_order_subtotals = _over_sources(operational.shipped_order_subtotals)
order_summary_lines = _over_sources(operational.order_summary_lines)
customer_product_history = _over_sources(operational.customer_product_history)
customer_orders = _over_sources(operational.customer_orders)
order_line_prices = _over_sources(operational.order_line_prices)
employee_sales_by_country = _over_sources(operational.employee_sales_by_country, begin=DEFAULT_BEGIN, end=DEFAULT_END)
shipped_sales_between = _over_sources(operational.shipped_sales_between, begin=DEFAULT_BEGIN, end=DEFAULT_END)
category_purchases = _over_sources(operational.category_purchases, category=DEFAULT_CATEGORY, year=DEFAULT_YEAR)
most_expensive_products = _over_sources(operational.most_expensive_products)
customer_order_lines = _over_sources(operational.customer_order_lines)
low_stock_products = _over_sources(operational.low_stock_products)
order_summary_header = _over_sources(operational.order_summary_header)


# -- change feeds ------------------------------------------------------------


def customer_changes(spark: SparkSession, source_dir: str, start: int = DEFAULT_VERSION, end: int | None = None) -> DataFrame:
    """Customers with their types, where the customer, an assignment or a type changed in the version window."""
    return changes.customer_changes(sources(spark, source_dir), start, end).select(
        "customer_id", "company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code",
        "country", "phone", "fax", "row_version", "customer_desc",
    )


def employee_changes(spark: SparkSession, source_dir: str, start: int = DEFAULT_VERSION, end: int | None = None) -> DataFrame:
    """Employees with manager and territory, where employee, assignment or territory changed in the version window."""
    return changes.employee_changes(sources(spark, source_dir), start, end).select(
        "employee_id", "last_name", "first_name", "full_name", "title", "title_of_courtesy", "birth_date", "hire_date",
        "address", "city", "region", "postal_code", "country", "home_phone", "extension", "photo", "notes", "reports_to",
        "manager_name", "photo_path", "territory_description", F.col("region_id").cast("string").alias("region_description"),
    )


def product_changes(spark: SparkSession, source_dir: str, start: int = DEFAULT_VERSION, end: int | None = None) -> DataFrame:
    """Products with category and supplier, where one of the three changed in the version window."""
    return changes.product_changes(sources(spark, source_dir), start, end).select(
        "product_id", "product_name", F.col("supplier_name").alias("company_name"), "category_name", "quantity_per_unit",
        "unit_price", "units_in_stock", "units_on_order", "reorder_level", "discontinued",
    )


def shipper_changes(spark: SparkSession, source_dir: str, start: int = DEFAULT_VERSION, end: int | None = None) -> DataFrame:
    """Shippers changed in the version window."""
    return changes.shipper_changes(sources(spark, source_dir), start, end).drop("row_version")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two products are in the same order, and how much more often than chance."""
    ensure_checkpoint_dir(spark)
    return analytics.products_bought_together(sources(spark, source_dir))


def error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected customers and fired quality checks of a full load, as logged."""
    return loaded_warehouse(spark, source_dir).error_log().select(
        "error_id", "batch_id", "procedure_name", "error_time", "error_number", "error_severity", "error_message"
    )


def failed_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed steps, with their messages, of a full load that errors in the quality gate halt."""
    wh = fresh_warehouse(spark)
    try:
        full_load(sources(spark, source_dir), wh, fail_on_error=True)
    except QualityGateFailed:
        pass  # The log holds the failure, which is what this job reports.
    return analytics.failed_steps(wh)
