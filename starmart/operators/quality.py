"""Data-quality rules, the batch quality gate and source-table audits.

Row rules flag individual staged customers; the gate asks once per check
whether any staged row offends; audits count constraint violations over whole
source tables. All checks of one table are evaluated in a single aggregate so
each table is scanned once, and only the one-row verdicts reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import ci_key, is_blank

# The 22 customer countries the row rules accept, as the source lists them.
KNOWN_COUNTRIES = (
    "Argentina", "Austria", "Belgium", "Brazil", "Canada", "Denmark", "Finland", "France", "Germany",
    "Ireland", "Italy", "Mexico", "Netherlands", "Norway", "Poland", "Portugal", "Spain", "Sweden",
    "Switzerland", "UK", "USA", "Venezuela",
)

# Row-rule messages, in the order they are appended.
MSG_NULL_ID = "NULL CustomerID"
MSG_DUPLICATE_ID = "Duplicate CustomerID in staging"
MSG_MISSING_NAME = "Missing CompanyName"
MSG_BAD_COUNTRY = "Invalid or unrecognized Country value: "
MSG_NO_DIGIT = "Phone has no digits: "
DQ_ERROR_NUMBER = 50000
DQ_ERROR_SEVERITY = 1


def rule_blank_key(col: str = "customer_id") -> Column:
    """Message when the key is null or blank."""
    return F.when(is_blank(col), F.lit(MSG_NULL_ID))


def rule_duplicate_key(dup_flag: str = "_dup") -> Column:
    """Message when the row's key occurs on more than one staged row."""
    return F.when(F.col(dup_flag), F.lit(MSG_DUPLICATE_ID))


def rule_required_text(col: str = "company_name") -> Column:
    """Message when the required name is null or blank."""
    return F.when(is_blank(col), F.lit(MSG_MISSING_NAME))


def rule_allowed_values(col: str = "country", allowed: Sequence[str] = KNOWN_COUNTRIES) -> Column:
    """Message when a non-null value is outside the allowed list (case and trailing spaces ignored)."""
    folded = [a.upper() for a in allowed]
    bad = F.col(col).isNotNull() & ~ci_key(col).isin(folded)
    return F.when(bad, F.concat(F.lit(MSG_BAD_COUNTRY), F.col(col)))


def rule_has_digit(col: str = "phone") -> Column:
    """Message when a non-null phone holds no digit."""
    bad = F.col(col).isNotNull() & ~F.col(col).rlike("[0-9]")
    return F.when(bad, F.concat(F.lit(MSG_NO_DIGIT), F.col(col)))


def validate_rows(staged: DataFrame, key: str = "customer_id", allowed_countries: Sequence[str] = KNOWN_COUNTRIES) -> DataFrame:
    """Flag staged customers: adds ``is_valid`` and ``validation_message``.

    Messages of all failing rules are joined with `` | `` in rule order; the
    message is null for a valid row. Duplicates are found with a grouped count
    joined back, so a key held by many rows is pre-aggregated before the
    shuffle instead of being gathered whole into one window task.
    """
    counts = (
        staged.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_dup"))
    )
    flagged = staged.join(counts, key, "left").withColumn("_dup", F.coalesce(F.col("_dup"), F.lit(False)))
    msgs = [
        rule_blank_key(key),
        rule_duplicate_key("_dup"),
        rule_required_text("company_name"),
        rule_allowed_values("country", allowed_countries),
        rule_has_digit("phone"),
    ]
    message = F.nullif(F.concat_ws(" | ", *msgs), F.lit(""))
    return (
        flagged.withColumn("validation_message", message)
        .withColumn("is_valid", F.col("validation_message").isNull())
        .drop("_dup")
    )


def rejected_rows(validated: DataFrame, key: str = "customer_id") -> DataFrame:
    """One error record per rejected row, in the error-log message format."""
    return validated.filter(~F.col("is_valid")).select(
        F.lit(DQ_ERROR_NUMBER).alias("error_number"),
        F.lit(DQ_ERROR_SEVERITY).alias("error_severity"),
        F.concat(
            F.lit("DQ validation failed for CustomerID ["),
            F.coalesce(F.col(key), F.lit("")),
            F.lit("]: "),
            F.col("validation_message"),
        ).alias("error_message"),
        F.col(key).alias("affected_key"),
    )


# ---------------------------------------------------------------------------
# Batch quality gate
# ---------------------------------------------------------------------------

GATE_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("customer_required", "ERROR", "Customer with null or blank id or company name"),
    ("customer_duplicates", "ERROR", "Duplicate customer id in staging"),
    ("employee_required", "ERROR", "Employee with null id or blank name"),
    ("order_ranges", "ERROR", "Order line with negative price, non-positive quantity or discount outside [0, 1]"),
    ("orphan_customers", "WARNING", "Order customer with no current customer dimension row"),
    ("orphan_products", "WARNING", "Order product absent from the product dimension"),
    ("orphan_employees", "WARNING", "Order employee absent from the employee dimension"),
    ("future_orders", "WARNING", "Order date after the load time"),
    ("required_before_order", "WARNING", "Required date before the order date"),
    ("product_lookups", "WARNING", "Staged product with null category or supplier name"),
)


#: Names of the two validation steps in the logs.
GATE_STEP = "DW_ValidateStagingData"
ROW_RULES_STEP = "DW_ValidateStagingCustomers"

#: What the error log says of each check that fires.
GATE_MESSAGES = {
    "customer_required": "NULL or empty CustomerID / CompanyName detected in staging.Customer",
    "customer_duplicates": "Duplicate CustomerID values found in staging.Customer",
    "employee_required": "NULL or empty mandatory Employee fields detected in staging.Employee",
    "order_ranges": "Invalid UnitPrice (<0), Quantity (<=0), or Discount (outside 0-1) in staging.Order",
    "orphan_customers": "WARNING: Orders reference CustomerIDs not present in DimCustomer (IsCurrent = 1)",
    "orphan_products": "WARNING: Orders reference ProductIDs not present in DimProduct",
    "orphan_employees": "WARNING: Orders reference EmployeeIDs not present in DimEmployee",
    "future_orders": "WARNING: Future OrderDate values detected in staging.Order",
    "required_before_order": "WARNING: RequiredDate is before OrderDate in staging.Order",
    "product_lookups": "WARNING: Products without a category or supplier name in staging.Product",
}


def gate_findings(
    stg: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    now: datetime,
) -> dict[str, int]:
    """Offending-row count of each of the ten gate checks, from one Spark job.

    Checks of one staged table share one aggregate; orphan checks are anti
    joins of distinct staged keys against the dimension's keys. The one-row
    results are unioned so all checks run as stages of a single job and only
    ten numbers reach the driver.
    """
    cust, emp, prod, orders = stg["customer"], stg["employee"], stg["product"], stg["order"]
    nowlit = F.lit(now).cast("timestamp_ntz")

    def offending(df: DataFrame, **checks: Column) -> DataFrame:
        row = df.agg(*[F.count_if(bad).cast("long").alias(name) for name, bad in checks.items()])
        named = F.create_map(*[x for name in checks for x in (F.lit(name), F.col(name))])
        return row.select(F.explode(named).alias("check", "n"))

    def rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(name).alias("check"), "n")

    cur = dims["customer"].filter(F.col("is_current")).select(F.col("customer_id").alias("_k"))
    parts = [
        offending(cust, customer_required=is_blank("customer_id") | is_blank("company_name")),
        rows("customer_duplicates", cust.groupBy("customer_id").count().filter(F.col("count") > 1)),
        offending(emp, employee_required=F.col("employee_id").isNull() | is_blank("first_name") | is_blank("last_name")),
        offending(
            orders,
            order_ranges=(F.col("unit_price") < 0) | (F.col("quantity") <= 0) | ~F.col("discount").between(0, 1),
            future_orders=F.col("order_date") > nowlit,
            required_before_order=F.col("required_date") < F.col("order_date"),
        ),
        rows("orphan_customers", orders.filter(F.col("customer_id").isNotNull())
             .select(F.upper(F.trim("customer_id")).alias("_k")).distinct().join(cur, "_k", "left_anti")),
        rows("orphan_products", orders.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
             .join(dims["product"].select("product_id"), "product_id", "left_anti")),
        rows("orphan_employees", orders.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
             .join(dims["employee"].select("employee_id"), "employee_id", "left_anti")),
        offending(prod, product_lookups=F.col("category_name").isNull() | F.col("supplier_name").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    found = {r["check"]: int(r["n"] or 0) for r in out.collect()}
    return {name: found.get(name, 0) for name, _, _ in GATE_CHECKS}


def gate_verdict(findings: Mapping[str, int]) -> dict[str, int | str]:
    """Count fired checks (not rows) and decide PASSED or FAILED."""
    errors = sum(1 for name, level, _ in GATE_CHECKS if level == "ERROR" and findings.get(name, 0) > 0)
    warnings = sum(1 for name, level, _ in GATE_CHECKS if level == "WARNING" and findings.get(name, 0) > 0)
    return {"error_count": errors, "warning_count": warnings, "validation_result": "FAILED" if errors else "PASSED"}


class QualityGateFailed(RuntimeError):
    """Raised when the gate fires an error check and the load halts on errors."""


# ---------------------------------------------------------------------------
# Source audits
# ---------------------------------------------------------------------------

# Primary and unique keys of the source tables: (table, key columns).
SOURCE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("categories", ("category_id",)),
    ("categories", ("category_name",)),
    ("shippers", ("shipper_id",)),
    ("customer_demographics", ("customer_type_id",)),
    ("territories", ("territory_id",)),
    ("suppliers", ("supplier_id",)),
    ("products", ("product_id",)),
    ("customers", ("customer_id",)),
    ("employees", ("employee_id",)),
    ("order_headers", ("order_id",)),
    ("customer_customer_demo", ("customer_id", "customer_type_id")),
    ("employee_territories", ("employee_id", "territory_id")),
    ("order_details", ("order_id", "product_id")),
)

# Declared references: (child table, child column, parent table, parent column).
SOURCE_FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("employee_territories", "employee_id", "employees", "employee_id"),
    ("employee_territories", "territory_id", "territories", "territory_id"),
    ("customer_customer_demo", "customer_id", "customers", "customer_id"),
    ("customer_customer_demo", "customer_type_id", "customer_demographics", "customer_type_id"),
)

# Declared maximum lengths (characters) of text columns, per table.
_ADDR = {"address": 60, "city": 15, "region": 15, "postal_code": 10, "country": 15}
_SHIP_ADDR = {f"ship_{k}": v for k, v in _ADDR.items()}
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "categories": {"category_name": 15},
    "shippers": {"company_name": 40, "phone": 24},
    "customer_demographics": {"customer_type_id": 10},
    "territories": {"territory_id": 20, "territory_description": 50},
    "suppliers": {"company_name": 40, "contact_name": 30, "contact_title": 30, **_ADDR, "phone": 24, "fax": 24},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "customers": {"customer_id": 5, "company_name": 40, "contact_name": 30, "contact_title": 30, **_ADDR,
                  "phone": 24, "fax": 24},
    "customer_customer_demo": {"customer_id": 5, "customer_type_id": 10},
    "employees": {"last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25, **_ADDR,
                  "home_phone": 24, "extension": 4, "photo_path": 255},
    "employee_territories": {"territory_id": 20},
    "order_headers": {"customer_id": 5, "ship_name": 40, **_SHIP_ADDR},
    "order_details": {},
}

# Declared not-null columns, per table.
DECLARED_NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "category_name"),
    "shippers": ("shipper_id", "company_name"),
    "customer_demographics": ("customer_type_id",),
    "territories": ("territory_id", "territory_description", "region_id"),
    "suppliers": ("supplier_id", "company_name"),
    "products": ("product_id", "product_name", "discontinued"),
    "customers": ("customer_id", "company_name"),
    "customer_customer_demo": ("customer_id", "customer_type_id"),
    "employees": ("employee_id", "last_name", "first_name"),
    "employee_territories": ("employee_id", "territory_id"),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id", "unit_price", "quantity", "discount"),
}
# Audit times are declared not null on every table but the bridges and demographics.
for _t in DECLARED_NOT_NULL:
    if _t not in ("customer_customer_demo", "employee_territories", "customer_demographics"):
        DECLARED_NOT_NULL[_t] = DECLARED_NOT_NULL[_t] + ("created_date", "updated_date")


def _key_expr(df: DataFrame, col: str) -> Column:
    return ci_key(col) if dict(df.dtypes)[col] == "string" else F.col(col)


def audit_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (text compared ignoring case and trailing spaces).

    The value is reported in its first-sorted written form, parts joined by
    ``|``; a null key counts as one value.
    """
    norm = [_key_expr(df, c).alias(f"_k{i}") for i, c in enumerate(key)]
    written = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    g = (
        df.select(*norm, written.alias("_w"))
        .groupBy(*[f"_k{i}" for i in range(len(key))])
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_w").alias("key_value"))
        .filter(F.col("rows") > 1)
    )
    return g.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        "key_value",
        F.col("rows").cast("long").alias("rows"),
    )


def source_key_audit(src: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key and unique-name violations of every source table."""
    parts = [audit_unique(src[t], t, k) for t, k in SOURCE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys(src: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows per declared reference; a null reference passes.

    The child's non-null references are counted per value, so a value that many
    rows share is one row in the anti join against the parent's distinct keys.
    Every reference appears, with 0 when clean.
    """
    parts = []
    for child, ccol, parent, pcol in SOURCE_FOREIGN_KEYS:
        cdf, pdf = src[child], src[parent]
        ck, pk = _key_expr(cdf, ccol), _key_expr(pdf, pcol)
        keys = pdf.select(pk.alias("_k")).distinct()
        used = cdf.filter(F.col(ccol).isNotNull()).groupBy(ck.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        cnt = used.join(keys, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))
        parts.append(
            cnt.select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphans",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_checks(src: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Violations of the declared check constraints; a null operand passes.

    All checks of one table are counted in one aggregate over that table.
    """
    nowlit = F.lit(now).cast("timestamp_ntz")

    def bad(pred: Column) -> Column:
        return F.coalesce(~pred, F.lit(False))

    spec: dict[str, list[tuple[str, Column]]] = {
        "order_details": [
            ("discount", F.col("discount").between(0, 1)),
            ("quantity", F.col("quantity") > 0),
            ("unit_price", F.col("unit_price") >= 0),
        ],
        "products": [
            ("unit_price", F.col("unit_price") >= 0),
            ("units_in_stock", F.col("units_in_stock") >= 0),
            ("units_on_order", F.col("units_on_order") >= 0),
            ("reorder_level", F.col("reorder_level") >= 0),
        ],
        "order_headers": [
            ("freight", F.col("freight") >= 0),
            ("shipped_date>=order_date", F.col("shipped_date") >= F.col("order_date")),
            ("required_date>=order_date", F.col("required_date") >= F.col("order_date")),
        ],
        "employees": [("birth_date<now", F.col("birth_date") < nowlit)],
    }
    parts = []
    for table, checks in spec.items():
        row = src[table].agg(*[F.count_if(bad(p)).cast("long").alias(f"c{i}") for i, (_, p) in enumerate(checks)])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("violations"))
                    for i, (name, _) in enumerate(checks)
                ]
            )
        )
        parts.append(row.select(F.lit(table).alias("table_name"), stacked.alias("s")).select(
            "table_name", "s.check_name", "s.violations"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_columns(src: Mapping[str, DataFrame]) -> DataFrame:
    """Null and length violations per declared column, one aggregate per table."""
    parts = []
    for table in DECLARED_LENGTHS:
        df = src[table]
        cols = sorted(set(DECLARED_LENGTHS[table]) | set(DECLARED_NOT_NULL.get(table, ())))
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            nn = c in DECLARED_NOT_NULL.get(table, ())
            nulls = F.count_if(F.col(c).isNull()) if nn else F.lit(0)
            maxlen = DECLARED_LENGTHS[table].get(c)
            longs = F.count_if(F.length(F.col(c)) > maxlen) if maxlen else F.lit(0)
            aggs += [nulls.cast("long").alias(f"n{i}"), longs.cast("long").alias(f"l{i}")]
        row = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("null_violations"),
                        F.col(f"l{i}").alias("length_violations"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            row.select(F.lit(table).alias("table_name"), stacked.alias("s")).select(
                "table_name", "s.column_name", "s.null_violations", "s.length_violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
