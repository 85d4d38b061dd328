"""Change capture over the source's row-version counter.

Every table carries ``row_version``, a database-wide counter that grows with
each row's last change. A load window is ``start < row_version <= end``; the
filter is on the bare long column so it reaches the Parquet scan as a pushed
filter. Deletes are not captured.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import business_key, ci_key


def version_window(df: DataFrame, start: int = 0, end: int | None = None, col: str = "row_version") -> DataFrame:
    """Rows changed in ``start < version <= end``; ``end`` None means no upper bound."""
    cond = F.col(col) > F.lit(int(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(int(end)))
    return df.filter(cond)


def high_water_marks(tables: Mapping[str, DataFrame], col: str = "row_version") -> dict[str, int]:
    """Highest version per table, 0 when empty, from one aggregate job.

    The per-table maxima are computed as one union of tiny partial aggregates,
    so a single job scans the version column of every table.
    """
    parts = [
        df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("v")).select(
            F.lit(name).alias("t"), "v"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: int(r["v"]) for r in out.collect()}


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "row_version") -> DataFrame:
    """One row per key: the one with the highest version.

    Built as a grouped ``max_by`` so partial aggregation runs before the
    shuffle and a hot key never lands as a whole group in one task. Ties on
    the version fall to the largest full row, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    rank = F.struct(F.col(version), *[F.col(c) for c in others if c != version])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def customer_changes(src: Mapping[str, DataFrame], start: int, end: int | None = None) -> DataFrame:
    """Customers whose own row, a bridge row or a demographic changed in the window.

    One row per (customer, bridge type): the customer left-joined to its
    demographic types, kept when any of the three joined rows is in the window.
    """
    cust = src["customers"].withColumn("_k", ci_key("customer_id"))
    bridge = src["customer_customer_demo"].select(
        ci_key("customer_id").alias("_k"), "customer_type_id", F.col("row_version").alias("_bv")
    )
    demo = F.broadcast(
        src["customer_demographics"].select(
            ci_key("customer_type_id").alias("_t"), "customer_desc", F.col("row_version").alias("_dv")
        )
    )
    joined = cust.join(bridge, "_k", "left").join(demo, ci_key("customer_type_id") == F.col("_t"), "left")

    changed = _in_window("row_version", start, end) | _in_window("_bv", start, end) | _in_window("_dv", start, end)
    return joined.filter(changed).drop("_k", "_t", "_bv", "_dv")


def _in_window(col: str, start: int, end: int | None):
    cond = F.col(col) > F.lit(int(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(int(end)))
    return F.coalesce(cond, F.lit(False))


def employee_changes(src: Mapping[str, DataFrame], start: int, end: int | None = None) -> DataFrame:
    """Employees whose own row, a territory assignment or a territory changed in the window.

    One row per (employee, territory) with all employee columns, ``full_name``, ``manager_name`` (the manager's own
    version is not watched), the territory and its region. Employees without an existing territory are left out.
    """
    name = F.concat("first_name", F.lit(" "), "last_name")
    emp = src["employees"].withColumn("full_name", name)
    managers = emp.groupBy(F.col("employee_id").alias("_mid")).agg(F.max_by("full_name", "row_version").alias("manager_name"))
    bridge = src["employee_territories"].select(
        "employee_id", ci_key("territory_id").alias("_tk"), F.col("row_version").alias("_bv")
    )
    territories = src["territories"].select(
        ci_key("territory_id").alias("_tk"), "territory_id", F.rtrim("territory_description").alias("territory_description"),
        "region_id", F.col("row_version").alias("_tv"),
    )
    joined = emp.join(bridge, "employee_id").join(F.broadcast(territories), "_tk")
    changed = _in_window("row_version", start, end) | _in_window("_bv", start, end) | _in_window("_tv", start, end)
    return joined.filter(changed).join(managers, F.col("reports_to") == F.col("_mid"), "left").drop("_tk", "_bv", "_tv", "_mid")


def product_changes(src: Mapping[str, DataFrame], start: int, end: int | None = None) -> DataFrame:
    """Products whose own row, category or supplier changed in the window (inner joins)."""
    p = src["products"]
    c = F.broadcast(src["categories"].select(
        F.col("category_id").alias("_cid"), "category_name", F.col("row_version").alias("_cv")))
    s = src["suppliers"].select(
        F.col("supplier_id").alias("_sid"), F.col("company_name").alias("supplier_name"), F.col("row_version").alias("_sv"))
    j = p.join(c, p["category_id"] == c["_cid"]).join(s, p["supplier_id"] == s["_sid"])
    changed = _in_window("row_version", start, end) | _in_window("_cv", start, end) | _in_window("_sv", start, end)
    return j.filter(changed).drop("_cid", "_cv", "_sid", "_sv")


def shipper_changes(src: Mapping[str, DataFrame], start: int, end: int | None = None) -> DataFrame:
    """Id, name, phone and version of shippers changed in the window."""
    return version_window(src["shippers"], start, end).select("shipper_id", "company_name", "phone", "row_version")


def compare_extracts(before: DataFrame, after: DataFrame, key: str = "customer_id", compared: Sequence[str] | None = None) -> DataFrame:
    """What became of every key between two full extracts: ``<key>, status, changed_columns, version_before, version_after``.

    Finds what version counters miss: deleted rows (``deleted``) and saves that changed nothing (``resaved``) or only
    letter case, trailing spaces or null against empty text (``respelled``). ``changed_columns`` lists the columns that
    make a row ``changed``. Keys match after trimming and upper-casing; of several rows of a key the one with the highest
    version counts, then the smallest key as stored. Without ``compared``, all columns but audit times are compared.
    """
    columns = list(compared or [c for c in before.columns if c not in (key, "row_version", "created_date", "updated_date")])

    def newest(extract: DataFrame, name: str) -> DataFrame:
        row = F.struct(F.col(key), *columns, "row_version")
        order = F.struct((-F.col("row_version")).alias("version"), F.col(key).alias("stored"))
        return extract.groupBy(business_key(key).alias("id")).agg(F.min_by(row, order).alias(name))

    both = newest(before, "old").join(newest(after, "new"), "id", "full")
    differs = {c: ci_key(F.coalesce(f"old.{c}", F.lit(""))) != ci_key(F.coalesce(f"new.{c}", F.lit(""))) for c in columns}
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    named = F.array_compact(F.array(*[F.when(in_both & changed, F.lit(c)) for c, changed in differs.items()]))
    respelled = F.lit(False)
    for c in (key, *columns):
        respelled = respelled | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "deleted")
        .when(F.size("changed_columns") > 0, "changed")
        .when(respelled, "respelled")
        .when(F.col("old.row_version") != F.col("new.row_version"), "resaved")
        .otherwise("unchanged")
    )
    return both.withColumn("changed_columns", named).select(
        F.col("id").alias(key),
        status.alias("status"),
        "changed_columns",
        F.col("old.row_version").alias("version_before"),
        F.col("new.row_version").alias("version_after"),
    )
