"""Slowly changing dimensions, unknown members and one-time seeding.

Parquet tables cannot be updated in place, so every merge is a function from
(current dimension, staged rows) to the next dimension state; the loader
writes that state as a new snapshot. Surrogate keys of existing rows never
change; new rows get keys after the current maximum.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import MONEY_TYPE
from starmart.functions.text import ci_key
from starmart.operators.keys import assign_surrogate_keys, assign_surrogate_keys_counted
from starmart.operators.staging import (
    CUSTOMER_ATTRIBUTES,
    EMPLOYEE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SHIPPER_ATTRIBUTES,
)

UNKNOWN_KEY = -1
UNKNOWN_CUSTOMER_ID = "UNK"
UNKNOWN_TS = datetime(1900, 1, 1)

TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


_STR = T.StringType()
DIM_SCHEMAS: dict[str, T.StructType] = {
    "customer": T.StructType(
        [_f("customer_key", T.LongType()), _f("customer_id", _STR)]
        + [_f(a, _STR) for a in CUSTOMER_ATTRIBUTES]
        + [_f("valid_from", TS), _f("valid_to", TS), _f("is_current", T.BooleanType()),
           _f("created_date", TS), _f("modified_date", TS)]
    ),
    "employee": T.StructType(
        [_f("employee_key", T.LongType()), _f("employee_id", T.LongType()),
         _f("last_name", _STR), _f("first_name", _STR), _f("full_name", _STR),
         _f("title", _STR), _f("title_of_courtesy", _STR), _f("birth_date", TS), _f("hire_date", TS),
         _f("address", _STR), _f("city", _STR), _f("region", _STR), _f("postal_code", _STR),
         _f("country", _STR), _f("home_phone", _STR), _f("extension", _STR), _f("reports_to", T.LongType()),
         _f("manager_name", _STR), _f("territory_description", _STR), _f("region_description", _STR),
         _f("created_date", TS), _f("modified_date", TS)]
    ),
    "product": T.StructType(
        [_f("product_key", T.LongType()), _f("product_id", T.LongType()), _f("product_name", _STR),
         _f("category_name", _STR), _f("supplier_name", _STR), _f("quantity_per_unit", _STR),
         _f("unit_price", T.DecimalType(19, 4)), _f("units_in_stock", T.ShortType()),
         _f("units_on_order", T.ShortType()), _f("reorder_level", T.ShortType()),
         _f("discontinued", T.BooleanType()), _f("created_date", TS), _f("modified_date", TS)]
    ),
    "shipper": T.StructType(
        [_f("shipper_key", T.LongType()), _f("shipper_id", T.LongType()), _f("company_name", _STR),
         _f("phone", _STR), _f("created_date", TS), _f("modified_date", TS)]
    ),
}

DIM_KEYS = {
    "customer": ("customer_key", "customer_id"),
    "employee": ("employee_key", "employee_id"),
    "product": ("product_key", "product_id"),
    "shipper": ("shipper_key", "shipper_id"),
}

DIM_ATTRIBUTES = {
    "customer": CUSTOMER_ATTRIBUTES,
    "employee": EMPLOYEE_ATTRIBUTES,
    "product": PRODUCT_ATTRIBUTES,
    "shipper": SHIPPER_ATTRIBUTES,
}


def _unknown_values(dim: str) -> dict[str, object]:
    base: dict[str, object] = {"created_date": UNKNOWN_TS, "modified_date": UNKNOWN_TS}
    if dim == "customer":
        return {**base, "customer_key": UNKNOWN_KEY, "customer_id": UNKNOWN_CUSTOMER_ID,
                "company_name": "Unknown", "valid_from": UNKNOWN_TS, "valid_to": None, "is_current": True}
    if dim == "employee":
        return {**base, "employee_key": UNKNOWN_KEY, "employee_id": UNKNOWN_KEY, "last_name": "Unknown",
                "first_name": "Unknown", "full_name": "Unknown"}
    if dim == "product":
        from decimal import Decimal

        return {**base, "product_key": UNKNOWN_KEY, "product_id": UNKNOWN_KEY, "product_name": "Unknown",
                "category_name": "Unknown", "supplier_name": "Unknown", "unit_price": Decimal("0"),
                "units_in_stock": 0, "units_on_order": 0, "reorder_level": 0, "discontinued": False}
    return {**base, "shipper_key": UNKNOWN_KEY, "shipper_id": UNKNOWN_KEY, "company_name": "Unknown"}


def unknown_member(spark: SparkSession, dim: str) -> DataFrame:
    """The one-row unknown member (key -1) of a dimension."""
    schema = DIM_SCHEMAS[dim]
    vals = _unknown_values(dim)
    return spark.createDataFrame([tuple(vals.get(f.name) for f in schema.fields)], schema)


def empty_dimension(spark: SparkSession, dim: str) -> DataFrame:
    """An empty dimension with its declared schema."""
    return spark.createDataFrame([], DIM_SCHEMAS[dim])


def ensure_unknown_member(dim_df: DataFrame, dim: str) -> DataFrame:
    """Add the unknown member when absent; for customers also repair its id to ``UNK``."""
    key, _ = DIM_KEYS[dim]
    known = dim_df.filter(F.col(key) != F.lit(UNKNOWN_KEY))
    unk = unknown_member(dim_df.sparkSession, dim)
    if dim == "customer":
        # An existing unknown row keeps its place but its id and flags are repaired.
        return known.unionByName(unk)
    existing = dim_df.filter(F.col(key) == F.lit(UNKNOWN_KEY))
    kept = existing.unionByName(unk.join(existing.select(key), key, "left_anti"))
    return known.unionByName(kept)


def _max_key(dim_df: DataFrame, key: str) -> int:
    r = dim_df.agg(F.max(key).alias("m")).first()
    return max(int(r["m"] or 0), 0)


@dataclass
class MergeResult:
    dimension: DataFrame
    counts: dict[str, int] = field(default_factory=dict)


def scd1_merge(
    dim_df: DataFrame,
    staged: DataFrame,
    dim: str,
    now: datetime,
) -> MergeResult:
    """Type 1 merge: overwrite every matched row, insert the rest, keep absent rows.

    A matched row takes the staged values even when they are null or
    unchanged; its key and ``created_date`` stay. Staged keys must be unique.
    """
    key, bk = DIM_KEYS[dim]
    attrs = [f.name for f in DIM_SCHEMAS[dim].fields if f.name not in (key, bk, "created_date", "modified_date")]
    nowlit = F.lit(now).cast("timestamp_ntz")
    stg = _to_dim_columns(staged, dim)
    known = dim_df.filter(F.col(key) != F.lit(UNKNOWN_KEY))
    incoming = stg.select(bk, *[F.col(a).alias(f"_n_{a}") for a in attrs]).withColumn("_m", F.lit(True))
    joined = known.join(incoming, bk, "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    updated = joined.select(
        key,
        bk,
        *[F.when(matched, F.col(f"_n_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        "created_date",
        F.when(matched, nowlit).otherwise(F.col("modified_date")).alias("modified_date"),
    )
    new_rows = stg.join(known.select(bk), bk, "left_anti").select(
        bk, *attrs, nowlit.alias("created_date"), nowlit.alias("modified_date")
    )
    start = _max_key(dim_df, key)
    keyed, n_inserted = assign_surrogate_keys_counted(new_rows, key, [bk], start_after=start)
    n_updated = known.join(stg.select(bk), bk, "left_semi").count()
    out = ensure_unknown_member(
        updated.unionByName(keyed.select(*updated.columns)).unionByName(
            dim_df.filter(F.col(key) == F.lit(UNKNOWN_KEY)).select(*updated.columns)
        ),
        dim,
    )
    return MergeResult(out.select(*[f.name for f in DIM_SCHEMAS[dim].fields]),
                       {"updated": n_updated, "inserted": n_inserted})


def scd2_merge(
    dim_df: DataFrame,
    staged: DataFrame,
    dim: str,
    now: datetime,
) -> MergeResult:
    """Type 2 merge: close changed current rows at ``now`` and open new versions.

    A staged row differs when any attribute differs, comparing null as the
    empty string, ignoring case and trailing spaces. New ids get a current row
    from ``now``; unchanged and absent ids keep their rows. Only valid staged
    rows (unique keys) may be passed in.
    """
    key, bk = DIM_KEYS[dim]
    attrs = list(DIM_ATTRIBUTES[dim])
    nowlit = F.lit(now).cast("timestamp_ntz")
    stg = staged.select(bk, *attrs)
    known = dim_df.filter(F.col(key) != F.lit(UNKNOWN_KEY))
    cur = known.filter(F.col("is_current")).select(bk, *[F.col(a).alias(f"_o_{a}") for a in attrs],
                                                     F.lit(True).alias("_has"))
    j = stg.join(cur, bk, "left")
    differs = F.lit(False)
    for a in attrs:
        differs = differs | (
            ci_key(F.coalesce(F.col(a), F.lit(""))) != ci_key(F.coalesce(F.col(f"_o_{a}"), F.lit("")))
        )
    j = j.withColumn(
        "_status",
        F.when(F.col("_has").isNull(), F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("same")),
    )
    j = j.select(bk, *attrs, "_status")
    changed = j.filter(F.col("_status") == "changed").select(bk, F.lit(True).alias("_chg"))
    closed = known.join(changed, bk, "left").select(
        key,
        bk,
        *attrs,
        "valid_from",
        F.when(F.col("_chg") & F.col("is_current"), nowlit).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_chg") & F.col("is_current"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "created_date",
        F.when(F.col("_chg") & F.col("is_current"), nowlit).otherwise(F.col("modified_date")).alias("modified_date"),
    )
    opened = j.filter(F.col("_status").isin("new", "changed")).select(
        bk,
        *attrs,
        nowlit.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        nowlit.alias("created_date"),
        nowlit.alias("modified_date"),
    )
    status_counts = {r["_status"]: int(r["n"]) for r in j.groupBy("_status").agg(F.count(F.lit(1)).alias("n")).collect()}
    start = _max_key(dim_df, key)
    keyed = assign_surrogate_keys(opened, key, [bk], start_after=start)
    out = ensure_unknown_member(closed.unionByName(keyed.select(*closed.columns)), dim)
    counts = {
        "new": status_counts.get("new", 0),
        "expired": status_counts.get("changed", 0),
        "inserted": status_counts.get("new", 0) + status_counts.get("changed", 0),
        "unchanged": status_counts.get("same", 0),
    }
    return MergeResult(out.select(*[f.name for f in DIM_SCHEMAS[dim].fields]), counts)


def _to_dim_columns(staged: DataFrame, dim: str) -> DataFrame:
    """Staged rows projected to the dimension's attribute columns."""
    if dim == "employee":
        return staged.withColumn(
            "full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
        )
    return staged


# ---------------------------------------------------------------------------
# One-time seeding of empty dimensions
# ---------------------------------------------------------------------------


def initial_rows(src: Mapping[str, DataFrame], dim: str) -> DataFrame:
    """Rows a one-time seed writes into an empty dimension, before keys.

    Customers: every customer joined to each of its bridge rows (at least one
    row), not de-duplicated. Employees: one row per distinct existing
    (territory, region) of the employee; employees without territory are left
    out. Products: only those whose category and supplier both exist.
    Shippers: all.
    """
    if dim == "customer":
        c = src["customers"]
        b = src["customer_customer_demo"].select(ci_key("customer_id").alias("_k"), "customer_type_id")
        d = F.broadcast(
            src["customer_demographics"].select(ci_key("customer_type_id").alias("_t"), "customer_desc")
        )
        j = c.join(b, ci_key(c["customer_id"]) == b["_k"], "left").join(
            d, ci_key(F.col("customer_type_id")) == F.col("_t"), "left"
        )
        return j.select("customer_id", *CUSTOMER_ATTRIBUTES)
    if dim == "employee":
        e = src["employees"]
        et = src["employee_territories"].select("employee_id", ci_key("territory_id").alias("_tk"))
        t = F.broadcast(
            src["territories"].select(
                ci_key("territory_id").alias("_tk"), F.rtrim("territory_description").alias("territory_description"),
                F.col("region_id").cast("string").alias("region_description"),
            )
        )
        # Distinct (territory, region) pairs per employee; descriptions compare
        # ignoring case and trailing spaces, keeping one written form.
        pairs = (
            et.join(t, "_tk")
            .groupBy("employee_id", ci_key("territory_description").alias("_td"), "region_description")
            .agg(F.min("territory_description").alias("territory_description"))
            .drop("_td")
        )
        mgr = e.select(
            F.col("employee_id").alias("_mid"),
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager_name"),
        )
        j = e.join(pairs, "employee_id").join(mgr, e["reports_to"] == mgr["_mid"], "left")
        return j.select(
            "employee_id", "last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date",
            "address", "city", "region", "postal_code", "country", "home_phone", "extension", "reports_to",
            "manager_name", "territory_description", "region_description",
        )
    if dim == "product":
        p = src["products"]
        cat = F.broadcast(src["categories"].select(F.col("category_id").alias("_cid"), "category_name"))
        sup = src["suppliers"].select(F.col("supplier_id").alias("_sid"), F.col("company_name").alias("supplier_name"))
        j = p.join(cat, p["category_id"] == cat["_cid"]).join(sup, p["supplier_id"] == sup["_sid"])
        return j.select(
            "product_id", "product_name", "category_name", "supplier_name", "quantity_per_unit",
            F.col("unit_price").cast(MONEY_TYPE), "units_in_stock", "units_on_order", "reorder_level", "discontinued",
        )
    return src["shippers"].select("shipper_id", "company_name", "phone")


def initial_dimension(src: Mapping[str, DataFrame], dim: str, now: datetime) -> DataFrame:
    """Seed rows of an empty dimension with keys from 1, plus the unknown member."""
    key, bk = DIM_KEYS[dim]
    rows = initial_rows(src, dim)
    if dim == "employee":
        rows = rows.withColumn("full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    nowlit = F.lit(now).cast("timestamp_ntz")
    rows = rows.withColumns({"created_date": nowlit, "modified_date": nowlit})
    if dim == "customer":
        rows = rows.withColumns(
            {"valid_from": nowlit, "valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)}
        )
    order = [bk] + [c for c in rows.columns if c != bk and c not in ("created_date", "modified_date")]
    cols = [f.name for f in DIM_SCHEMAS[dim].fields]
    keyed = assign_surrogate_keys(rows, key, order, start_after=0)
    return ensure_unknown_member(keyed.select(*cols), dim).select(*cols)


def seed_summary(seeded: Mapping[str, DataFrame]) -> DataFrame:
    """Rows written per (dimension, business id) by a seed."""
    parts = []
    for dim, df in seeded.items():
        _, bk = DIM_KEYS[dim]
        parts.append(
            df.groupBy(F.col(bk).cast("string").alias("business_id")).agg(
                F.count(F.lit(1)).cast("long").alias("copies")
            ).select(F.lit(dim).alias("dimension"), "business_id", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def lookup_split(changes: DataFrame, dim_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Route change rows by whether their business key is already in the dimension.

    Returns (known, unknown): rows whose key matches any dimension version, and
    the rest. Duplicate keys on either side do not multiply rows (semi and
    anti joins).
    """
    keys = dim_df.select(key).distinct()
    return changes.join(keys, key, "left_semi"), changes.join(keys, key, "left_anti")


def insert_if_absent(current: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Add ``rows`` whose key is not in ``current``; running it again adds nothing."""
    return current.unionByName(rows.join(current.select(key).distinct(), key, "left_anti"))


def insert_customers(dim_df: DataFrame, customers: DataFrame, now: datetime) -> tuple[DataFrame, int]:
    """The customer dimension with a current row for each of ``customers`` it lacks, and how many were added."""
    columns = [f.name for f in DIM_SCHEMAS["customer"].fields]
    start = F.lit(now).cast("timestamp_ntz")
    stamped = customers.select("customer_id", *CUSTOMER_ATTRIBUTES[:-1]).withColumns(
        {"customer_desc": F.lit(None).cast("string"), "valid_from": start, "valid_to": F.lit(None).cast("timestamp_ntz"),
         "is_current": F.lit(True), "created_date": start, "modified_date": start}
    )
    keyed = assign_surrogate_keys(stamped, "customer_key", ["customer_id"], _max_key(dim_df, "customer_key"))
    merged = insert_if_absent(dim_df, keyed.select(*columns), "customer_id")
    return ensure_unknown_member(merged, "customer").select(*columns), merged.count() - dim_df.count()
