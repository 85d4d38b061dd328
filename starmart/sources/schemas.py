"""Declared schemas of the order-entry source tables.

Every source table is read with its declared schema instead of an inferred
one, so a changed file type fails loudly at the scan and Parquet readers can
prune columns and push filters without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
DISCOUNT = T.DecimalType(5, 4)
TS = T.TimestampNTZType()

_AUDIT = [
    T.StructField("row_version", T.LongType()),
    T.StructField("created_date", TS),
    T.StructField("updated_date", TS),
]
_ADDRESS = ["address", "city", "region", "postal_code", "country"]


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType(
        [
            T.StructField("category_id", T.LongType()),
            *_s("category_name", "description"),
            T.StructField("picture", T.BinaryType()),
            *_AUDIT,
        ]
    ),
    "shippers": T.StructType(
        [T.StructField("shipper_id", T.LongType()), *_s("company_name", "phone"), *_AUDIT]
    ),
    "customer_demographics": T.StructType(
        [*_s("customer_type_id", "customer_desc"), T.StructField("row_version", T.LongType())]
    ),
    "territories": T.StructType(
        [*_s("territory_id", "territory_description"), T.StructField("region_id", T.LongType()), *_AUDIT]
    ),
    "suppliers": T.StructType(
        [
            T.StructField("supplier_id", T.LongType()),
            *_s("company_name", "contact_name", "contact_title", *_ADDRESS, "phone", "fax", "home_page"),
            *_AUDIT,
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("supplier_id", T.LongType()),
            T.StructField("category_id", T.LongType()),
            T.StructField("quantity_per_unit", T.StringType()),
            T.StructField("unit_price", MONEY),
            T.StructField("units_in_stock", T.ShortType()),
            T.StructField("units_on_order", T.ShortType()),
            T.StructField("reorder_level", T.ShortType()),
            T.StructField("discontinued", T.BooleanType()),
            *_AUDIT,
        ]
    ),
    "customers": T.StructType(
        [
            *_s("customer_id", "company_name", "contact_name", "contact_title", *_ADDRESS, "phone", "fax"),
            *_AUDIT,
        ]
    ),
    "customer_customer_demo": T.StructType(
        [*_s("customer_id", "customer_type_id"), T.StructField("row_version", T.LongType())]
    ),
    "employees": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            *_s("last_name", "first_name", "title", "title_of_courtesy"),
            T.StructField("birth_date", TS),
            T.StructField("hire_date", TS),
            *_s(*_ADDRESS, "home_phone", "extension"),
            T.StructField("photo", T.BinaryType()),
            T.StructField("notes", T.StringType()),
            T.StructField("reports_to", T.LongType()),
            T.StructField("photo_path", T.StringType()),
            *_AUDIT,
        ]
    ),
    "employee_territories": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("territory_id", T.StringType()),
            T.StructField("row_version", T.LongType()),
        ]
    ),
    "order_headers": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("order_date", TS),
            T.StructField("required_date", TS),
            T.StructField("shipped_date", TS),
            T.StructField("ship_via", T.LongType()),
            T.StructField("freight", MONEY),
            *_s("ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country"),
            *_AUDIT,
        ]
    ),
    "order_details": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("unit_price", MONEY),
            T.StructField("quantity", T.ShortType()),
            T.StructField("discount", DISCOUNT),
            *_AUDIT,
        ]
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Business keys of the source tables, used by change capture and streams.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "shippers": ("shipper_id",),
    "customer_demographics": ("customer_type_id",),
    "territories": ("territory_id",),
    "suppliers": ("supplier_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "customer_customer_demo": ("customer_id", "customer_type_id"),
    "employees": ("employee_id",),
    "employee_territories": ("employee_id", "territory_id"),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
}

# Lookups whose size is fixed by the source design (they do not grow with the
# order volume), so broadcasting them is always safe.
FIXED_SIZE_LOOKUPS = frozenset({"categories", "shippers", "customer_demographics", "territories"})
