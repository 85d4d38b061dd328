"""Employee staging and the type 1 employee dimension."""

from datetime import datetime

from starmart.operators.dimensions import empty_dimension, scd1_merge
from starmart.operators.staging import stage_employees
from starmart.sources.schemas import SOURCE_SCHEMAS


def frame(spark, name, rows):
    fields = SOURCE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SOURCE_SCHEMAS[name])


def test_manager_territory_and_region(spark):
    # Made-up employees: 2 reports to 1, 3 to a missing manager, 4 has no territory.
    emps = frame(spark, "employees", [
        {"employee_id": 1, "first_name": "Ann", "last_name": "Lee", "row_version": 1},
        {"employee_id": 2, "first_name": "Bo", "last_name": "Kim", "reports_to": 1, "row_version": 1},
        {"employee_id": 3, "first_name": "Cy", "last_name": "Ray", "reports_to": 99, "row_version": 1},
        {"employee_id": 4, "first_name": "Di", "last_name": "Fox", "reports_to": 1, "row_version": 1},
    ])
    terr = frame(spark, "territories", [
        {"territory_id": "10001", "territory_description": "Zeta  ", "region_id": 1, "row_version": 1},
        {"territory_id": "10002", "territory_description": "Alpha ", "region_id": 3, "row_version": 1},
    ])
    bridge = frame(spark, "employee_territories", [
        {"employee_id": 2, "territory_id": "10001", "row_version": 1},
        {"employee_id": 2, "territory_id": "10002", "row_version": 1},
        {"employee_id": 3, "territory_id": "99999", "row_version": 1},
    ])
    staged = stage_employees(emps, bridge, terr)
    dim = {r.employee_id: r for r in scd1_merge(empty_dimension(spark, "employee"), staged, "employee",
                                               datetime(2024, 1, 1)).dimension.collect()}
    assert (dim[2].manager_name, dim[2].territory_description, dim[2].region_description) == ("Ann Lee", "Alpha", "1")
    assert (dim[3].manager_name, dim[3].territory_description, dim[3].region_description) == ("N/A", "N/A", "N/A")
    assert dim[1].manager_name == "N/A" and dim[4].full_name == "Di Fox"
    assert (dim[-1].employee_key, dim[-1].full_name, dim[-1].last_name) == (-1, "Unknown", "Unknown")
    assert len({r.employee_key for r in dim.values()}) == 5


def test_customer_staging_takes_lowest_type(spark):
    from starmart.operators.staging import stage_customers

    # Made-up customers and demographic links.
    cust = frame(spark, "customers", [
        {"customer_id": "abcde ", "company_name": "One", "row_version": 1},
        {"customer_id": "FGHIJ", "company_name": "Two", "row_version": 1},
        {"customer_id": "KLMNO", "company_name": "Three", "row_version": 1},
    ])
    demo = frame(spark, "customer_demographics", [
        {"customer_type_id": "RETAIL", "customer_desc": "Shops", "row_version": 1},
        {"customer_type_id": "VIP", "customer_desc": "Special", "row_version": 1},
    ])
    links = frame(spark, "customer_customer_demo", [
        {"customer_id": "ABCDE", "customer_type_id": "VIP", "row_version": 1},
        {"customer_id": "abcde ", "customer_type_id": "RETAIL", "row_version": 1},
        {"customer_id": "FGHIJ", "customer_type_id": "LEGACY", "row_version": 1},
        {"customer_id": "FGHIJ", "customer_type_id": "VIP", "row_version": 1},
    ])
    got = {r.customer_id: r.customer_desc for r in stage_customers(cust, links, demo).collect()}
    assert got == {"ABCDE": "Shops", "FGHIJ": None, "KLMNO": None}


def test_employee_feed_sees_territory_changes(spark):
    from starmart.operators.changes import employee_changes

    emps = frame(spark, "employees", [
        {"employee_id": 1, "first_name": "Ann", "last_name": "Lee", "row_version": 5},
        {"employee_id": 2, "first_name": "Bo", "last_name": "Kim", "reports_to": 1, "row_version": 5},
    ])
    terr = frame(spark, "territories", [
        {"territory_id": "10001", "territory_description": "North", "region_id": 1, "row_version": 50},
        {"territory_id": "10002", "territory_description": "South", "region_id": 2, "row_version": 5},
    ])
    bridge = frame(spark, "employee_territories", [
        {"employee_id": 1, "territory_id": "10002", "row_version": 5},
        {"employee_id": 2, "territory_id": "10001", "row_version": 5},
    ])
    src = {"employees": emps, "territories": terr, "employee_territories": bridge}
    got = [(r.employee_id, r.manager_name, r.territory_description) for r in employee_changes(src, 10, 60).collect()]
    assert got == [(2, "Ann Lee", "North")]


def test_customer_feed_sees_bridge_and_demographic_changes(spark):
    from starmart.operators.changes import customer_changes

    # Made-up customers: only AAAAA's bridge row and BBBBB's demographic changed inside (10, 60].
    cust = frame(spark, "customers", [
        {"customer_id": "AAAAA", "company_name": "One", "row_version": 5},
        {"customer_id": "BBBBB", "company_name": "Two", "row_version": 5},
        {"customer_id": "CCCCC", "company_name": "Three", "row_version": 5},
    ])
    demo = frame(spark, "customer_demographics", [
        {"customer_type_id": "RETAIL", "customer_desc": "Shops", "row_version": 5},
        {"customer_type_id": "VIP", "customer_desc": "Special", "row_version": 40},
    ])
    links = frame(spark, "customer_customer_demo", [
        {"customer_id": "AAAAA", "customer_type_id": "RETAIL", "row_version": 30},
        {"customer_id": "BBBBB", "customer_type_id": "VIP", "row_version": 5},
        {"customer_id": "CCCCC", "customer_type_id": "RETAIL", "row_version": 5},
    ])
    src = {"customers": cust, "customer_demographics": demo, "customer_customer_demo": links}
    assert sorted(r.customer_id for r in customer_changes(src, 10, 60).collect()) == ["AAAAA", "BBBBB"]
