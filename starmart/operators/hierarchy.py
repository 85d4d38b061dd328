"""Employee reporting chains resolved with distributed pointer doubling.

Each pass joins every employee to the one its pointer names and takes over that employee's pointer, so the distance
looked at doubles and a chain of length L takes about log2(L) joins. The numbers of people below are summed in the same
passes. Chains still open after more steps than there are employees run into a cycle. Its members are then cut from
their managers, which leaves trees again, and every member gets the people of the whole cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import latest_per_key
from starmart.session import ensure_checkpoint_dir


def _climb(links: DataFrame) -> DataFrame:
    """``employee_id, ptr, top, depth, least, team`` from ``links(employee_id, ptr)``, whose ``ptr`` is the manager.

    ``top`` is the last employee of the chain, ``depth`` the steps to it, ``least`` the smallest id on the way and
    ``team`` the number of people below, with the employee. ``ptr`` is null in the result unless the chain never ends.
    """
    me = F.col("employee_id")
    state = links.select(
        "employee_id", "ptr", me.alias("top"), F.lit(0).alias("depth"), me.alias("least"), F.lit(1).cast("long").alias("team")
    ).checkpoint()
    people, steps = state.count(), 1
    while steps <= 2 * people and not state.filter("ptr is not null").isEmpty():
        ahead = state.select(F.struct("employee_id", "ptr", "top", "depth", "least").alias("next"))
        more = state.filter("ptr is not null").groupBy(F.col("ptr").alias("employee_id")).agg(F.sum("team").alias("more"))
        moved = F.col("ptr").isNotNull()
        state = (
            state.join(ahead, F.col("ptr") == F.col("next.employee_id"), "left")
            .join(more, "employee_id", "left")
            .select(
                "employee_id",
                F.col("next.ptr").alias("ptr"),
                F.when(moved, F.col("next.top")).otherwise(F.col("top")).alias("top"),
                F.when(moved, F.col("next.depth") + steps).otherwise(F.col("depth")).cast("int").alias("depth"),
                F.least("least", "next.least").alias("least"),
                (F.col("team") + F.coalesce("more", F.lit(0))).alias("team"),
            )
            .checkpoint()
        )
        steps *= 2
    return state


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Top manager, depth, direct and all reports of every employee.

    ``top_manager_id`` is the last employee reached before a null ``reports_to`` or one naming no employee; ``depth``
    counts the steps. Both are null when the chain revisits an employee. ``all_reports`` counts the employees whose
    chain passes through this one (itself excluded), on a cycle too.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    emp = latest_per_key(employees.select("employee_id", "reports_to", "row_version"), ["employee_id"])
    ids = emp.select(F.col("employee_id").alias("ptr"))
    links = emp.join(ids, emp["reports_to"] == ids["ptr"], "left").select("employee_id", "ptr").checkpoint()
    state = _climb(links)
    chains = state.filter("ptr is null").select(
        "employee_id", F.col("top").alias("top_manager_id"), "depth", (F.col("team") - 1).alias("all_reports")
    )

    endless = state.filter("ptr is not null")
    if not endless.isEmpty():
        # Equally many steps from everywhere end on every member of a cycle, and on nobody else.
        members = endless.select(F.col("ptr").alias("employee_id")).distinct()
        cycles = endless.join(members, "employee_id").select("employee_id", F.col("least").alias("cycle"))
        cut = links.join(endless, "employee_id", "left_semi").join(cycles, "employee_id", "left")
        teams = _climb(cut.select("employee_id", F.when(F.col("cycle").isNull(), F.col("ptr")).alias("ptr")))
        teams = teams.select("employee_id", "team").join(cycles, "employee_id", "left")
        whole = teams.filter("cycle is not null").groupBy("cycle").agg(F.sum("team").alias("whole"))
        chains = chains.unionByName(
            teams.join(whole, "cycle", "left").select(
                "employee_id",
                F.lit(None).cast(chains.schema["top_manager_id"].dataType).alias("top_manager_id"),
                F.lit(None).cast("int").alias("depth"),
                (F.coalesce("whole", "team") - 1).alias("all_reports"),
            )
        )

    direct = emp.groupBy(F.col("reports_to").alias("employee_id")).agg(F.count("employee_id").alias("direct_reports"))
    return chains.join(direct, "employee_id", "left").select(
        "employee_id", "top_manager_id", "depth", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), "all_reports"
    )
