"""Properties of type 2 history over random sequences of staged batches."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.dimensions import empty_dimension, insert_if_absent, lookup_split, scd2_merge
from starmart.operators.quality import validate_rows
from starmart.operators.staging import CUSTOMER_ATTRIBUTES

CUST_COLS = "customer_id string, " + ", ".join(f"{c} string" for c in CUSTOMER_ATTRIBUTES) + ", row_version long"
IDS = ["AAAAA", "BBBBB", "CCCCC", "DDDDD"]
CITIES = ["Paris", "Lyon", None, "", "PARIS "]

batches = st.lists(
    st.dictionaries(st.sampled_from(IDS), st.sampled_from(CITIES), min_size=0, max_size=4),
    min_size=1,
    max_size=3,
)


def _row(cid, city):
    # Made-up customers: only the city varies between batches.
    vals = {"company_name": "Shop", "country": "France", "phone": "555-1", "city": city}
    return (cid, *[vals.get(c) for c in CUSTOMER_ATTRIBUTES], 1)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_scd2_history_invariants(spark, seq):
    dim = empty_dimension(spark, "customer")
    t0 = datetime(2024, 1, 1)
    seen_keys: dict[tuple, int] = {}
    for i, batch in enumerate(seq):
        rows = [_row(cid, city) for cid, city in batch.items()]
        staged = validate_rows(spark.createDataFrame(rows, CUST_COLS)).filter("is_valid")
        dim = scd2_merge(dim, staged, "customer", t0 + timedelta(days=i)).dimension.cache()
        got = dim.collect()
        keys = [r.customer_key for r in got]
        assert len(keys) == len(set(keys))
        current = [r.customer_id for r in got if r.is_current]
        assert len(current) == len(set(current))
        for r in got:
            k = (r.customer_id, r.valid_from)
            assert seen_keys.setdefault(k, r.customer_key) == r.customer_key
            if r.valid_to is not None:
                assert r.valid_to > r.valid_from and not r.is_current
        by_id: dict[str, list] = {}
        for r in got:
            by_id.setdefault(r.customer_id, []).append((r.valid_from, r.valid_to))
        for spans in by_id.values():
            spans.sort()
            for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
                assert a_to is not None and a_to <= b_from


def test_lookup_split_and_insert_if_absent(spark):
    dim = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "k string, v long")
    changes = spark.createDataFrame([("A", 9), ("C", 9), ("C", 8)], "k string, v long")
    known, unknown = lookup_split(changes, dim, "k")
    assert sorted(known.collect()) == [("A", 9)] and sorted(r.v for r in unknown.collect()) == [8, 9]
    once = insert_if_absent(dim, changes, "k")
    assert once.count() == 5 and insert_if_absent(once, changes, "k").count() == 5
    assert once.filter(F.col("k") == "C").count() == 2
