"""The survivor of each key equals a brute-force pick, whatever the partitioning.

Rows are generated (made up) with repeated keys, exact copies and NULLs in every column.
"""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starflow.operators.dedup import keep_first_per_key

SCHEMA = "k string, a int, b decimal(10,2), c string"
ORDER = ["a", "b", "c"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3"]),
        st.one_of(st.none(), st.integers(-2, 2)),
        st.one_of(st.none(), st.sampled_from([decimal.Decimal("1.00"), decimal.Decimal("2.00"), decimal.Decimal("-0.50")])),
        st.one_of(st.none(), st.sampled_from(["", "N", "Y", "é", "Z"])),
    ),
    min_size=1,
    max_size=30,
)


def brute_force(rows):
    best = {}
    for r in rows:
        order_key = tuple((v is None, v if v is not None else 0) for v in r[1:])
        if r[0] not in best or order_key < best[r[0]][0]:
            best[r[0]] = (order_key, r)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_survivor_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r["k"]: (r["k"], r["a"], r["b"], r["c"]) for r in keep_first_per_key(df, "k", ORDER).collect()}
    assert got == brute_force(rows)
