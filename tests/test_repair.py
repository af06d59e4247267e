"""Repaired tape fields against a record-by-record loop."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from poolspeed.operators.repair import FIELDS, repaired
from poolspeed.plans import tapes
from poolspeed.plans.context import Book


def month(row):
    return row["as_of"].year * 12 + row["as_of"].month


def known(row, field):
    value = row and row[field]
    if value is None or value != value or (value == 0 and field in ("wac", "note_rate")):
        return None
    return value


def solved(amount, *others):
    """What ``amount`` leaves after the others, in cents; a negative or unknown result is None."""
    if None in (amount, *others):
        return None
    for other in others:
        amount -= other
    cents = float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return cents if cents >= 0 else None


def first(*values):
    return next((v for v in values if v is not None), None)


def by_hand(rows):
    """(pool_id, as_of) -> repaired fields and their number."""
    pools, out = defaultdict(dict), {}
    for row in rows:
        pools[row["pool_id"]][month(row)] = row
    for pool, months in pools.items():
        origins = Counter(m - r["age"] for m, r in months.items() if r["age"] is not None and 0 <= r["age"] <= 2**32 - 1)
        origin = min(origins, key=lambda o: (-origins[o], o)) if origins else None
        for m, row in months.items():
            new = {"age": None if origin is None else max(0, m - origin)}
            for field in ("original_term", "wac", "note_rate"):
                near = sorted((abs(k - m), k) for k in months if known(months[k], field) is not None)
                new[field] = known(months[near[0][1]], field) if near else None
            b, s, u = (known(row, c) for c in ("balance", "scheduled_principal", "unscheduled_principal"))
            owed, after = known(months.get(m - 1), "balance"), months.get(m + 1)
            later = [known(after, c) for c in ("balance", "scheduled_principal", "unscheduled_principal")]
            back = None if None in later else solved(later[0] + later[1] + later[2])
            new["balance"] = first(b, solved(owed, s, u), back)
            new["scheduled_principal"] = first(s, solved(owed, b, u))
            new["unscheduled_principal"] = first(u, solved(owed, b, s))
            n = sum(new[c] is not None and new[c] != row[c] for c in FIELDS)
            out[pool, row["as_of"]] = [new[c] for c in FIELDS] + [n]
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_repairs_match_a_loop(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    want = by_hand(Book(spark, root).current(*FIELDS).collect())
    rows = tapes.tape_repair(spark, root, str(tmp_path)).collect()
    got = {(r["pool_id"], r["as_of"]): [r[c] for c in [*FIELDS, "n_repaired"]] for r in rows}
    assert len(rows) == len(got) and got == want
    assert any(r["n_repaired"] for r in rows)
    stored = spark.read.parquet(f"{tmp_path}/records").selectExpr("inline(repairs)")
    assert stored.count() == sum(r["n_repaired"] for r in rows)


def test_each_kind_of_repair(spark):
    """Months of one pool, made up so that each field is missing or wrong once."""
    nan = math.nan
    months = [  # month, age, original_term, balance, wac, note_rate, scheduled, unscheduled
        (1, 4, None, 1000.0, 0.05, 0.0, 10.0, 5.0),
        (2, 5, 360, None, nan, 0.04, 10.0, 5.0),
        (3, -7, 360, 970.0, 0.06, 0.04, nan, 5.0),
        (5, None, 360, nan, 0.06, 0.04, 1.0, 1.0),
        (6, 9, 360, 900.0, 0.06, 0.04, 10.0, 20.0),
        (7, 10, 360, 950.0, 0.06, 0.04, 10.0, None),
    ]
    frame = spark.createDataFrame(
        [(1, dt.datetime(2026, m, 1), *rest) for m, *rest in months] + [(2, dt.datetime(2026, 1, 1), -1, *[None] * 6)],
        "pool_id long, as_of timestamp_ntz, age long, original_term long, balance double, wac double, "
        "note_rate double, scheduled_principal double, unscheduled_principal double")
    got = {(r["pool_id"], r["as_of"].month): r for r in repaired(frame).collect()}
    assert [got[1, m]["age"] for m, *_ in months] == [4, 5, 6, 8, 9, 10]
    assert got[1, 1]["original_term"] == 360 and got[1, 1]["note_rate"] == 0.04
    assert got[1, 2]["wac"] == 0.05  # both neighbours are a month away, the earlier one counts
    assert got[1, 2]["balance"] == 985.0  # from January's balance
    assert got[1, 3]["scheduled_principal"] is None  # February's balance was not delivered
    assert got[1, 5]["balance"] == 930.0  # April is missing, so June tells
    assert got[1, 7]["unscheduled_principal"] is None  # it would be negative
    assert [tuple(x) for x in got[1, 3]["repairs"]] == [("age", -7.0, 6.0)]
    assert not any(got[2, 1][c] for c in FIELDS) and got[2, 1]["repairs"] == []
    assert repaired(frame.limit(0)).count() == 0
