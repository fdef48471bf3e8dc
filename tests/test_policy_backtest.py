"""The policy backtest against a day-by-day run in plain Python, on made-up demand."""

import datetime as dt
import math
import random

from ledgerlens.operators import inventory

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def by_hand(eoq: int, rop: int, demand: dict[dt.date, float]) -> tuple:
    stock, orders, lost, total, stockouts = eoq + rop, {}, 0, 0, 0
    day = FIRST
    while day <= LAST:
        stock += orders.get(day - dt.timedelta(days=7), 0)
        wanted = max(math.ceil(round(demand.get(day, 0), 6)), 0)
        total, missing = total + wanted, max(wanted - stock, 0)
        lost, stockouts, stock = lost + missing, stockouts + (missing > 0), max(stock - wanted, 0)
        if stock + sum(n for placed, n in orders.items() if placed > day - dt.timedelta(days=7)) <= rop:
            orders[day] = eoq
        day += dt.timedelta(days=1)
    return eoq, rop, total, lost, len(orders), stockouts, stock, 1 - lost / total if total else None


def test_every_day_is_followed(spark):
    draw = random.Random(4)
    policy = [("steady", 10.2, 4.0), ("short", 3.0, 1.5), ("idle", 5.0, 2.0), ("returned", 2.0, 2.0)]
    lines, demand = [], {name: {} for name, *_ in policy}
    for name, most in (("steady", 3), ("short", 9)):
        for n in range(120):
            day = dt.date(2023, 12, 20) + dt.timedelta(days=n)
            for quantity in (0.1, 0.2, float(draw.randint(0, most))):  # 0.1 + 0.2 + 0.7 is one unit, not two
                lines.append((name, dt.datetime.combine(day, dt.time(23, 59)), quantity))
                demand[name][day] = demand[name].get(day, 0) + quantity
            lines.append((name, dt.datetime.combine(day, dt.time(1)), 0.7))
            demand[name][day] += 0.7
    noon = dt.datetime(2024, 2, 1, 12)
    lines += [("returned", noon, -4.0), ("steady", noon, None), ("short", noon, float("nan")), (None, noon, 5.0), ("steady", None, 5.0),
              ("unplanned", noon, 5.0)]
    rows = spark.createDataFrame(lines, "sku string, ts timestamp_ntz, quantity double")
    policies = spark.createDataFrame(policy, "sku string, eoq double, rop double")
    found = {r.sku: tuple(r)[1:] for r in inventory.policy_backtest(policies, rows, "ts", "sku", "quantity", FIRST, LAST).collect()}
    assert found == {name: by_hand(math.ceil(eoq), math.ceil(rop), demand[name]) for name, eoq, rop in policy}
    assert found["short"][3] > 0 and found["idle"][-1] is None
