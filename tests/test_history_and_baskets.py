"""Takeover of an older dimension, and association rules, against step-by-step and brute-force versions."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from starwright.operators import baskets as basket_rules
from starwright.operators.baskets import association_rules
from starwright.operators.dimensions import DimSpec, dimension_history, extract_for_day, merge_dimension
from starwright.operators.legacy import splice_history
from starwright.schemas import OPEN_END
from starwright.sources.storage import stage
from tests.conftest import normalise, rows_of

SPEC = DimSpec("id", "sk", ("name", "street", "zip"), ("street",), ("name",))
DAYS = [dt.date(2024, 1, d) for d in (1, 8, 15)]
Y1, Y2 = dt.date(2023, 1, 1), dt.date(2023, 6, 1)


@pytest.fixture(scope="module")
def histories(spark):
    """Old versions and extracts, made up to have each way a customer can pass from one to the other."""
    a, b, c = DAYS
    old = [
        (10, 1, "old", "same", 1, 1, Y1, Y2), (11, 1, "old", "kept", 1, 2, Y2, OPEN_END),  # goes on, then moves
        (12, 2, "old", "left", 1, 1, Y1, OPEN_END),  # moved by the first extract
        (13, 3, "old", None, 1, 1, Y1, OPEN_END),  # goes on without a street, to the end
        (14, 4, "old", "gone", 1, 1, Y1, OPEN_END),  # in no extract
        (15, 5, "old", "shut", 1, 1, Y1, Y2),  # closed before, returns
        (16, 6, "old", "late", 1, 1, Y1, OPEN_END),  # missing from the first extract only
        (17, 7, "old", "x", 1, 1, Y1, b), (18, 7, "old", "y", 1, 2, b, OPEN_END),  # changed after the first extract day
        (19, 9, "old", "back", 1, 1, Y1, OPEN_END),  # goes on, vanishes, returns
    ]
    new = [
        (1, "n1", "kept", 2, a), (1, "n2", "moved", 3, b), (1, None, "moved", 3, c), (2, "n", "right", 2, a), (2, "n", "right", 2, b),
        (2, "n", "right", 2, c), (3, "n", None, 2, a), (3, "n", None, 2, b), (3, "n", None, 4, c), (5, "n", "shut", 2, a),
        (6, "n", "late", 2, b), (6, "n", "late", 2, c), (7, "n", "x", 2, a), (8, "n", "new", 2, a), (8, "n", "new", 2, c),
        (9, "n", "back", 2, a), (9, "n", "back", 5, c),
    ]
    attributes = "name string, street string, zip int"
    return (
        spark.createDataFrame(old, f"sk long, id long, {attributes}, version int, effective_date date, expiry_date date"),
        spark.createDataFrame(new, f"id long, {attributes}, snapshot_date date"),
    )


def test_takeover_of_each_kind_of_customer(histories):
    old, extracts = histories
    a, b, c = DAYS
    got = splice_history(old, stage(dimension_history(extracts, SPEC, DAYS)), SPEC, a)
    assert normalise(rows_of(got)) == normalise([
        (10, 1, None, "same", 1, 1, Y1, Y2), (11, 1, None, "kept", 1, 2, Y2, b), (24, 1, None, "moved", 3, 3, b, OPEN_END),
        (12, 2, "n", "left", 1, 1, Y1, a), (20, 2, "n", "right", 2, 2, a, OPEN_END),
        (13, 3, "n", None, 1, 1, Y1, OPEN_END),
        (14, 4, "old", "gone", 1, 1, Y1, a),
        (15, 5, "n", "shut", 1, 1, Y1, Y2), (21, 5, "n", "shut", 2, 2, a, b),
        (16, 6, "n", "late", 1, 1, Y1, a), (25, 6, "n", "late", 2, 2, b, OPEN_END),
        (17, 7, "n", "x", 1, 1, Y1, a), (22, 7, "n", "x", 2, 2, a, b),
        (23, 8, "n", "new", 2, 1, a, b), (26, 8, "n", "new", 2, 2, c, OPEN_END),
        (19, 9, "n", "back", 1, 1, Y1, b), (27, 9, "n", "back", 5, 2, c, OPEN_END),
    ])


def test_takeover_equals_loading_the_extracts_one_by_one(histories):
    old, extracts = histories
    state = stage(old.where(old.effective_date < DAYS[0]))
    # a version that was open until after the first extract day ends on it
    state = state.selectExpr(*state.columns[:-1], f"if(expiry_date < '{OPEN_END}', least(expiry_date, date'{DAYS[0]}'), expiry_date) as expiry_date")
    for day in DAYS:
        state = stage(merge_dimension(state, extract_for_day(extracts, SPEC, day), SPEC, day))
    got = splice_history(old, stage(dimension_history(extracts, SPEC, DAYS)), SPEC, DAYS[0])
    assert got.columns == state.columns
    assert normalise(rows_of(got)) == normalise(rows_of(state))


def test_rules_equal_a_search_of_all_sets(spark):
    draw = random.Random(4)
    baskets = {i: set(draw.choices(range(8), weights=range(1, 9), k=draw.randrange(1, 7))) for i in range(200)}
    lines = [(i, p) for i, items in baskets.items() for p in items for _ in range(draw.randrange(1, 3))] + [(None, 1), (500, None)]
    counts = Counter(s for items in baskets.values() for n in range(1, 8) for s in combinations(sorted(items), n))
    want = []
    for s, n in counts.items():
        if len(s) > 1 and n * 20 >= len(baskets):
            for item in s:
                others = tuple(x for x in s if x != item)
                share = n / counts[others]
                want.append((list(others), item, n, round(share, 9), round(share / (counts[item,] / len(baskets)), 9)))
    frame = spark.createDataFrame(lines, "basket long, item long")
    got = [(r.antecedent, r.consequent, r.orders, round(r.confidence, 9), round(r.lift, 9)) for r in association_rules(frame, "basket", "item", 20).collect()]
    assert max(len(antecedent) for antecedent, *_ in want) > 1
    assert sorted(got) == sorted(want)
    assert association_rules(frame.limit(0), "basket", "item", 20).collect() == []


def test_many_baskets_are_counted_in_many_tasks(spark, monkeypatch):
    tasks = []

    class Watched(basket_rules.FPGrowth):
        def fit(self, baskets):
            tasks.append((baskets.rdd.getNumPartitions(), self.getNumPartitions()))
            return super().fit(baskets)

    monkeypatch.setattr(basket_rules, "FPGrowth", Watched)
    monkeypatch.setattr(basket_rules, "BASKETS_A_TASK", 10)
    lines = spark.range(400).selectExpr("id div 2 as basket", "id % 2 as item")
    assert association_rules(lines, "basket", "item", 20).count() == 2
    assert tasks == [(20, 20)]
