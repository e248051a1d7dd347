"""Rules against a search of all limits in plain Python, and the registered job against its definition."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quaywise.functions.columns import TIMERS
from quaywise.operators.rules import fit_rules
from quaywise.plans.cycles import machine_kind_rules
from tests.compare import duck_rows


def impurity(rows):
    return 1 - sum((n / len(rows)) ** 2 for n in Counter(r[-1] for r in rows).values())


def greatest_gain(rows, n_features):
    """The greatest gain of any feature and limit, class counts moving from one side to the other value by value."""
    best, whole = 0.0, impurity(rows)
    for f in range(n_features):
        below, above = Counter(), Counter(r[-1] for r in rows)
        ordered = sorted(rows, key=lambda r: r[f])
        for i, r in enumerate(ordered[:-1], 1):
            below[r[-1]] += 1
            above[r[-1]] -= 1
            if r[f] < ordered[i][f]:
                kept = sum(n * n for n in below.values()) / i + sum(n * n for n in above.values()) / (len(rows) - i)
                best = max(best, whole - 1 + kept / len(rows))
    return best


def check(table, rows, features, levels=3):
    nodes = {r[0]: tuple(r)[1:] for r in table.collect()}
    expected = {1: rows} if rows else {}
    for node in range(1, 2**levels):
        if node not in expected:
            continue
        feature, limit = nodes[node][:2]
        gain = greatest_gain(expected[node], len(features))
        assert (feature is not None) == (gain > 1e-6)
        if feature is None:
            continue
        f = features.index(feature)
        parts = [[r for r in expected[node] if r[f] <= limit], [r for r in expected[node] if r[f] > limit]]
        assert all(parts)
        reached = impurity(expected[node]) - sum(len(p) * impurity(p) for p in parts) / len(expected[node])
        assert reached == pytest.approx(gain, abs=1e-9)
        expected[2 * node], expected[2 * node + 1] = parts
    assert set(nodes) == set(expected)
    for node, own in expected.items():
        name, n = min(Counter(r[-1] for r in own).items(), key=lambda c: (-c[1], c[0]))
        assert nodes[node][2:] == (len(own), name, n)
        assert node < 2**levels or nodes[node][:2] == (None, None)


@pytest.mark.parametrize("case", ["many ties", "one class", "equal rows", "empty"])
def test_rules_split_where_the_gain_is_greatest(spark, case):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 9)), rng.choice([-0.0, 0.0, 0.5, 1e9]), rng.choice("aab")) for _ in range(300)]
    rows = {"many ties": rows + [(7.0, 3.0, "c")] * 200, "one class": [(a, b, "a") for a, b, _ in rows], "equal rows": [(1.0, 2.0, k) for k in "bbaa"], "empty": []}[case]
    table = fit_rules(spark.createDataFrame(rows, "x double, y double, kind string"), ["x", "y"], "kind")
    check(table, rows, ["x", "y"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_machine_kind_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    valid = " AND ".join(f"isfinite({c}) AND {c} >= 0" for c in TIMERS)
    sql = f"""WITH c AS (SELECT * FROM qc_measurements QUALIFY row_number() OVER (PARTITION BY qtf_id ORDER BY qtf_loaded_at DESC) = 1)
              SELECT {", ".join(TIMERS)}, kind FROM c JOIN (SELECT machine_no, min(kind) AS kind FROM machines GROUP BY 1) ON qtf_qcno = machine_no WHERE {valid}"""
    check(machine_kind_rules(spark, folder), duck_rows(folder, sql)[1], TIMERS)
