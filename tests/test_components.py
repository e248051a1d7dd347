"""Groups of linked nodes, with and without nodes that have too many links for one task."""

from __future__ import annotations

import random

import pytest

from quaywise.operators import components


@pytest.mark.parametrize("hub_links", [3, 10_000])
def test_groups_match_a_direct_search(spark, monkeypatch, hub_links):
    monkeypatch.setattr(components, "HUB_LINKS", hub_links)
    rng = random.Random(4)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(140)]
    links += [(500, k) for k in range(400, 460)] + [(600, k) for k in range(700, 760)] + [(k, k + 1) for k in range(800, 830)]
    label = {n: n for e in links for n in e}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in label.items() if n != c}


def test_circles_match_a_direct_search(spark):
    rng = random.Random(9)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(70)] + [(k, k + 1) for k in range(100, 112)] + [(111, 105), (112, 108), (3, 3), (None, 4)]
    leads = {a: {a} for e in links if None not in e for a in e}
    for _ in leads:
        for a, b in links:
            if a is not None:
                leads[a] |= leads[b]
    circles = {a: {b for b in found if a in leads[b]} for a, found in leads.items()}
    found = {r.node: r.component for r in components.strong_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({min(c) for c in circles.values() if len(c) > 1}) > 1
    assert {n: c for n, c in found.items() if len(circles[n]) > 1} == {n: min(c) for n, c in circles.items() if len(c) > 1}
    assert all(c == n for n, c in found.items() if len(circles[n]) == 1)
