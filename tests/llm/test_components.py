"""Connected components against a plain search, and the size of each step's plan."""

from __future__ import annotations

import random

from brandpulse.llm import components


def test_components_of_small_plans(spark, monkeypatch):
    """Chains, a hub, repeated links, null ends and links of a node with itself; no stored step needs many shuffles."""
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)]
    links += [tuple(pick.sample(range(200, 300), 2)) for _ in range(60)]
    links = [pick.choice([x, x[::-1]]) for x in links * 2] + [(None, 1), (300, None), (301, 301)]
    root = {i: i for x in links for i in x if i is not None}
    for _ in root:
        for a, b in links:
            if a is not None and b is not None:
                root[a] = root[b] = min(root[a], root[b])

    shuffles = []

    def materialize(df, label, store=components.materialize):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return store(df, label)

    monkeypatch.setattr(components, "materialize", materialize)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a, b in root.items() if a != b)
    assert max(shuffles) <= 4
