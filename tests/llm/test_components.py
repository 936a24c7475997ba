"""Components by star rounds and in one task give the same result."""

import random

import pytest

from quarry.llm import components


@pytest.mark.parametrize("limit", [0, 100, 1 << 20])
def test_components(spark, monkeypatch, limit):
    monkeypatch.setattr(components, "TASK_EDGES", limit)
    rng = random.Random(0)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (-7, 3000), (3000, -7)]
    links += [(rng.randint(6000, 6400), rng.randint(6000, 6400)) for _ in range(180)]
    rng.shuffle(links)
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(len(least)):
        moved = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                moved = True
        if not moved:
            break
    got = components.components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == least and got.count() == len(least)
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
