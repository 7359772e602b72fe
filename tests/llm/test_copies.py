"""Exact and near duplicates against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

from factorfold.llm.components import connected_components
from factorfold.llm.simhash import link_fingerprints
from tests.llm import plain


def test_every_link_within_the_radius_is_found(spark):
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for p in prints[:40]:  # chains: each is near the one before, not near the first
        for _ in range(3):
            for bit in draw.sample(range(64), 4):
                p ^= 1 << bit
            prints.append(p)
    # and one segment that all share, so that its cell is cut into slices
    prints += [(p & ~0xFFFF) | 0xABC for p in prints]
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 4,
                              unit_rows=50)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain.groups_within(dict(enumerate(prints)), 4)
    got = Counter(Counter(found.get(p, p) for p in signed).values())
    assert got == Counter(Counter(want.values()).values())
    for i, p in enumerate(signed):
        assert found.get(p, p) == found.get(signed[want[i]], signed[want[i]])


def test_long_chains_and_wide_stars_become_one_component_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *star, *star, (5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)}
