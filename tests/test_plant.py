"""Fault locations compared with walking through every plant."""

import random

import pytest

from hopwatch.operators.plant import fault_locations

LINKS, MODEMS = "device long, parent long", "device long, snr double"


def by_walking(parent, snr):
    below = {d: set() for d in parent}
    for modem, value in snr.items():
        at = modem if value is not None else None
        while at is not None:
            below[at].add(modem)
            at = parent[at]
    faulty = {d for d, found in below.items() if found and all(snr[m] < 25 for m in found)}
    out = set()
    for top in faulty:
        if parent[top] in faulty:
            continue
        lowest = top
        while True:
            same = [d for d in faulty if parent[d] == lowest and below[d] == below[top]]
            if not same:
                break
            lowest = same[0]
        out.add((lowest, len(below[top])))
    return out


@pytest.mark.parametrize("reach", [1, 3, 40])
def test_fault_locations(spark, reach):
    """``reach`` 1 gives chains, a large one gives flat trees."""
    rng = random.Random(reach)
    parent = {d: None if d % 50 == 0 else rng.randrange(max(d - reach, d // 50 * 50), d) for d in range(200)}
    inner = set(parent.values())
    # Modems hang at the ends, and at a few devices that have others below them.
    snr = {d: rng.choice([10.0, 20.0, 24.9, 24.9, 25.0, None]) for d in parent if d not in inner or d % 17 == 0}
    links = [(d, p) for d, p in parent.items()]
    got = fault_locations(spark.createDataFrame(links + links[:9], LINKS), spark.createDataFrame([*snr.items()], MODEMS)).collect()
    assert sorted(map(tuple, got)) == sorted(by_walking(parent, snr))


def test_plants_without_links_or_modems(spark):
    none, modem = spark.createDataFrame([], LINKS), spark.createDataFrame([(1, 9.0), (2, 30.0)], MODEMS)
    assert fault_locations(none, spark.createDataFrame([], MODEMS)).count() == 0
    assert [tuple(r) for r in fault_locations(none, modem).collect()] == [(1, 1)]


def test_links_in_a_circle(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], LINKS)
    with pytest.raises(ValueError, match="circle"):
        fault_locations(links, spark.createDataFrame([(4, 9.0)], MODEMS))
