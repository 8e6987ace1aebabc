"""Networks against union-find, survival and level breaks by hand and by exhaustive search, sketches against exact counts."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from watchtrail.operators import components as components_module
from watchtrail.operators.components import components
from watchtrail.operators.level_breaks import best_breaks, level_breaks
from watchtrail.operators.sketches import gained_and_lost, listing_sketches
from watchtrail.operators.survival import survival_curves
from watchtrail.plans.networks import networks


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_equal_union_find(spark):
    random.seed(3)
    links = [(random.randrange(900), random.randrange(900)) for _ in range(420)]
    links += [(7_000, i) for i in range(2_000, 2_300)] + [(5, 5), (None, 3), links[0]]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.id: row.component for row in found} == union_find(links) and len(found) == len(union_find(links))


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    star = components_module._large_star
    monkeypatch.setattr(components_module, "_large_star", lambda links: rounds.append(1) or star(links))
    places = random.Random(1).sample(range(10**6), 1001)
    found = components(spark.createDataFrame(list(zip(places, places[1:])), "a long, b long")).collect()
    assert {row.component for row in found} == {min(places)} and len(found) == 1001
    assert len(rounds) <= 20


def test_networks_share_addresses_and_aliases(spark):
    rows = [  # made up for the test
        (1, "1 Main St", "Town", None, None),
        (2, "1 Main St", "Town", None, None),
        (3, "1 Main St", "town", None, None),
        (2, None, None, None, "The Firm"),
        (-4, None, None, None, "The Firm"),
        (5, "-0- ", "Town", None, "-0- "),
        (6, "-0- ", "Town", None, ""),
        (7, None, None, None, "1 Main St"),
        (None, "1 Main St", "town", None, None),
    ]
    entities = spark.createDataFrame(rows + rows[:2], "Ent_num long, Address string, Locality string, Country string, Alt_name string")
    found = {tuple(row) for row in networks(entities).collect()}
    assert found == {(1, -4, 3), (2, -4, 3), (-4, -4, 3), (3, 3, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)}


def test_survival_of_a_hand_worked_case(spark):
    day = dt.date(2024, 1, 31)
    # A: lengths 1 (ended), 2 (ended), 2 (open), 3 (ended), 5 (open).  B: nothing has ended.
    spells = [("A", 1, day), ("A", 2, day), ("A", 2, None), ("A", 3, day), ("A", 5, None), ("B", 4, None)]
    curves = survival_curves(spark.createDataFrame(spells, "Country string, n_runs long, removal_date date")).orderBy("Country", "runs").collect()
    assert [tuple(row)[:5] for row in curves] == [("A", 1, 5, 1, 0), ("A", 2, 4, 1, 1), ("A", 3, 2, 1, 0), ("A", 5, 1, 0, 1), ("B", 4, 1, 0, 1)]
    assert [row.survival for row in curves] == pytest.approx([0.8, 0.6, 0.3, 0.3, 1.0])


def exhaustive_breaks(levels, least, share):
    def spread(part):
        return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))

    splits = []
    for breaks in range(len(levels) // least):
        for places in combinations(range(least, len(levels)), breaks):
            edges = [0, *places, len(levels)]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                splits.append((sum(spread(levels[a:b]) for a, b in zip(edges, edges[1:])) + breaks * share * spread(levels), breaks, places))
    return min(splits)[2] if splits else ()


def test_breaks_equal_exhaustive_search():
    random.seed(6)
    for _ in range(300):
        levels = [random.choice([0, 1, 2]) + random.choice([0, 4]) * (i > 5) for i in range(random.randrange(1, 13))]
        assert best_breaks(levels) == exhaustive_breaks(levels, 3, Fraction(1, 10)), levels
        assert best_breaks([x + 10**12 for x in levels]) == best_breaks(levels)


def test_breaks_of_each_country(spark):
    days = [dt.date(2024, month, 28) for month in range(1, 9)]
    panel = [("A", day, 2 if day.month < 5 else 9) for day in days] + [("B", day, 3) for day in days]
    random.shuffle(panel)
    found = level_breaks(spark.createDataFrame(panel, "Country string, Date date, levels long")).collect()
    assert [tuple(row) for row in found] == [("A", dt.date(2024, 5, 28), 2.0, 9.0)]


def test_sketches_within_their_error(spark):
    runs = F.array(*[F.lit(dt.date(2024, month, 28)) for month in (1, 2, 3)])
    # A: 0 to 59,999, then 3,000 to 62,999, then nobody.  B is listed in the last run only.
    members = spark.range(60_000).select("id", F.lit("A").alias("Country"), F.lit(1).alias("_run"))
    members = members.unionByName(spark.range(3_000, 63_000).select("id", F.lit("A").alias("Country"), F.lit(2).alias("_run")))
    members = members.unionByName(spark.range(7).select("id", F.lit("B").alias("Country"), F.lit(3).alias("_run"))).withColumnRenamed("id", "Ent_num")
    sketches = listing_sketches(members, runs)
    found = {(row.Country, row.from_run.month, row.to_run.month): (row.gained, row.lost) for row in gained_and_lost(sketches).collect()}
    exact = {("A", 1, 2): (3_000, 3_000, 63_000), ("A", 1, 3): (0, 60_000, 60_000), ("A", 2, 3): (0, 60_000, 60_000), ("B", 1, 3): (7, 0, 7), ("B", 2, 3): (7, 0, 7)}
    assert found.keys() == exact.keys()
    for key, (gained, lost, either) in exact.items():
        for estimate, count in zip(found[key], (gained, lost)):
            assert abs(estimate - count) <= max(2, 0.05 * (count * either) ** 0.5)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 260_000
