"""Operating patterns of batteries: groups against every possible grouping."""

import os
import random
from itertools import product

import numpy as np
import pytest

from compare import data_root
from wattlake.operators import quality, registry
from wattlake.operators.patterns import similar_rows
from wattlake.plans import jobs


def _spread(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def _check(rows, k):
    """Centres are means, nobody is nearer another centre, equal features share a cluster and none is empty."""
    points, groups = np.array([r["features"] for r in rows]), np.array([r["cluster"] for r in rows])
    distinct = {tuple(p) for p in points.tolist()}
    assert set(groups.tolist()) == set(range(min(k, len(distinct))))
    assert len({(tuple(p), g) for p, g in zip(points.tolist(), groups.tolist())}) == len(distinct)
    centres = np.array([points[groups == g].mean(axis=0) for g in range(groups.max() + 1)])
    apart = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = apart[np.arange(len(points)), groups]
    assert np.allclose(own, [r["distance"] for r in rows]) and (own <= 1.01 * apart.min(axis=1) + 1e-9).all()
    return points, groups


@pytest.mark.parametrize("seed", range(2))
def test_groups_are_as_tight_as_can_be(spark, seed):
    rng = random.Random(seed)
    rows = [(f"B{i}", [rng.random(), rng.random()]) for i in range(8)]
    rows.append(("B8", rows[0][1]))
    points, groups = _check(similar_rows(spark.createDataFrame(rows, "name string, features array<double>"), k=3).collect(), 3)
    least = min(_spread(points, np.array(g)) for g in product(range(3), repeat=len(points)))
    assert _spread(points, groups) <= 1.2 * least + 1e-9


def test_few_distinct_rows_and_none(spark):
    table = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [0.0, 1.0]), ("c", [2.0, 1.0])], "name string, features array<double>")
    _check(similar_rows(table).collect(), 4)
    assert similar_rows(table.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_patterns(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = jobs.operating_clusters(spark, root).collect()
    _check(rows, 4)
    profile = {(r["resource_name"], r["pattern"]): r["share_of_power"] for r in jobs.operating_profile(spark, root).collect()}
    assert len(profile) == 29 * len(rows)
    assert all(np.isclose(r["features"][7], profile[r["resource_name"], "hour 07"]) for r in rows)


def test_unregistered_storage(spark):
    # Made up: B1 is registered, B2 is not and carries a trailing space once.
    runs = spark.createDataFrame([("B1", 1, 5.0), ("B2", 2, 5.0), ("B2 ", 3, 7.0)], "resource_name string, sced_timestamp int, hsl double")
    master = spark.createDataFrame([("B1",)], "resource_name string")
    found = quality.unregistered_storage(registry.registered_rows(runs, master, invert=True)).collect()
    assert list(map(tuple, found)) == [("B2", 2, 2, 3, 7.0)]
