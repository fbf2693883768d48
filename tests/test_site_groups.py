"""Borrowed weather and groups of load profiles, against plain computations.
All sites, documents and readings are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from meterlake.operators import load_profiles, site_weather

from .rows import ts
from .test_report_rules import wide_rows
from .test_site_analysis import docs_df, weather_doc

HOUR = int(ts("2024-01-05 00:00:00").timestamp())


def great_circle(a, b):
    (la, lo), (lb, mo) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def places(spark, at):
    return spark.createDataFrame([(s, *p) for s, p in at.items()], "site string, latitude double, longitude double")


def test_weather_comes_from_the_nearest_site_that_has_the_hour(spark):
    rng = random.Random(5)
    at = {f"S{i}": (rng.gauss(51, 0.3), rng.gauss(4, 0.3)) for i in range(40)}
    at |= {"FAR": (-40.0, 179.9), "FARTHER": (-40.0, -179.9), "POLE": (90.0, 12.0)}
    has = {s: [h for h in range(6) if rng.random() < 0.1 + 0.1 * h] for s in at}
    has["S0"], has["FAR"] = [0, 1, 2, 3, 4, 5, 6], []
    docs = [(i, f"x_y_{s}-20240105", weather_doc({HOUR + 3600 * h + 60: 32.0 + i for h in hours}))
            for i, (s, hours) in enumerate(has.items())]
    docs.append((99, "x_y_NOWHERE-20240105", weather_doc({HOUR + 36_000: 32.0})))
    got = site_weather.fill_from_nearest(docs_df(spark, docs), places(spark, at)).collect()
    assert len(got) == len({(r.site, r.hour) for r in got}) == 7 * len(at)
    number = {s: i for i, s in enumerate(has)}
    for r in got:
        hour = (int(r.hour.timestamp()) - HOUR) // 3600
        want = min((great_circle(at[r.site], at[s]) if s != r.site else 0.0, s) for s in at if hour in has[s])
        assert (r.source_site, r.doc_id) == (want[1], number[want[1]])
        assert r.distance_km == pytest.approx(want[0], abs=1e-3)


def test_equally_near_sites_lend_by_name_and_unlocated_ones_do_not(spark):
    at = {"A": (51.0, 4.0), "C": (51.0, 4.01), "B": (51.0, 4.010001), "N": (None, 4.0), "X": (float("nan"), 4.0)}
    docs = docs_df(spark, [(i, f"x_y_{s}-20240105", weather_doc({HOUR: 32.0})) for i, s in enumerate("CBNX")])
    sites = places(spark, at)
    got = site_weather.fill_from_nearest(docs, sites.union(sites)).collect()
    assert sorted((r.site, r.source_site) for r in got) == [("A", "B"), ("B", "B"), ("C", "C")]
    assert site_weather.fill_from_nearest(docs, sites.where("site = 'A'")).count() == 0
    assert site_weather.fill_from_nearest(docs, sites.limit(0)).count() == 0


def test_a_site_without_weather_looks_for_lenders_once_a_day(spark, monkeypatch):
    at = {f"S{i}": (51.0, 4.0 + i / 100) for i in range(10)}
    docs = docs_df(spark, [(0, "x_y_S0-20240105", weather_doc({HOUR + 3600 * h: 32.0 + h for h in range(24)}))])
    searches, search = [], site_weather._nearest_within

    def counted(wanted, *rest):
        searches.append(wanted.count())
        return search(wanted, *rest)

    monkeypatch.setattr(site_weather, "_nearest_within", counted)
    got = site_weather.fill_from_nearest(docs, places(spark, at)).collect()
    assert len(got) == 240 and {r.source_site for r in got} == {"S0"}
    assert searches and max(searches) <= 9


def readings_of(spark, days):
    """A reading per hour in which a meter used something, times in winter (UTC + 1)."""
    return wide_rows(spark, [(f"2024-01-05 {h:02d}:30:00", float(c), m, "1", "heat", "kwh", None)
                             for m, day in days.items() for h, c in day.items()])


def test_profiles_ignore_scale_repeats_and_rows_without_use(spark):
    days = {"A": {0: 1, 1: 2, 23: 1}, "B": {0: 0.1, 1: 0.2, 23: 0.1}, "C": {5: -1, 6: 0}, "D": {7: float("nan"), 8: 3}}
    readings = readings_of(spark, days)
    got = {r.meter_id: r.profile for r in load_profiles.daily_profiles(readings.union(readings)).collect()}
    assert got.keys() == {"A", "B", "D"} and got["A"] == got["B"]
    assert {h: v for h, v in enumerate(got["A"]) if v} == {0: 0.25, 1: 0.25, 2: 0.5}
    assert got["D"][9] == 1.0


def plain_cost(points, k, rng):
    """Random profiles as centres, moved to their points' mean until nothing changes."""
    centres, before = points[rng.choice(len(points), k, replace=False)], None
    while True:
        squared = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = squared.argmin(axis=1)
        if before is not None and (own == before).all():
            return squared.min(axis=1).sum()
        before = own
        centres = np.array([points[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(k)])


@pytest.mark.parametrize("shapes", [10_000, 8])
def test_groups_are_as_tight_as_repeated_plain_runs(spark, monkeypatch, shapes):
    monkeypatch.setattr(load_profiles, "SHAPES", shapes)
    rng = np.random.default_rng(3)
    kinds = rng.dirichlet(np.ones(24) / 2, 5)
    points = np.array([rng.dirichlet(200 * kinds[i % 5] + 0.1) for i in range(150)])
    profiles = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(points)], "meter_id string, profile array<double>")
    got = sorted(load_profiles.group_profiles(profiles, 5).collect(), key=lambda r: int(r.meter_id))
    own = np.array([r.group_id for r in got])
    assert set(own) == set(range(5))
    squared = ((points[:, None] - np.array([points[own == g].mean(axis=0) for g in range(5)])) ** 2).sum(axis=2)
    mine = squared[np.arange(len(points)), own]
    assert np.sqrt(mine) == pytest.approx([r.distance for r in got])
    assert (mine <= 1.01 * squared.min(axis=1)).all()
    if shapes > len(points):
        assert mine.sum() <= 1.2 * min(plain_cost(points, 5, rng) for _ in range(20))


def test_few_different_profiles_each_get_a_group(spark):
    readings = readings_of(spark, {"A": {0: 1}, "B": {0: 7}, "C": {3: 1, 4: 1}, "D": {3: 0.3, 4: 0.3}})
    profiles = load_profiles.daily_profiles(readings)
    got = {r.meter_id: r for r in load_profiles.group_profiles(profiles, 4).collect()}
    assert got["A"].group_id == got["B"].group_id != got["C"].group_id == got["D"].group_id
    assert {r.group_id for r in got.values()} == {0, 1} and all(r.distance < 1e-9 for r in got.values())
    assert load_profiles.group_profiles(profiles.limit(0), 4).count() == 0
