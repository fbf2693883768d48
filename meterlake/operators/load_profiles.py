"""Groups of meters whose days have a similar shape."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.weather import DEFAULT_TZ

HOURS = range(24)
SHAPES = 10_000                 # different profiles among which the first centres are sought
STARTS = 24                     # searches for them, of which the best counts


def daily_profiles(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per meter, the share of its consumption in each local hour of the day, as ``profile``.

    Rows without consumption above zero are left out, and repeated readings count once.
    Shares are rounded to 12 digits, so that meters which differ only in scale are equal.
    """
    used = readings.where("consumption > 0 AND consumption < double('infinity')").select(
        "meter_id", "datetime", "consumption").distinct()
    hour = F.hour(F.from_utc_timestamp("datetime", tz))
    sums = [F.sum(F.when(F.col("hour") == h, F.col("consumption")).otherwise(0.0)) for h in HOURS]
    by_meter = used.select("meter_id", "consumption", hour.alias("hour")).groupBy("meter_id").agg(
        F.array(*sums).alias("used"), F.sum("consumption").alias("total"))
    return by_meter.select("meter_id", F.transform("used", lambda u: F.round(u / F.col("total"), 12)).alias("profile"))


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def first_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The best of STARTS searches for ``k`` centres among more than ``k`` different
    points, each begun from points that lie far apart."""
    rng, best, least = np.random.default_rng(0), None, np.inf
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            odds = weights * _squared(points, centres).min(axis=1)
            centres = np.append(centres, points[[rng.choice(len(points), p=odds / odds.sum())]], axis=0)
        cost = np.inf
        while True:
            squared = _squared(points, centres)
            own, now = squared.argmin(axis=1), (squared.min(axis=1) * weights).sum()
            if now >= cost:
                break
            cost = now
            for g in np.unique(own):
                centres[g] = np.average(points[own == g], axis=0, weights=weights[own == g])
        if cost < least:
            best, least = centres, cost
    return best


def _distance(centre: Column) -> Column:
    """Squared distance of ``profile`` to a centre."""
    return F.aggregate(F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def _nearest(centres: np.ndarray) -> Column:
    """The squared distance to the nearest centre, and its number."""
    return F.array_min(F.array(*[
        F.struct(_distance(F.lit(c.tolist())).alias("squared"), F.lit(g).alias("group_id")) for g, c in enumerate(centres)]))


def group_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """``meter_id, group_id, distance``: meters in ``k`` groups around their mean profiles,
    or in one group per profile if there are no more than ``k`` different ones.

    A bounded number of different profiles gives the first centres.  Then all meters are
    assigned to the nearest centre, and centres move to their meters' mean, until they
    stay; a centre left without meters moves to the profile furthest from its own.
    """
    profiles = profiles.checkpoint()
    shapes = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("meters")).orderBy(
        F.xxhash64("profile"), "profile").limit(max(SHAPES, k + 1)).collect()
    if not shapes:
        return profiles.select("meter_id", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    means = np.array([s.profile for s in shapes])
    if len(shapes) > k:
        means = first_centres(means, np.array([s.meters for s in shapes], dtype=float), k)
    centres = np.full_like(means, np.inf)
    while np.abs(means - centres).max() > 1e-9:
        centres = means.copy()
        groups = profiles.select("profile", _nearest(centres).alias("near")).groupBy("near.group_id").agg(
            F.array(*[F.avg(F.col("profile")[h]) for h in HOURS]).alias("mean"),
            F.max(F.struct("near.squared", "profile")).alias("furthest")).collect()
        for g in groups:
            means[g.group_id] = g.mean
        furthest = sorted((g.furthest for g in groups), reverse=True)
        for g, far in zip(sorted(set(range(len(means))) - {g.group_id for g in groups}), furthest):
            means[g] = far.profile
    # Groups are those whose means were taken, so that each distance is to the group's own mean.
    own = F.element_at(F.lit(means.tolist()), F.col("group_id") + 1)
    return profiles.select("meter_id", "profile", _nearest(centres)["group_id"].alias("group_id")).select(
        "meter_id", "group_id", F.sqrt(_distance(own)).alias("distance"))
