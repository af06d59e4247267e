"""Fitting the refinancing S-curve to observed speeds.

The model is cpr = floor + (ceiling - floor) * L(incentive) with the logistic
L of midpoint and steepness; the loss is the weighted mean squared error
sum(w * (cpr - y)^2) / sum(w).  For fixed (midpoint, steepness) the model is
linear in (floor, ceiling - floor), so those two come from a 2 x 2 weighted
least-squares system under the box constraints.  The search therefore runs
over (midpoint, steepness) only: each round evaluates a grid of candidates in
one distributed aggregation that returns a few sums per candidate, then
zooms in around the best one.

Training rows are first collapsed to one row per distinct incentive with
sum(w), sum(w*y) and sum(w*y*y), which is exact for the loss and small
(incentives take few distinct values: coupon grid x market months).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.speeds import logistic


def collapse(train: DataFrame, x: str = "incentive", y: str = "y", w: str = "w") -> DataFrame:
    """Sufficient statistics per distinct incentive."""
    return (train.groupBy(F.col(x).alias("x"))
            .agg(F.sum(w).alias("sw"), F.sum(F.col(w) * F.col(y)).alias("swy"),
                 F.sum(F.col(w) * F.col(y) * F.col(y)).alias("swyy"), F.count("*").alias("n")))


def _grid_sums(stats: DataFrame, mids: list[float], ks: list[float]) -> list[tuple]:
    """Per candidate (midpoint, steepness), in order: sum(w L), sum(w L^2), sum(w y L).

    Both axes are laid out against the collapsed statistics, then summed per
    candidate: one job returning a few numbers per candidate, whatever the
    number of training rows.
    """
    rows = (stats.select("sw", "swy", "x", F.posexplode(F.array(*map(F.lit, mids))).alias("i", "mid"))
            .select("*", F.posexplode(F.array(*map(F.lit, ks))).alias("j", "k"))
            .withColumn("_l", logistic("x", F.col("mid"), F.col("k"))))
    sums = rows.groupBy("i", "j").agg(F.sum(F.expr("sw * _l")), F.sum(F.expr("sw * _l * _l")), F.sum(F.expr("swy * _l")))
    by_place = {(r[0], r[1]): tuple(r)[2:] for r in sums.collect()}
    return [by_place[place] for place in itertools.product(range(len(mids)), range(len(ks)))]


def _best_linear(sw, swy, swyy, sl, sll, syl):
    """Minimize sum w (a + b L - y)^2 with 0 <= a, b >= 0, a + b <= 1.

    Returns (loss_sum, a, b).  The objective is convex, so the optimum is the
    unconstrained one when feasible, else the best point on an edge.
    """
    def obj(a, b):
        return (a * a * sw + 2 * a * b * sl + b * b * sll - 2 * a * swy - 2 * b * syl + swyy)

    cands = []
    det = sw * sll - sl * sl
    if det > 1e-18 * max(sw * sll, 1e-300):
        a = (swy * sll - sl * syl) / det
        b = (sw * syl - sl * swy) / det
        cands.append((a, b))
    # Edges: b = 0; a = 0; a + b = 1.
    if sw > 0:
        cands.append((swy / sw, 0.0))
    if sll > 0:
        cands.append((0.0, syl / sll))
    # a + b = 1: a = 1 - b, minimize over b.
    d = sw - 2 * sl + sll
    if d > 0:
        b = (sw - swy - sl + syl) / d
        cands.append((1.0 - b, b))
    cands += [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]
    best = None
    for a, b in cands:
        a = min(max(a, 0.0), 1.0)
        b = min(max(b, 0.0), 1.0 - a)
        v = obj(a, b)
        if best is None or v < best[0]:
            best = (v, a, b)
    return best


def fit_scurve(stats: DataFrame, finer: int = 6, most_rounds: int = 16) -> dict:
    """Fit (floor, ceiling, midpoint, steepness) by a grid search that moves and zooms.

    The first grid spans the incentives.  While the best point lies on an edge
    the grid moves there at the same width, else it becomes finer around it;
    steepness is searched on a logarithmic scale.  Without training rows all
    parameters are 0.
    """
    sw, swy, swyy, low, high = stats.agg(F.sum("sw"), F.sum("swy"), F.sum("swyy"), F.min("x"), F.max("x")).first()
    if not sw:
        return dict.fromkeys(["scurve_floor", "scurve_ceiling", "scurve_midpoint", "scurve_steepness"], 0.0)
    width = max(high - low, 1e-6)
    center, step = [(low + high) / 2, math.log(30 / width)], [width / 16, 0.5]
    half, best, zoomed = 12, (swyy + 1, 0.0, 0.0, 0.0, 0.0), 0
    for _ in range(most_rounds):
        offsets = range(-half, half + 1)
        mids = [center[0] + i * step[0] for i in offsets]
        ks = [math.exp(min(center[1] + j * step[1], 50)) for j in offsets]
        found = [(*_best_linear(sw, swy, swyy, *sums), mid, k)
                 for (mid, k), sums in zip(itertools.product(mids, ks), _grid_sums(stats, mids, ks), strict=True)]
        nearest = min(found)
        best = min(best, nearest)
        at = [a - half for a in divmod(found.index(nearest), 2 * half + 1)]
        center = [c + a * s for c, a, s in zip(center, at, step, strict=True)]
        if half not in map(abs, at):
            zoomed += 1
            half, step = 5, [s / 3 for s in step]
        if zoomed == finer:
            break
    _, a, b, mid, k = best
    return {"scurve_floor": a, "scurve_ceiling": a + b, "scurve_midpoint": mid, "scurve_steepness": k}


def scurve_loss(stats: DataFrame, params: dict) -> DataFrame:
    """Weighted loss of given parameters over all training rows, and their number.

    The collapsed statistics hold all that the loss needs.
    """
    cpr = F.lit(params["scurve_floor"]) + (
        F.lit(params["scurve_ceiling"]) - F.lit(params["scurve_floor"])) * logistic(
        F.col("x"), params["scurve_midpoint"], params["scurve_steepness"])
    errors = F.col("sw") * cpr * cpr - 2 * cpr * F.col("swy") + F.col("swyy")
    return stats.agg((F.sum(errors) / F.sum("sw")).alias("loss"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"))
