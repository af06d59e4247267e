"""Standing in for many scenarios by a few weighted ones.

A set of rate paths is covered by ``k`` of its own paths, so that the mean
distance from a path to the nearest chosen one is small.  The choice starts
from a sample of each set, then exchanges chosen paths for others as long as
that lowers the error over the whole set.  Each round measures every possible
exchange: blocks of paths meet blocks of candidates, and the sums over the
blocks say which exchange gains most.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Paths of a set that the first choice is made from, and most paths of a block.
SAMPLE, BLOCK = 500, 2048
#: Exchanges that lower the error by a smaller share are not worth a round.
LEAST_GAIN = 0.0005

Chosen = dict[str, tuple[np.ndarray, np.ndarray]]  # per set: ids in order, and their paths


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Root mean square difference of every path in ``a`` from every one in ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0) / a.shape[1])


def exchange_gains(paths: np.ndarray, chosen: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Change of the summed distance if a candidate (column) replaces a chosen path (row).

    The last row is the present sum, so that blocks of paths can be added up.
    """
    to_chosen = distances(paths, chosen)
    nearest, order = to_chosen.argmin(axis=1), np.sort(to_chosen, axis=1)
    now, without = order[:, :1], order[:, 1:2] if chosen.shape[0] > 1 else np.full((len(paths), 1), np.inf)
    new = distances(paths, candidates)
    closer = np.minimum(new - now, 0)
    total = closer.sum(axis=0)
    rows = []
    for k in range(len(chosen)):
        own = nearest == k
        rows.append(total - closer[own].sum(axis=0) + (np.minimum(new[own], without[own]) - now[own]).sum(axis=0))
    return np.array([*rows, np.full(len(candidates), now.sum())])


def first_choice(paths: np.ndarray, k: int) -> list[int]:
    """``k`` of some paths such that no single exchange lowers the error much."""
    chosen = [int(distances(paths, paths).sum(axis=1).argmin())]
    while len(chosen) < k:  # add the path that is farthest from all chosen ones
        far = distances(paths, paths[chosen]).min(axis=1)
        far[chosen] = -1
        chosen.append(int(far.argmax()))
    while True:
        gains = exchange_gains(paths, paths[chosen], paths)
        gains[:, chosen] = np.inf
        out, into = np.unravel_index(gains[:-1].argmin(), gains[:-1].shape)
        if not gains[out, into] < -LEAST_GAIN * exchange_gains(paths, paths[chosen], paths[:1])[-1, 0]:
            return chosen
        chosen[out] = int(into)


def _ordered(ids, paths) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids)
    return np.asarray(ids)[order], np.stack(list(paths))[order]


def started(paths: DataFrame, k: int) -> Chosen:
    """A first choice for each set, from at most SAMPLE of its paths."""
    nth = F.row_number().over(Window.partitionBy("set_name").orderBy(F.xxhash64("scenario_id"), "scenario_id"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[first_choice(np.stack(rows["path"]), min(k, len(rows)))]

    found = defaultdict(list)  # k paths of each set
    sample = paths.withColumn("nth", nth).where(F.col("nth") <= SAMPLE).drop("nth")
    for r in sample.groupBy("set_name").applyInPandas(choose, sample.schema).collect():
        found[r["set_name"]].append((r["scenario_id"], np.array(r["path"])))
    return {name: _ordered(*zip(*rows, strict=True)) for name, rows in found.items()}


def best_exchanges(paths: DataFrame, chosen: Chosen) -> list:
    """Per set the exchange that gains most: place in the choice, new id and path, gain, present sum."""
    sizes = paths.groupBy("set_name").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (paths.join(F.broadcast(sizes), "set_name")  # a row for each set
             .withColumn("own", F.pmod(F.xxhash64("scenario_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Renamed to themselves too, because a cogroup loses columns that both sides have from one table.
    sides = [dealt.select(F.col("set_name").alias("set_name"), F.col(a).alias("a"), F.col(b).alias("b"), F.col("scenario_id").alias("id"),
                          F.col("path").alias("path")) for a, b in (("own", "other"), ("other", "own"))]

    def measure(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        names, ids, places, gains, totals = [], [], [], [], []
        if rows.num_rows and candidates.num_rows:
            name = rows["set_name"][0].as_py()
            new = ~np.isin(candidates["id"].to_numpy(), chosen[name][0])
            if new.any():
                *each, total = exchange_gains(np.array(rows["path"].to_pylist()), chosen[name][1],
                                              np.array(candidates["path"].to_pylist())[new])
                names, gains = [name] * (len(total) * len(each)), np.concatenate(each)
                ids, totals = (np.tile(x, len(each)) for x in (candidates["id"].to_numpy()[new], total))
                places = np.repeat(np.arange(len(each)), len(total))
        return pa.table([pa.array(names, pa.string()), pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                         pa.array(gains, pa.float64()), pa.array(totals, pa.float64())],
                        ["set_name", "id", "place", "gain", "total"])

    cells = ["set_name", "a", "b"]
    best = (sides[0].groupBy(*cells).cogroup(sides[1].groupBy(*cells))
            .applyInArrow(measure, "set_name string, id long, place int, gain double, total double")
            .groupBy("set_name", "id", "place").agg(F.sum("gain").alias("gain"), F.sum("total").alias("total"))
            .groupBy("set_name").agg(F.min(F.struct("gain", "id", "place", "total")).alias("best"))
            .select("set_name", "best.*"))
    return (best.join(paths, (best["set_name"] == paths["set_name"]) & (best["id"] == paths["scenario_id"]))
            .select(best["set_name"], "place", "id", "path", "gain", "total").collect())


def reduced_sets(paths: DataFrame, k: int) -> Chosen:
    """``k`` paths of each set (set_name, scenario_id, path) that no exchange improves much.

    The driver holds the chosen paths only.
    """
    chosen, open_sets = started(paths, k), paths
    while True:
        better = [r for r in best_exchanges(open_sets, chosen) if r["gain"] < -LEAST_GAIN * r["total"]]
        if not better:
            return chosen
        for r in better:
            ids, now = (x.copy() for x in chosen[r["set_name"]])
            ids[r["place"]], now[r["place"]] = r["id"], r["path"]
            chosen[r["set_name"]] = _ordered(ids, now)
        open_sets = paths.where(F.col("set_name").isin([r["set_name"] for r in better]))


def represented(paths: DataFrame, chosen: Chosen) -> DataFrame:
    """Each path with the chosen one that stands for it and their distance.

    A chosen path stands for itself, the nearest one for any other; ties go to
    the lowest scenario_id.
    """
    def nearest(batches):
        for rows in batches:
            found = []
            for name, own, path in zip(rows["set_name"], rows["scenario_id"], rows["path"], strict=True):
                ids, others = chosen[name]
                far = np.where(ids == own, -1, np.sqrt(((others - path) ** 2).mean(axis=1)))
                found.append((name, own, ids[far.argmin()], max(0.0, far.min())))
            yield pd.DataFrame(found, columns=["set_name", "scenario_id", "chosen_id", "distance"])

    return paths.mapInPandas(nearest, "set_name string, scenario_id long, chosen_id long, distance double")
