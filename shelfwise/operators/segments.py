"""Groups of vendors that resemble each other by their figures alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.functions.columns import as_double
from shelfwise.functions.frames import with_scalars
from shelfwise.operators.classification import FEATURES, VENDOR_KEY

#: Squared distances, in standard deviations, under which two vendors count as equal.
SAME = 1e-18


def standardised(vendors: DataFrame, measures: list[str] = FEATURES) -> DataFrame:
    """``vendors`` with ``_point``: each measure less its mean, over its standard
    deviation.  A measure that is the same for all vendors counts 0."""
    figures = vendors.agg(*[f(as_double(m)).alias(f"_{name}_{m}") for m in measures
                            for name, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))])
    point = [F.when(F.col(f"_low_{m}") < F.col(f"_high_{m}"),
                    (as_double(m) - F.col(f"_mean_{m}")) / F.col(f"_deviation_{m}")).otherwise(0.0) for m in measures]
    return with_scalars(vendors, figures).select(*vendors.columns, F.array(*point).alias("_point"))


def _nearest(centres: np.ndarray) -> Column:
    """The squared distance and number of the centre nearest to ``_point``."""
    return F.array_min(F.array(*[
        F.struct(sum((F.col("_point")[i] - F.lit(float(x))) ** 2 for i, x in enumerate(centre)).alias("distance"),
                 F.lit(n).alias("segment")) for n, centre in enumerate(centres, 1)]))


def _settled(points: DataFrame, centres: np.ndarray, segments: int) -> tuple[float, np.ndarray]:
    """Move ``centres`` to the means of the vendors nearest to them until they
    stay; also the sum of squared distances.  While segments are missing, the
    vendor farthest from its centre starts a new one.  Only the centres leave
    the cluster; neither step ever raises the sum, so this ends."""
    while True:
        near = points.select("_point", _nearest(centres).alias("_near"))
        found = near.groupBy("_near.segment").agg(
            F.array(*[F.avg(F.col("_point")[i]) for i in range(centres.shape[1])]).alias("mean"),
            F.sum("_near.distance").alias("spread"),
            F.max(F.struct("_near.distance", "_point")).alias("farthest")).sort("segment").collect()
        means = [r["mean"] for r in found]
        farthest = max(r["farthest"] for r in found)
        if len(means) < segments and farthest["distance"] > SAME:
            means.append(farthest["_point"])
        moved = np.array(means)
        if moved.shape == centres.shape and np.allclose(moved, centres, rtol=0, atol=1e-12):
            return sum(r["spread"] for r in found), moved
        centres = moved


def vendor_segments(labelled: DataFrame, segments: int = 3) -> DataFrame:
    """Number the vendors' segments from 1, by their margin, sales, purchases and turnover.

    Every vendor is in the segment whose mean is nearest (k-means).  The search
    starts once from the mean of all vendors and once from the rule labels
    (``VendorCategory``) and keeps the tighter grouping, so the segments are never
    looser than the labels.  There are fewer than ``segments`` only if fewer
    vendors differ.
    """
    points = checkpointed(standardised(labelled))
    by_label = points.groupBy("VendorCategory").agg(F.array(*[F.avg(F.col("_point")[i]) for i in range(len(FEATURES))]).alias("mean"))
    labels = np.array([r["mean"] for r in by_label.sort("VendorCategory").limit(segments).collect()])
    columns = [*VENDOR_KEY, *FEATURES]
    if not len(labels):
        return points.select(*columns, F.lit(1).alias("segment"))
    starts = (labels, np.zeros((1, len(FEATURES))))
    _, centres = min((_settled(points, start, segments) for start in starts), key=lambda found: found[0])
    return points.select(*columns, _nearest(centres)["segment"].alias("segment"))
