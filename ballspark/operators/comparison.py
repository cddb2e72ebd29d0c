"""Center sets compared with the best possible one, and with each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.functions.columns import array_literal
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.limits import Limits
from ballspark.operators.centers import collect_center_sets, nearest_per_set
from ballspark.operators.evaluation import (
    farthest_per_set,
    kcenter_objective,
    count_centers_per_set,
)
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.points import get_dimension
from ballspark.operators.traversal import farthest_first

# A set's last outlier, as its distance and point id. This one leaves out nobody.
NO_OUTLIERS_CUTOFF = (np.inf, -(2**63))


def optimality_gaps(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """For every set of ``k`` centers, its ``objective`` against a ``lower_bound`` that no k centers can beat.

    The proof is k+z+1 ``witnesses``, listed by id. At most z of them are outliers, so two share a center, which is
    at least half their distance from one of them. They are the start of one farthest-first traversal for all sets,
    whose least distance is at least half of what any witnesses have. ``gap`` is the objective over the bound.
    With fewer locations there are no witnesses, the bound is 0 and the gap is null.
    """
    require_integer("z", z, 0)
    needed = (
        (count_centers_per_set(centers).agg(F.max("n_centers")).first()[0] or 0) + z + 1
    )
    if needed > (bound := Limits.of(points, get_dimension(points)).broadcast_rows):
        raise ValueError(f"at most {bound} witnesses can be listed, not {needed}")
    picks = sorted(farthest_first(points, needed).collect())
    ids = array_literal([pick.point_id for pick in picks], "long")
    # Gaps only shrink along a traversal, so that of the last witness is the least distance among them all.
    gaps = array_literal([pick.gap for pick in picks], "double")
    count = F.col("n_centers") + z + 1
    lower_bound = F.coalesce(F.get(gaps, count - 1) / 2, F.lit(0.0))
    return kcenter_objective(points, centers, z).select(
        "set_name",
        F.col("n_centers").alias("k"),
        "objective",
        F.sort_array(
            F.slice(ids, 1, F.when(count <= len(picks), count).otherwise(0))
        ).alias("witnesses"),
        lower_bound.alias("lower_bound"),
        F.when(
            lower_bound > 0, F.greatest(F.col("objective") / lower_bound, F.lit(1.0))
        ).alias("gap"),
    )


def clustering_agreement(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """For every two center sets, ``set_a`` before ``set_b`` by name, how far their clusterings are the same.

    ``shared_outliers`` counts the points among the z farthest under both sets, and ``n_points`` those under neither.
    ``agreement`` is the adjusted Rand index of the latter: 1 if the sets group them alike, whatever their ranks or
    if there is nothing to group, and about 0 for unrelated clusterings.

    Pairs of points are never listed. One scan finds the outliers, and one counts the points of each combination
    of centers.
    """
    require_integer("z", z, 0)
    bound = Limits.of(points).broadcast_rows
    names = sorted(
        name for (name,) in centers.select("set_name").distinct().take(bound + 2)
    )
    if len(names) * (len(names) - 1) // 2 > bound:
        raise ValueError(f"at most {bound} pairs of center sets can be compared")
    last_outliers = dict.fromkeys(names, NO_OUTLIERS_CUTOFF)
    if z:
        last = F.max_by(F.struct("distance", "point_id"), "rank")
        last_outliers.update(
            farthest_per_set(points, centers, z).groupBy("set_name").agg(last).collect()
        )
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pairs = create_local_table(
        points.sparkSession, pairs, "a int, b int, set_a string, set_b string"
    )
    scored = pairs.join(
        _rand_indexes(_label_counts(points, centers, last_outliers)), ["a", "b"], "left"
    )
    return scored.drop("a", "b").fillna(
        {"shared_outliers": 0, "n_points": 0, "agreement": 1.0}
    )


def _is_outlier(distance, point_id, last: tuple):
    """Whether a point is the ``last`` outlier or comes before it; for arrays and for columns."""
    return (distance > last[0]) | ((distance == last[0]) & (point_id <= last[1]))


def _label_counts(
    points: DataFrame, centers: DataFrame, last_outliers: dict[str, tuple]
) -> DataFrame:
    """The ``count`` of the points with each array of ``labels``: their center under every set, null as an outlier."""
    sets = collect_center_sets(centers)
    if not sets:
        rows = [(name, *last) for name, last in last_outliers.items()]
        cutoffs = create_local_table(
            points.sparkSession,
            rows,
            "set_name string, last_distance double, last_id long",
        )
        found = nearest_per_set(points, centers, ["point_id"]).join(
            F.broadcast(cutoffs), "set_name"
        )
        is_outlier = _is_outlier(
            found.distance, found.point_id, (found.last_distance, found.last_id)
        )
        label = F.struct(
            "set_name", F.when(~is_outlier, found.center_rank).alias("label")
        )
        labelled = found.groupBy("point_id").agg(
            F.sort_array(F.collect_list(label))["label"].alias("labels")
        )
        return labelled.groupBy("labels").count()
    searches = {
        f"set{at}": (sets[name].finder(), tuple(last))
        for at, (name, last) in enumerate(last_outliers.items())
    }

    def count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            axes = to_axes(block["coords"])
            ids = block["point_id"].to_numpy()
            labels = {}
            for column, (find, last) in searches.items():
                position, squares = find(axes)
                labels[column] = pa.array(
                    position, mask=_is_outlier(np.sqrt(squares), ids, last)
                )
            alike = pa.table(labels).group_by(list(labels), use_threads=False)
            yield from alike.aggregate([([], "count_all")]).to_batches()

    schema = ", ".join(f"{column} long" for column in [*searches, "count_all"])
    counted = points.select("point_id", "coords").mapInArrow(count_labels, schema)
    return counted.groupBy(F.array(*searches).alias("labels")).agg(
        F.sum("count_all").alias("count")
    )


def _rand_indexes(label_counts: DataFrame) -> DataFrame:
    """The figures of every two places ``a`` and ``b`` in the labels, from their contingency table and its margins."""
    first = label_counts.select("*", F.posexplode("labels").alias("a", "in_a"))
    both = first.select("*", F.posexplode("labels").alias("b", "in_b")).filter("a < b")
    members = F.sum(
        F.expr("if(in_a IS NOT NULL AND in_b IS NOT NULL, count, 0)")
    ).alias("members")
    outliers = F.sum(F.expr("if(in_a IS NULL AND in_b IS NULL, count, 0)")).alias(
        "outliers"
    )
    margins = [["a", "b", *kept] for kept in (["in_a", "in_b"], ["in_a"], ["in_b"], [])]
    table = both.groupingSets(margins, *margins[0]).agg(
        F.grouping_id().alias("margin"), members, outliers
    )

    # Pairs outgrow a long. They are counted and subtracted as decimals, so that nothing cancels once they are doubles.
    size = F.col("members").cast("decimal(17, 0)")
    in_both, in_a, in_b, in_all = (
        F.sum(F.when(table.margin == at, size * (size - 1)))
        for at in range(len(margins))
    )

    def product(x: Column, y: Column) -> Column:
        return x.cast("double") * y.cast("double")

    above_chance = product(in_both, in_all - in_a - in_b + in_both) - product(
        in_a - in_both, in_b - in_both
    )
    agreement = F.try_divide(
        2 * above_chance, product(in_a, in_all - in_b) + product(in_b, in_all - in_a)
    )
    totals = F.max("outliers").alias("shared_outliers"), F.max("members").alias(
        "n_points"
    )
    return table.groupBy("a", "b").agg(*totals, agreement.alias("agreement"))
