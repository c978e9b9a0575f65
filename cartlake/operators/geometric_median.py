"""Weighted geometric median, the point that minimizes mean distance, for each group of 2D points.

Each iteration is one join and one aggregation over the points, and evaluates several candidates per group:
Weiszfeld steps of increasing size, Newton steps and the nearest data point. The slope at a candidate also
gives a lower bound on the optimum, so a group converges once it is provably within tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from cartlake.operators.joins import null_safe_lookup
from cartlake.scratch import materialize, materialize_with_metrics, temporary_folder

_WEISZFELD_STEP_SIZES = (1, 2, 4, 8, 16, 64, 256, 1024)
_NEWTON_STEP_SIZES = (1, 0.5, 0.125)
_MAX_ITERATIONS = 200

# Distances below this are treated as 0, so that floating-point noise doesn't contribute to the gradient.
_EPSILON = 1e-11


def geometric_medians(
    points: DataFrame, group_col: str, tolerance: float = 0.001
) -> DataFrame:
    """Compute the geometric median (hub) of each group, including the null group.

    ``points`` must have a string ``group_col``, ``x``, ``y`` and ``weight``. Returns each group's ``total_weight``,
    ``hub_x``, ``hub_y`` and ``mean_distance``, which is within the relative ``tolerance`` of the optimum.
    """
    with temporary_folder(points.sparkSession) as folder:
        points = materialize(points, folder)
        centroid = _point_sql(
            "sum(weight * x) / sum(weight)", "sum(weight * y) / sum(weight)"
        )
        active_groups = points.groupBy(group_col).agg(
            expr(f"array({centroid}) AS candidates"), expr("0D AS bound")
        )
        has_converged = f"mean_distance <= {1 + tolerance} * bound + {_EPSILON}"
        hubs = _best_candidates(points, active_groups, group_col)
        for _ in range(_MAX_ITERATIONS):
            hubs, unconverged = materialize_with_metrics(
                hubs, folder, groups=f"count_if(NOT ({has_converged}))"
            )
            if not unconverged.groups:
                return materialize(hubs.drop("candidates", "bound"))
            hubs = hubs.where(has_converged).unionByName(
                _best_candidates(
                    points, hubs.where(f"NOT ({has_converged})"), group_col
                )
            )
    raise RuntimeError(
        f"Some hubs are not within {tolerance} of the best after {_MAX_ITERATIONS} passes"
    )


def _point_sql(x: str, y: str) -> str:
    return f"struct({x} AS hub_x, {y} AS hub_y)"


def _best_candidates(
    points: DataFrame, active_groups: DataFrame, group_col: str
) -> DataFrame:
    """Return each active group's best candidate, its next candidates and a lower ``bound`` on mean distance.

    Mean distance is convex, and a candidate's distance to the optimum is at most the sum of their mean
    distances. With slope s, the optimal mean distance is thus at least (1 - s) / (1 + s) times the candidate's.
    """
    joined = null_safe_lookup(
        points,
        active_groups.select(group_col, "candidates", "bound"),
        group_col,
        spread_by="x",
    )
    evaluated = _evaluate_candidates(
        joined.select(group_col, "bound", "x", "y", "weight", inline("candidates")),
        group_col,
    )
    result_sql = f"struct(total_weight, hub_x, hub_y, mean_distance, {_next_candidates_sql()} AS candidates)"
    best = evaluated.groupBy(group_col).agg(
        expr(
            f"min_by({result_sql}, struct(mean_distance, slope, hub_x, hub_y)) AS best"
        ),
        expr(
            "max(greatest(bound, mean_distance * (1 - slope) / (1 + slope))) AS bound"
        ),
    )
    return best.select(group_col, "best.*", "bound")


def _evaluate_candidates(point_candidate_pairs: DataFrame, group_col: str) -> DataFrame:
    """Compute each candidate's mean distance, negative gradient, Hessian and steepest-descent slope."""
    offsets = point_candidate_pairs.selectExpr(
        "*",
        "x - hub_x AS dx",
        "y - hub_y AS dy",
        "sqrt(dx * dx + dy * dy) AS distance",
        f"IF(distance > {_EPSILON}, weight / distance, 0) AS nearness",
        f"IF(distance > {_EPSILON}, nearness / (distance * distance), 0) AS bend",
    )
    aggregated = offsets.groupBy(group_col, "bound", "hub_x", "hub_y").agg(
        F.sum("weight").alias("total_weight"),
        expr("sum(weight * distance) / sum(weight) AS mean_distance"),
        expr("sum(IF(nearness = 0, weight, 0)) AS weight_at_hub"),
        F.sum("nearness").alias("nearness"),
        expr("sum(nearness * dx) AS pull_x"),
        expr("sum(nearness * dy) AS pull_y"),
        expr("sum(bend * dy * dy) AS curve_xx"),
        expr("sum(-bend * dx * dy) AS curve_xy"),
        expr("sum(bend * dx * dx) AS curve_yy"),
        expr(f"min_by({_point_sql('x', 'y')}, distance) AS nearest"),
    )
    return aggregated.withColumn(
        "slope",
        expr("greatest(hypot(pull_x, pull_y) - weight_at_hub, 0) / total_weight"),
    )


def _next_candidates_sql() -> str:
    def build_steps_sql(
        step_x: str, step_y: str, divisor: str, step_sizes: tuple[float, ...]
    ) -> str:
        next_point = _point_sql(
            f"hub_x + length * zeroifnull(try_divide({step_x}, {divisor}))",
            f"hub_y + length * zeroifnull(try_divide({step_y}, {divisor}))",
        )
        return f"transform(array({', '.join(f'{step_size}D' for step_size in step_sizes)}), length -> {next_point})"

    # When a candidate coincides with a data point, that point's weight shrinks the step (Vardi and Zhang, 2000).
    subgradient_norm = "slope * total_weight"
    weiszfeld = build_steps_sql(
        f"pull_x * {subgradient_norm}",
        f"pull_y * {subgradient_norm}",
        "nearness * hypot(pull_x, pull_y)",
        (0, *_WEISZFELD_STEP_SIZES),
    )
    newton = build_steps_sql(
        "curve_yy * pull_x - curve_xy * pull_y",
        "curve_xx * pull_y - curve_xy * pull_x",
        "curve_xx * curve_yy - curve_xy * curve_xy",
        _NEWTON_STEP_SIZES,
    )
    return f"array_distinct({weiszfeld} || {newton} || array(nearest))"
