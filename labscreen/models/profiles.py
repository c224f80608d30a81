"""Cluster flagged patients by the panels of their abnormal results, to route follow-up."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from labscreen.errors import NotConvergedError
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import MIN_ABNORMAL
from labscreen.sources.scratch import materialize, materialize_with_count


def cluster_profiles(
    abnormal_df: DataFrame,
    catalog_df: DataFrame,
    n_clusters: int = 8,
    min_abnormal: int = MIN_ABNORMAL,
    tolerance: float = 0.005,
    max_passes: int = 100,
    max_panels: int = 1000,
) -> DataFrame:
    """Return each flagged patient's ``cluster_no`` and ``distance`` from the cluster centroid.

    A profile is the fraction of the patient's abnormal rows in each panel. K-means is initialized
    with the usual clinical grouping: by main panel, with rare panels merged. The result is thus
    deterministic and never worse than that grouping; Spark's own k-means does not accept initial
    centroids. Iteration stops when at most ``tolerance`` of the patients would be reassigned, and
    ``NotConvergedError`` is raised if that takes more than ``max_passes``.

    Centroids are embedded in the query plan with one entry per panel, so more than ``max_panels``
    panels raises ``ValueError``.
    """
    panels = _collect_panels(catalog_df, max_panels)
    panel_shares = [
        count_if(equal_null("panel", lit(name))) / count("*") for name in panels
    ]
    profiles_df, n_patients = materialize_with_count(
        abnormal_df.groupBy("pat_code")
        .agg(
            n_rows("n_abnormal"),
            array(*panel_shares).cast("array<double>").alias("profile"),
        )
        .filter(col("n_abnormal") >= min_abnormal)
    )
    # Most patients have few abnormal rows, so deduplicating leaves far fewer profiles to iterate on.
    distinct_profiles_df = materialize(
        profiles_df.groupBy("profile").agg(n_rows("weight"))
    )
    assignment = _initial_cluster_by_main_panel(distinct_profiles_df, n_clusters)
    centroids, _ = _compute_centroids(
        distinct_profiles_df, len(panels), assignment, assignment
    )
    for _ in range(max_passes):
        next_assignment = _nearest_cluster(centroids)
        next_centroids, n_reassigned = _compute_centroids(
            distinct_profiles_df, len(panels), next_assignment, assignment
        )
        if n_reassigned <= tolerance * n_patients:
            break
        assignment = next_assignment
        centroids = next_centroids
    else:
        raise NotConvergedError(
            f"The clusters still move after max_passes={max_passes}"
        )

    assigned_centroid = get(
        F.filter(centroids, lambda c: c["cluster_no"] == col("cluster_no")), 0
    )
    return profiles_df.withColumn("cluster_no", assignment).select(
        "pat_code",
        "n_abnormal",
        "cluster_no",
        sqrt(_squared_distance(assigned_centroid)).alias("distance"),
    )


def _collect_panels(catalog_df: DataFrame, max_panels: int) -> list[str | None]:
    panels_df = catalog_df.select("panel").distinct().orderBy(asc_nulls_last("panel"))
    panels = [name for (name,) in panels_df.head(max_panels + 1)]
    if len(panels) > max_panels:
        raise ValueError(
            f"Profiles cannot have more than max_panels={max_panels} panels"
        )
    return panels


def _initial_cluster_by_main_panel(
    distinct_profiles_df: DataFrame, n_clusters: int
) -> Column:
    main_panel = array_position("profile", array_max("profile"))
    sizes_df = distinct_profiles_df.groupBy(main_panel.alias("main")).agg(
        F.sum("weight").alias("size")
    )
    top_panels = [
        row.main for row in sizes_df.orderBy(desc("size"), "main").head(n_clusters - 1)
    ]
    rank = array_position(lit(top_panels).cast("array<long>"), main_panel)
    return when(rank > 0, rank - 1).otherwise(len(top_panels)).cast("int")


def _compute_centroids(
    distinct_profiles_df: DataFrame,
    n_panels: int,
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Column, int]:
    """Return the centroids as a constant column, and the number of reassigned patients."""
    mean_exprs = (f"sum(weight * profile[{i}]) / sum(weight)" for i in range(n_panels))
    reassigned_weight = when(
        col("cluster_no") != previous_assignment, col("weight")
    ).otherwise(0)
    cluster_rows = (
        distinct_profiles_df.withColumn("cluster_no", assignment)
        .groupBy("cluster_no")
        .agg(
            expr(f"array({', '.join(mean_exprs)}) AS centre"),
            F.sum(reassigned_weight).alias("n_moved"),
        )
        .collect()
    )
    centroids_json = lit(json.dumps([row.asDict() for row in cluster_rows]))
    centroids = from_json(
        centroids_json, "array<struct<cluster_no: int, centre: array<double>>>"
    )
    return centroids, sum(row.n_moved for row in cluster_rows)


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("profile", centroid["centre"], lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_cluster(centroids: Column) -> Column:
    def build_sort_key(centroid: Column) -> Column:
        return struct(
            _squared_distance(centroid), centroid["cluster_no"].alias("cluster_no")
        )

    return array_min(transform(centroids, build_sort_key))["cluster_no"]
