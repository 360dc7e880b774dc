"""Behavioural segmentation: k-means on log-transformed frequency, volume and recency.

Centroids are initialised from equal-sized buckets by transaction count. The result can only improve on those
buckets, is deterministic, and keeps segment numbers comparable from month to month. MLlib's DataFrame
k-means does not accept initial centroids, so each iteration is implemented here as a single aggregation.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardtide.functions.dates import day
from cardtide.models.scaling import Scaling
from cardtide.operators.activity import spending_aggregates, drop_null_companies
from cardtide.operators.relational import with_row_number

MEASURES = ("transactions", "volume", "days_since_last_txn")
_FEATURE_COLUMNS = tuple(f"log_{name}" for name in MEASURES)

Centroids = dict[int, list[float]]


def compute_behaviour_metrics(
    companies: DataFrame, spending: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute the MEASURES for each registered company with spending."""
    recency = F.datediff(day(as_of), F.max("transaction_date")).alias(
        "days_since_last_txn"
    )
    metrics = (
        drop_null_companies(spending)
        .groupBy("company_id")
        .agg(*spending_aggregates(), recency)
    )
    return metrics.join(companies.select("company_id"), "company_id")


@dataclass(frozen=True)
class Segmentation:
    """Fitted scaling parameters and centroids for assigning companies to segments."""

    scaling: Scaling
    centres: Centroids

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest centroid."""
        points = _with_log_features(metrics).select(
            *metrics.columns, *self.scaling.columns()
        )
        return points.select(
            *metrics.columns, _nearest_centroid(self.centres).alias("segment")
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per segment."""
        map_args = [F.lit(item) for pair in self.centres.items() for item in pair]
        return spark.range(1).select(
            F.explode(F.create_map(*map_args).cast("map<int,array<double>>")).alias(
                "segment", "centre"
            ),
            F.lit(list(self.scaling.names)).alias("axes"),
            F.lit(list(self.scaling.means)).alias("means"),
            F.lit(list(self.scaling.deviations)).alias("deviations"),
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> "Segmentation":
        rows = model_df.collect()
        if not rows:
            raise ValueError("the segmentation was fitted on no companies")
        scaling = Scaling(rows[0].axes, rows[0].means, rows[0].deviations)
        return cls(scaling, {row.segment: row.centre for row in rows})


def fit(
    metrics: DataFrame, num_segments: int = 5, tolerance: float = 0.01
) -> Segmentation:
    """Run k-means until the fraction of companies that would change segment is at most ``tolerance``.

    ``metrics`` is scanned once per iteration, so materialize it first.
    """
    log_features = _with_log_features(metrics)
    scaling = Scaling.fit(log_features, _FEATURE_COLUMNS)
    points = log_features.select("company_id", "transactions", *scaling.columns())
    centroids = _init_centroids(points, num_segments)
    prev_centroids = {}
    while centroids:
        clusters = _summarize_clusters(points, centroids, prev_centroids)
        if prev_centroids and sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return Segmentation(scaling, prev_centroids)
        centroids, prev_centroids = {
            row.segment: row.mean for row in clusters
        }, centroids
        empty_segments = sorted(set(range(1, num_segments + 1)) - centroids.keys())
        if empty_segments and (splittable := [row for row in clusters if row.mixed]):
            largest = max(splittable, key=lambda row: (row.size, row.segment))
            centroids[empty_segments[0]] = _find_farthest_point(
                points, prev_centroids, largest
            )
            prev_centroids = {}
    return Segmentation(scaling, {})


def _with_log_features(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {feature: F.log1p(name) for feature, name in zip(_FEATURE_COLUMNS, MEASURES)}
    )


def _squared_distance_sql(centroid: list[float]) -> str:
    return " + ".join(
        f"pow({feature} - ({value}D), 2)"
        for feature, value in zip(_FEATURE_COLUMNS, centroid)
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the segment of the nearest centroid, breaking ties by lowest segment number."""
    if not centroids:
        return F.lit(None).cast("int")
    candidates = ", ".join(
        f"struct({_squared_distance_sql(centroid)}, {segment} AS segment)"
        for segment, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).segment")


def _aggregate_per_feature(agg_func: str) -> Column:
    return F.expr(
        f"array({', '.join(f'{agg_func}({feature})' for feature in _FEATURE_COLUMNS)})"
    )


def _init_centroids(points: DataFrame, num_buckets: int) -> Centroids:
    """Return the means of equal-sized buckets by transaction count. As with NTILE, larger buckets come first."""
    index = F.col("position") - 1
    company_count = F.col("out_of")
    bucket_size = F.floor(company_count / num_buckets)
    remainder = company_count % num_buckets
    bucket = F.when(
        index < remainder * (bucket_size + 1), index / (bucket_size + 1)
    ).otherwise(F.try_divide(index - remainder, bucket_size))
    ranked = with_row_number(points, ["transactions", "company_id"])
    return dict(
        ranked.groupBy((F.floor(bucket) + 1).cast("int"))
        .agg(_aggregate_per_feature("avg"))
        .collect()
    )


def _summarize_clusters(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Return each non-empty cluster's size, mean, reassigned point count and whether any of its points differ."""
    assigned = points.select(
        *_FEATURE_COLUMNS,
        _nearest_centroid(centroids).alias("segment"),
        _nearest_centroid(prev_centroids).alias("before"),
    )
    return (
        assigned.groupBy("segment")
        .agg(
            F.count("*").alias("size"),
            _aggregate_per_feature("avg").alias("mean"),
            F.count_if(F.col("segment") != F.col("before")).alias("moved"),
            (_aggregate_per_feature("min") != _aggregate_per_feature("max")).alias(
                "mixed"
            ),
        )
        .collect()
    )


def _find_farthest_point(
    points: DataFrame, centroids: Centroids, cluster: Row
) -> list[float]:
    """Return the point in a cluster that is farthest from its mean, used to reseed an empty cluster."""
    members = points.filter(_nearest_centroid(centroids) == cluster.segment)
    by_distance = F.struct(
        F.expr(_squared_distance_sql(cluster.mean)),
        F.array(*_FEATURE_COLUMNS).alias("point"),
    )
    return members.agg(F.max(by_distance)["point"]).first()[0]
