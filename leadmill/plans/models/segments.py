"""Cluster leads into segments by their call and message counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join
from leadmill.plans.graph.access import open_graph
from leadmill.plans.leads.overview import COUNT_COLUMNS, with_engagement
from leadmill.plans.models.fitting import MAX_ITERATIONS
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs


def assign_segments(profiles: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Assign a segment to each profile (a distinct combination of `COUNT_COLUMNS` values).

    Runs k-means on log(1 + count), weighted by `leads`. Given enough profiles, no segment is empty.
    """
    num_profiles = profiles.count()
    if num_profiles <= segments:
        return _fill_empty_segments(profiles.withColumn("segment", F.lit(0)), segments)
    points = profiles.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )
    k_means = KMeans(
        k=segments,
        featuresCol="point",
        weightCol="leads",
        predictionCol="segment",
        # Spark fails if initialization finds too few centroids, which can happen on small inputs.
        initSteps=2 if num_profiles > 20 * segments else segments,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    clustered = k_means.fit(points).transform(points).drop("point")
    return _fill_empty_segments(clustered, segments)


def lead_behaviour_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    graph_dir: str | None = None,
    segments: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Segment leads by call and message counts, and export each segment's size and centroid.

    Most leads have the same counts as many others, so only distinct profiles are clustered.
    """
    leads = with_engagement(
        read_dump(spark, input_dir, "deals").select("dealid"),
        read_dump(spark, input_dir, "activity"),
        open_graph(spark, input_dir, graph_dir).touch_totals(),
        rules,
    )
    leads = materialize(leads.select("dealid", *COUNT_COLUMNS))
    profiles = materialize(
        leads.groupBy(*COUNT_COLUMNS).agg(F.count("*").alias("leads"))
    )
    profiles = assign_segments(profiles, segments)

    size = F.sum("leads")
    means = [
        (F.sum(F.log1p(c) * F.col("leads")) / size).alias(f"log_{c}")
        for c in COUNT_COLUMNS
    ]
    summary = profiles.groupBy("segment").agg(size.alias("leads"), *means)
    Outputs(spark, output_dir).export("lead_behaviour_segments", summary)
    return lookup_join(leads, profiles, COUNT_COLUMNS).select(*leads.columns, "segment")


def _fill_empty_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Fill each segment k-means left empty with a profile from the segment that has the most."""
    profile = F.array(*COUNT_COLUMNS)
    while True:
        segment_stats = (
            profiles.groupBy("segment").agg(F.count("*"), F.max(profile)).collect()
        )
        empty_segments = set(range(segments)) - {row.segment for row in segment_stats}
        num_profiles, max_profile = max(
            (row[1:] for row in segment_stats), default=(0, None)
        )
        if not empty_segments or num_profiles <= 1:
            return profiles
        should_reassign = profile == F.lit(max_profile).cast("array<bigint>")
        segment = F.when(should_reassign, min(empty_segments)).otherwise(
            F.col("segment")
        )
        profiles = profiles.withColumn("segment", segment)
