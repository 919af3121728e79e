"""Group customers by the departments they buy from.

A customer's profile is the share of each department among their lines.
Equal profiles count as one weighted point, so they always fall together and
a popular profile costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIES = 10


def department_profiles(details: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer the share of each department, as an array in the order of department ids."""
    bought = details.join(products.select("product_id", "department_id"), "product_id").select("user_id", "department_id")
    ids = [r[0] for r in products.select("department_id").distinct().orderBy("department_id").collect()]
    counts = bought.groupBy("user_id").agg(*[F.count_if(F.col("department_id") == d).alias(f"d{i}") for i, d in enumerate(ids)], F.count(F.lit(1)).alias("n"))
    return counts.select("user_id", F.array(*[F.col(f"d{i}") / F.col("n") for i in range(len(ids))]).alias("profile"))


def segment_customers(profiles: DataFrame, segments: int = 8, seed: int = 42) -> DataFrame:
    """The segment, 1 to ``segments``, of every customer: user_id, segment.

    With no more different profiles than segments, each is a segment of its own.
    Otherwise profiles are clustered by k-means; a start that leaves a segment
    empty is tried again with another seed.
    """
    points = profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    try:
        few = points.select("profile").limit(segments + 1).collect()
        if len(few) <= segments:
            # At most ``segments`` rows are in this window.
            placed = points.select("profile", F.row_number().over(Window.orderBy("profile")).alias("segment"))
        else:
            ready = points.withColumn("features", array_to_vector("profile"))
            for attempt in range(TRIES):
                model = KMeans(k=segments, seed=seed + attempt, maxIter=200, tol=1e-9, weightCol="weight").fit(ready)
                placed = model.transform(ready).select("profile", (F.col("prediction") + 1).alias("segment"))
                if placed.select("segment").distinct().count() == segments:
                    break
        return profiles.join(placed, "profile").select("user_id", "segment")
    finally:
        points.unpersist()


def describe_segments(segmented: DataFrame, profiles: DataFrame) -> DataFrame:
    """Size and mean profile of each segment."""
    shares = segmented.join(profiles, "user_id").select("segment", "user_id", F.posexplode("profile").alias("place", "share"))
    means = shares.groupBy("segment", "place").agg(F.avg("share").alias("share"), F.count(F.lit(1)).alias("customers"))
    return means.groupBy("segment").agg(F.max("customers").alias("customers"), F.array_sort(F.collect_list(F.struct("place", "share"))).alias("shares")).select(
        "segment", "customers", F.col("shares.share").alias("mean_profile"))
