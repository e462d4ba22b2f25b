"""Connected components of a graph that no single task could hold.

Every node takes the smallest label among its own and its neighbours', then the label of
the node it is named after, until nothing changes. Each round is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtotals.config import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (a, b), both of type long; the root is the
    smallest node of the component."""
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root")), "0")
    done = 0
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("least"))
        better = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("before"), F.least("root", "least").alias("root"))
        roots = labels.select(F.col("node").alias("named"), F.col("root").alias("next"))
        jumped = better.join(roots, F.col("root") == F.col("named"), "left").select("node", "before", F.least("root", F.coalesce("next", "root")).alias("root"))
        done += 1
        after = stored(jumped, str(done))
        changed = after.where("root <> before").limit(1).count()
        labels = after.select("node", "root")
        if not changed:
            return labels
