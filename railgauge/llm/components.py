"""Connected components by hooking and pointer jumping, for graphs that are already mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.frames import prepare_lookup, materialize_with_metrics


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(source, target)`` edges.

    A component's root is its smallest node, and a node's parent is its smallest neighbour with a lower id. Each
    iteration redirects parent links to the grandparent and moves every other link to the parents of its endpoints.
    Chain lengths halve and the link count never grows. An iteration costs one aggregation, with a map-side combine,
    and two lookup joins.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS node",
        "least(source, target) AS root",
        "true AS moved",
    )
    while True:
        links, metrics = materialize_with_metrics(
            links, links=F.count("*"), moved=F.count_if("moved")
        )
        links = links.filter("node != root")
        parents = links.groupBy("node").agg(F.min("root").alias("root"))
        if not metrics["moved"]:
            return parents
        parents = prepare_lookup(parents, metrics["links"])
        new_source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_target = F.coalesce("grandparent", "root")
        moved = F.expr("root != parent OR grandparent IS NOT NULL")
        links = (
            links.join(parents.toDF("node", "parent"), "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                F.greatest(new_source, new_target).alias("node"),
                F.least(new_source, new_target).alias("root"),
                moved.alias("moved"),
            )
        )
