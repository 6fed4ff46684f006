"""Device centrality, measured by traffic-weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.graph.links import STEPS_PER_CHECKPOINT, LinkGraph
from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize, materialize_with_metrics, release


def pagerank(
    graph: LinkGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's weighted PageRank ``score`` after a fixed number of iterations.

    Dangling nodes (those without outgoing links) distribute their scores evenly over all nodes.
    This is modelled by a virtual node with a null address, which receives a copy of their
    incoming contributions and links to every node, avoiding a global sum in each iteration.
    """
    out_weights = graph.links.groupBy("from_ip").sum("weight").toDF("ip", "leaving")
    nodes, metrics = materialize_with_metrics(
        graph.nodes.join(out_weights, "ip", "left"), nodes=F.count("*")
    )
    link_edges = skew_join(
        graph.links, nodes.toDF("from_ip", "leaving"), "from_ip"
    ).selectExpr("from_ip", "to_ip", "weight / leaving as share")
    virtual_edges = nodes.select(F.lit(None), "ip", F.lit(1 / max(metrics["nodes"], 1)))
    destinations = F.expr("if(leaving is null, array(to_ip, null), array(to_ip))")
    # The virtual node also distributes the restart term, so a zero-weight self-loop keeps its
    # row when it has no incoming edges.
    virtual_self_loop = nodes.sparkSession.range(1, numPartitions=1).selectExpr(
        "null", "null", "0d"
    )
    edges = materialize(
        skew_join(
            link_edges.union(virtual_edges), nodes.toDF("to_ip", "leaving"), "to_ip"
        )
        .select("from_ip", F.explode(destinations).alias("to_ip"), "share")
        .union(virtual_self_loop)
    )

    destination = F.col("to_ip").alias("from_ip")
    restart = F.when(F.isnull("from_ip"), 1 - damping).otherwise(0)
    new_score = F.sum((damping * F.col("score") + restart) * F.col("share")).alias(
        "score"
    )
    scores = (
        edges.filter("from_ip is null")
        .groupBy(destination)
        .agg(F.sum("share").alias("score"))
    )
    last_checkpoint = scores
    for iteration in range(1, iterations + 1):
        scores = skew_join(scores, edges, "from_ip").groupBy(destination).agg(new_score)
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return scores.filter("from_ip is not null").withColumnRenamed("from_ip", "ip")
