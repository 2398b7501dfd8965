"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import Lookup
from skyledger.scratch import written

_EDGE_COLUMNS = ("node", "other")
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node of the undirected edges ``(node, other)``.

    A component's ID is its smallest node. Each iteration merges every node into the neighbour with
    the lowest random rank, until no edges remain. This shrinks any graph by a constant factor on
    average, so the number of iterations is logarithmic in the graph size.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    leader_lookups: list[Lookup] = []
    edges = written(_deduplicate_edges(edges))
    while edge_count := edges.count():
        # The edge set shrinks over many iterations, so scale the partition count to match.
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        edges = edges.coalesce(num_partitions)
        leader_lookups.append(
            Lookup(
                _select_leaders(edges, seed=len(leader_lookups)).coalesce(
                    num_partitions
                ),
                ["node"],
            )
        )
        half_contracted = (
            _relabel_endpoint(edges, leader_lookups[-1])
            .distinct()
            .coalesce(num_partitions)
        )
        contracted = _relabel_endpoint(half_contracted, leader_lookups[-1])
        # A checkpoint would keep the planner's size estimate, which each iteration cubes until the
        # number itself exhausts the heap. Writing the table resets the estimate to its actual size.
        edges = written(_deduplicate_edges(contracted).coalesce(num_partitions))
    if not leader_lookups:
        return edges.selectExpr("node", "other AS component", "0L AS size")

    roots = leader_lookups.pop().table.withColumnRenamed("leader", "root")
    for leaders in reversed(leader_lookups):
        root_lookup = Lookup(roots.withColumnRenamed("node", "leader"), ["leader"])
        roots = root_lookup.join(leaders.table, "left").select(
            "node", F.coalesce("root", "leader").alias("root")
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return Lookup(components, ["root"]).join(roots).drop("root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*_EDGE_COLUMNS).alias("node"), F.greatest(*_EDGE_COLUMNS).alias("other")
    )
    return canonical_edges.filter(F.col("node") != F.col("other")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Seed 0 ranks by node ID, which contracts stars centred on their smallest node in one iteration.
    """
    ranks = {
        endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        for endpoint in _EDGE_COLUMNS
    }
    candidate = F.least(
        *(
            F.struct(ranks[endpoint].alias("lot"), F.col(endpoint).alias("end"))
            for endpoint in _EDGE_COLUMNS
        )
    )
    return (
        edges.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), candidate.alias("drawn")
        )
        .groupBy("node")
        .agg(F.min("drawn")["end"].alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, leaders: Lookup) -> DataFrame:
    return leaders.join(edges).selectExpr("other AS node", "leader AS other")
