"""Simulation preorder checks: whether one state can match every step of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from statefold.functions.digests import digest
from statefold.model import Lts
from statefold.operators.comparison import BehaviourIndex
from statefold.operators.reachability import attractor, backward_routes
from statefold.plans.checkpoints import materialize
from statefold.plans.frontier import breadth_first_search
from statefold.plans.joins import skew_join
from statefold.plans.placement import Frontier, LookupTable


def simulates(lts: Lts, queries: DataFrame) -> DataFrame:
    """Return ``leader, follower, simulated`` for each distinct pair of states in ``queries``.

    Solves the simulation game: the leader takes an edge (a challenge), and the follower responds with an
    edge that has the same label. The follower loses a pair if, for some challenge, every response leads to
    a losing pair. Only pairs reachable from the queries are built, and pairs of identical states are pruned.
    """
    leader_edges = LookupTable(
        lts.edges.toDF("leader", "label", "next_leader"), ["leader"]
    )
    follower_edges = LookupTable(
        lts.edges.toDF("follower", "label", "next_follower"), ["label", "follower"]
    )

    def expand_pairs(pairs: Frontier) -> Frontier:
        next_pairs = (
            pairs.join(leader_edges)
            .join(follower_edges)
            .select("next_leader AS leader", "next_follower AS follower", "depth")
        )
        return next_pairs.select("*", where="leader != follower")

    distinct_queries = queries.select("leader", "follower").distinct()
    pairs = breadth_first_search(
        distinct_queries.where("leader != follower"), expand_pairs
    )

    pair_id = digest("leader", "follower")
    challenge_id = digest("next_leader", "label", "follower")
    leader_moves = pairs.join(leader_edges).save().frame
    challenges = materialize(
        leader_moves.select("next_leader", "label", "follower").distinct()
    )
    next_pair_id = digest("next_leader", "next_follower")
    follower_moves = Frontier.of(challenges).join(follower_edges).frame
    response_edges = materialize(
        follower_moves.select(challenge_id.alias("src"), next_pair_id.alias("dst"))
    ).frame
    # A pair is losing if any of its challenges is losing; a challenge is losing if all of its responses are.
    thresholds = materialize(
        pairs.frame.select(pair_id.alias("state"), lit(1).alias("need"))
        .union(challenges.frame.select(challenge_id, lit(0)))
        .union(response_edges.select("src", lit(1)))
        .groupBy("state")
        .agg(F.sum("need").alias("need"))
    ).frame
    with backward_routes(
        thresholds, response_edges.union(leader_moves.select(pair_id, challenge_id))
    ) as routes:
        losing_positions = attractor(routes, thresholds).withColumn("lost", lit(True))
    results = distinct_queries.withColumn("state", pair_id).join(
        losing_positions, "state", "left"
    )
    return results.select("leader", "follower", isnull("lost").alias("simulated"))


def simulation_check(models: Lts, requests: DataFrame) -> DataFrame:
    """Add ``left_in_right`` (whether ``right_file`` simulates ``left_file``) and its converse ``right_in_left``.

    Both columns are null if either file is missing from ``models``.
    """
    behaviour_index = BehaviourIndex.of(models)
    enriched_requests = materialize(behaviour_index.with_starts(requests)).frame
    queries = enriched_requests.selectExpr(
        "stack(2, left_start, right_start, right_start, left_start) AS (leader, follower)"
    )
    results = materialize(simulates(behaviour_index.merged(), queries.dropna())).frame
    for leader, follower in (("left", "right"), ("right", "left")):
        renamed_results = results.toDF(
            f"{leader}_start", f"{follower}_start", f"{leader}_in_{follower}"
        )
        enriched_requests = skew_join(
            enriched_requests, renamed_results, ["left_start", "right_start"], "left"
        )
    return enriched_requests.select(*requests.columns, "left_in_right", "right_in_left")
