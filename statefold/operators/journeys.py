"""Compute bisimilarity on business tables whose graphs are acyclic and so need no fixpoint iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, struct, to_date

from statefold.functions.digests import digest, xor_digests
from statefold.operators.blocks import with_move_digest
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows, running_digest


def session_futures(events: DataFrame) -> DataFrame:
    """Return ``block, n_states, n_steps``: events grouped by the remaining sequence of event types in their session.

    A session is one user's events on one day. Sessions are chains, so two events are bisimilar if and only if their
    session suffixes are equal. A single running digest from the end of the session is enough to compare them.
    """
    deduplicated_events = (
        events.dropna(subset=["ts", "user_id", "event_type"])
        .groupBy("event_id")
        .agg(F.min(struct("ts", "user_id", "event_type")).alias("event"))
        .select("event_id", "event.*", to_date("event.ts").alias("day"))
    )
    session_key = ["user_id", "day"]
    ranked_events = number_rows(
        deduplicated_events,
        [desc("ts"), desc("event_id")],
        "n_steps",
        within=session_key,
    )
    event_digest = digest("n_steps", "event_type")
    return (
        running_digest(
            materialize(ranked_events).frame,
            session_key,
            "n_steps",
            event_digest,
            "rest",
        )
        .groupBy("n_steps", xor_digests("rest", event_digest))
        .agg(F.min("event_id").alias("block"), count("*").alias("n_states"))
        .select("block", "n_states", "n_steps")
    )


def purchase_classes(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Return ``c_custkey, block, n_customers``: customers grouped by the structure of their orders and returns.

    Edges from customers to orders are labelled by order status, and edges from orders to parts by return flag. Parts
    have no outgoing edges and are all bisimilar, so hashing the layers bottom-up gives the bisimilarity classes.
    """
    line_items = lineitem.selectExpr(
        "l_orderkey AS src", "l_returnflag AS label", "l_partkey AS p_partkey"
    ).dropna()
    return_edges = skew_join(
        line_items, part.select("p_partkey"), ["p_partkey"], "left_semi"
    ).drop("p_partkey")
    order_edges = orders.selectExpr(
        "o_custkey AS src", "o_orderstatus AS label", "o_orderkey AS state"
    ).dropna()
    order_digests = with_move_digest(order_edges, return_edges).drop("state")
    customer_digests = materialize(
        with_move_digest(
            customer.selectExpr("bigint(c_custkey) AS state"), order_digests
        )
    ).frame
    classes = customer_digests.groupBy("moves").agg(
        F.min("state").alias("block"), count("*").alias("n_customers")
    )
    return skew_join(customer_digests, classes, ["moves"]).selectExpr(
        "state AS c_custkey", "block", "n_customers"
    )
