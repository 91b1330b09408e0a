"""Queries that find behavioural equivalence classes in event logs and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.operators import journeys
from statefold.queries.inputs import table


def session_futures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct suffix of the daily user sessions in ``events``, with its length and occurrence count."""
    return journeys.session_futures(table(spark, sf_dir, "events"))


SESSION_FUTURES_SQL = """
WITH counted AS (
    SELECT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, event_type) = 1),
futures AS (
    SELECT event_id, list(event_type) OVER (
        PARTITION BY user_id, ts::DATE ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS future
    FROM counted)
SELECT min(event_id) AS block, count(*) AS n_states, coalesce(len(future), 0) AS n_steps FROM futures GROUP BY future"""


def purchase_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign customers with the same pattern of order statuses and return flags to the same class."""
    tables = (
        table(spark, sf_dir, name)
        for name in ("customer", "orders", "lineitem", "part")
    )
    return journeys.purchase_classes(*tables)


PURCHASE_CLASSES_SQL = """
WITH flags AS (
    SELECT l_orderkey AS o_orderkey, list_sort(list(DISTINCT l_returnflag)) AS flags FROM lineitem
    WHERE l_returnflag IS NOT NULL AND l_partkey IN (SELECT p_partkey FROM part) GROUP BY l_orderkey),
shapes AS (
    SELECT o_custkey AS c_custkey, list_sort(list(DISTINCT (o_orderstatus, coalesce(flags, [])))) AS shape
    FROM orders LEFT JOIN flags USING (o_orderkey) WHERE o_orderstatus IS NOT NULL GROUP BY o_custkey)
SELECT c_custkey, min(c_custkey) OVER (PARTITION BY shape) AS block, count(*) OVER (PARTITION BY shape) AS n_customers
FROM customer LEFT JOIN shapes USING (c_custkey)"""
