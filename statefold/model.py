"""The labelled transition system that all operators take and return."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.placement import HashPartitionedRows

# The conventional name of an internal action.
TAU = "tau"

# The synthetic sink state for deadlocks, and the label and label id of its incoming edges.
SINK = -1
SINK_LABEL = "dead"
SINK_LABEL_ID = -1


@dataclass(frozen=True)
class Lts:
    """A labelled transition system, or a family of independent systems.

    Attributes:
        states: One row per state: ``scope..., state, is_initial`` and any further attributes.
        rows: ``scope..., src, label, dst`` with no nulls. May contain duplicates.
        scope: The key columns that identify each system in a family, such as ``("file_id",)``.
            State ids are local to a scope, and operators process each system independently.
        may_dangle: Whether ``rows`` may have endpoints missing from ``states``. Operators that already join
            both endpoints to the states read ``rows`` directly to avoid the two joins in ``transitions``.
        starts: ``scope..., state``, if each system has one initial state that is known without reading ``states``.
        stand_ins: ``scope..., state, n_unlisted`` for isolated states that each represent ``n_unlisted``
            additional states omitted from ``states``.
        by_target: A copy of the rows hash-partitioned by ``dst``, if one is stored; its labels may be encoded.
            Derived systems do not inherit it.
    """

    states: DataFrame
    rows: DataFrame
    scope: tuple[str, ...] = ()
    may_dangle: bool = False
    starts: DataFrame | None = None
    stand_ins: DataFrame | None = None
    by_target: HashPartitionedRows | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        # Operators rely on these columns in this order.
        object.__setattr__(
            self, "rows", self.rows.select(*self.key("src", "label", "dst"))
        )

    @property
    def spark(self) -> SparkSession:
        return self.states.sparkSession

    @property
    def transitions(self) -> DataFrame:
        """The rows with both endpoints in ``states``."""
        return (
            between(self.rows, self.states, self.scope)
            if self.may_dangle
            else self.rows
        )

    @property
    def edges(self) -> DataFrame:
        """The deduplicated transitions."""
        return self.transitions.distinct()

    @property
    def initial_states(self) -> DataFrame:
        return (
            self.states.where("is_initial").select(*self.key("state"))
            if self.starts is None
            else self.starts
        )

    def key(self, *columns: str) -> list[str]:
        """Return the scope columns followed by ``columns``."""
        return [*self.scope, *columns]

    def rows_with_known(self, endpoint_col: str) -> DataFrame:
        """Return the rows whose ``endpoint_col`` is in ``states``. The caller must validate the other endpoint."""
        return (
            join_state_columns(
                self.rows, endpoint_col, self.states, self.scope, "left_semi"
            )
            if self.may_dangle
            else self.rows
        )

    def with_rows(self, rows: DataFrame) -> Lts:
        """Return a copy with new ``rows``, whose endpoints must come from the current rows or states."""
        return replace(self, rows=rows)

    def arranged_as(self, by_target: HashPartitionedRows) -> Lts:
        """Return a copy with ``by_target`` set to the stored rows partitioned by ``dst``."""
        lts = replace(self)
        object.__setattr__(lts, "by_target", by_target)
        return lts

    def materialized(self) -> Lts:
        """Return a copy with materialized transitions, for plans that read them repeatedly."""
        return replace(
            self, rows=materialize(self.transitions, bulk=True).frame, may_dangle=False
        )

    def only(self, systems: DataFrame) -> Lts:
        """Filter a family to the systems whose scope values occur in ``systems``."""
        tables = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        filtered_tables = {
            name: skew_join(df, systems, self.scope, "left_semi")
            for name, df in tables.items()
        }
        return replace(self, **filtered_tables)

    def require_single(self) -> None:
        """Raise if this is a family, for operators in which state ids from different systems would collide."""
        if self.scope:
            raise ValueError(
                "This operator takes one system; turn a family into one with side_by_side()"
            )

    def side_by_side(self) -> Lts:
        """Return the disjoint union of a family. States get arbitrary new ids and keep their scope columns as attributes."""
        states_with_ids = materialize(
            self.states.withColumn("_id", monotonically_increasing_id())
        ).frame
        return Lts(
            states_with_ids.drop("state").withColumnRenamed("_id", "state"),
            remap_endpoints(self.rows, states_with_ids, "_id", self.scope).drop(
                *self.scope
            ),
        )


def between(df: DataFrame, states: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Filter ``df`` to the rows whose ``src`` and ``dst`` are both in ``states``."""
    columns = df.columns
    for endpoint_col in ("src", "dst"):
        df = skew_join(
            df,
            states.selectExpr(*scope, f"state AS {endpoint_col}"),
            [*scope, endpoint_col],
            "left_semi",
        )
    return df.select(*columns)


def join_state_columns(
    df: DataFrame,
    state_col: str,
    lookup_df: DataFrame,
    scope: tuple[str, ...] = (),
    how: str = "inner",
    **column_exprs: str,
) -> DataFrame:
    """Join ``df`` to the per-state table ``lookup_df``, matching ``state_col`` to ``state`` within each scope.

    Each keyword adds a column, computed by a SQL expression over ``lookup_df``. For example,
    ``join_state_columns(edges, "dst", partition, dst_block="block")`` adds the target's block to each edge.
    """
    select_exprs = [f"{expr} AS {alias}" for alias, expr in column_exprs.items()]
    return skew_join(
        df,
        lookup_df.selectExpr(*scope, f"state AS {state_col}", *select_exprs),
        [*scope, state_col],
        how,
    )


def remap_endpoints(
    df: DataFrame, lookup_df: DataFrame, value_col: str, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Replace ``src`` and ``dst`` with their ``value_col`` in ``lookup_df``. The result is not deduplicated."""
    columns = df.columns
    for endpoint_col in ("src", "dst"):
        df = (
            join_state_columns(df, endpoint_col, lookup_df, scope, _renamed=value_col)
            .withColumn(endpoint_col, col("_renamed"))
            .drop("_renamed")
        )
    return df.select(*columns)


def get_endpoint_states(df: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Return ``scope..., state`` for every distinct ``src`` or ``dst`` in ``df``."""
    return df.select(*scope, explode(array("src", "dst")).alias("state")).distinct()
