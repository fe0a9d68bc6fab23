"""Row numbers, running sums and running state over a global ordering, without a single-partition shuffle.

Each operator range-partitions the rows, computes a result per partition, and combines it with those of the
preceding partitions. Range boundaries are sampled and could change on recomputation, so the partitions are staged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillstar.operators.lookup import lookup_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at ``after + 1``."""
    partitioned_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = ["0L"] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_serial, n_rows in partition_stats:
        offsets[partition_id] = f"{after + 1 - first_serial}L"
        after += n_rows
    return partitioned_df.selectExpr(
        f"_serial + array({', '.join(offsets)})[_range] AS {output_col}",
        "* EXCEPT (_range, _serial)",
    )


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **exprs: str,
) -> DataFrame:
    """For each ``name=expression``, add its running sum as ``name`` and its group total as ``total_<name>``.

    Sums restart in each group, and a large group can span multiple tasks. ``order_by`` should be
    unique within a group. The running sum of ``"1"`` is the row's rank.
    """
    partitioned_df = stage(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )

    # A group has at most one row per shuffle partition here.
    partition_sums = partitioned_df.groupBy("_range", *group_cols).agg(
        *[F.expr(f"sum({expr}) AS _sum_{name}") for name, expr in exprs.items()]
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        "_range",
        *group_cols,
        *[
            zeroifnull(F.sum(f"_sum_{name}").over(preceding_window)).alias(
                f"_before_{name}"
            )
            for name in exprs
        ],
        *[
            F.sum(f"_sum_{name}").over(group_window).alias(f"total_{name}")
            for name in exprs
        ],
    )

    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"_before_{name}") + F.sum(F.expr(expr)).over(running_window)
        for name, expr in exprs.items()
    }
    return (
        lookup_join(
            partitioned_df, stage(offsets), ["_range", *group_cols], null_safe=True
        )
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns(running_sums)
        .drop("_range", *[f"_before_{name}" for name in exprs])
    )


def add_running_state(
    df: DataFrame, order_by: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Run an on/off state machine over each group, starting off, and add the state before each row as ``output_col``.

    The boolean columns ``from_off`` and ``from_on`` give each row's next state when the current state is off or on.
    """

    def compose_transitions(
        transitions: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Add ``before_off`` and ``before_on``, the composed transition of the preceding rows in each window partition."""
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
        preceding_window = (
            f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        # A row sets, toggles or preserves the state. The last value set and the toggles since then determine the result.
        return (
            transitions.selectExpr(
                "*",
                f"count_if(from_off AND NOT from_on) {preceding_window} % 2 = 1 AS _flipped",
            )
            .selectExpr(
                "*",
                f"last(IF(from_off = from_on, from_on != _flipped, NULL), true) {preceding_window} AS _set",
            )
            .selectExpr(
                "* EXCEPT (_flipped, _set)",
                "coalesce(_set, false) != _flipped AS before_off",
                "coalesce(_set, true) != _flipped AS before_on",
            )
        )

    partitioned_df = df.repartitionByRange(*group_cols, order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    local_states = stage(
        compose_transitions(partitioned_df, ["_range", *group_cols], order_by)
    )
    partition_transitions = local_states.groupBy("_range", *group_cols).agg(
        *[
            F.expr(
                f"max_by(IF(before_{state}, from_on, from_off), {order_by}) AS from_{state}"
            )
            for state in ("off", "on")
        ]
    )
    initial_states = stage(
        compose_transitions(partition_transitions, group_cols, "_range").selectExpr(
            "_range", *group_cols, "before_off AS _entered_on"
        )
    )
    return lookup_join(
        local_states, initial_states, ["_range", *group_cols], null_safe=True
    ).selectExpr(
        *[column for column in df.columns if column not in ("from_off", "from_on")],
        f"IF(_entered_on, before_on, before_off) AS {output_col}",
    )
