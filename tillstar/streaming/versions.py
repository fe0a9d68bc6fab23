"""Track the current version of each row of a CDC stream in Spark's keyed state."""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    shiftright,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstar.session import distribute_package

# IDs that differ only in this many low bits share a state entry, since each entry costs one Python call.
_BLOCK_BITS = 8


def to_retract_stream(
    versions_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Convert a stream of (fact_id, change_id, values) into a retract stream of ``value_columns``.

    A version replaces the current one if its ``change_id`` is greater; null marks a snapshot row, which any change
    replaces. Old values are emitted with ``sign`` -1 and new values with 1, so signed sums match the table's totals.
    Each batch reads and writes only the state blocks that contain its IDs.
    """
    distribute_package(versions_df.sparkSession)
    serialized_df = versions_df.select(
        shiftright("fact_id", _BLOCK_BITS).alias("block"),
        "fact_id",
        col("change_id").isNotNull().alias("is_change"),
        zeroifnull("change_id").alias("change_id"),
        to_json(struct(*value_columns)).alias("row"),
    )
    deltas_df = (
        serialized_df.mapInPandas(_keep_latest_per_id, serialized_df.schema)
        .groupBy("block")
        .applyInPandasWithState(
            _update_version_state,
            "row string, sign int",
            "rows string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return deltas_df.withColumn(
        "row", from_json("row", versions_df.select(*value_columns).schema)
    ).select("row.*", "sign")


def _keep_latest_per_id(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest version per ``fact_id`` in each frame to reduce shuffle volume for hot keys."""
    return (
        frame.sort_values(["is_change", "change_id"]).drop_duplicates(
            "fact_id", keep="last"
        )
        for frame in frames
    )


def _update_version_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_versions = json.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        deltas = []
        for fact_id, *version in zip(
            *[
                frame[name].tolist()
                for name in ("fact_id", "is_change", "change_id", "row")
            ]
        ):
            previous = current_versions.get(str(fact_id))
            if previous is None or version[:2] > previous[:2]:
                deltas += (
                    [(version[2], 1)]
                    if previous is None
                    else [(version[2], 1), (previous[2], -1)]
                )
                current_versions[str(fact_id)] = version
        if deltas:
            yield pd.DataFrame(deltas, columns=["row", "sign"])
    state.update((json.dumps(current_versions),))
