"""Per-order-line state in Spark's state store.

Each state entry covers a small block of order and line numbers. This amortizes the cost of one
Python call per entry, and bounds entry size regardless of history length or order size.
"""

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from orderloom.session import ship_library

# Lines share a state entry if their order and line numbers differ only in this many low bits.
ORDER_BITS = 13
LINE_BITS = 12


def with_line_state(
    lines_df: DataFrame,
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    update_state: Callable[[dict, Iterator[tuple]], Iterator[tuple]],
    result_schema: str,
) -> DataFrame:
    """Return the rows yielded by ``update_state(block_state, rows)`` for each block in a trigger.

    ``block_state`` is a per-block dictionary that ``update_state`` may mutate; ``rows`` are
    unordered. ``combine`` reduces any batch of lines to fewer rows with the same columns. It runs
    map-side, before the shuffle, to keep hot keys cheap.
    """
    ship_library(lines_df.sparkSession)
    columns = lines_df.columns
    result_type = StructType.fromDDL(result_schema)

    def update_block(
        _: tuple, batches: Iterator, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        block_state = pickle.loads(state.get[0]) if state.exists else {}
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].tolist() for c in columns))
        )
        output_rows = list(update_state(block_state, rows))
        state.update((pickle.dumps(block_state),))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=result_type.names)

    block_keys = {
        "order_range": F.shiftright("order_number", ORDER_BITS),
        "line_range": F.shiftright("order_line_number", LINE_BITS),
    }
    return (
        lines_df.mapInPandas(lambda batches: map(combine, batches), lines_df.schema)
        .withColumns(block_keys)
        .groupBy(*block_keys)
        .applyInPandasWithState(
            update_block,
            result_type,
            "memory binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
