"""Running aggregates over long sequences, computed block by block."""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, col, lag

from tagtide.functions.time import period_start

AggregateSpec = tuple[Callable[[str], Column], str]

POSITIONS_PER_BLOCK = 8192


def with_running_aggregates(
    df: DataFrame,
    order_col: str,
    agg_specs: Mapping[str, AggregateSpec],
    *,
    by: Sequence[str] = (),
    step: int = 1,
    inclusive: bool = True,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in `agg_specs`.

    `agg_specs` maps an output column to an aggregate function and its input column. The function
    must be able to merge its own partial results, as sum and max do. `order_col` must be unique
    within a group and increase in multiples of `step`. If `inclusive` is False, the current row
    is excluded.

    A window over a whole group would run in a single task. Instead, each block of positions is its
    own window partition, seeded with an extra row that aggregates all preceding blocks. `df` is
    read twice.
    """
    input_cols = {f"_of_{name}": col(column) for name, (_, column) in agg_specs.items()}
    block = period_start(col(order_col), step * POSITIONS_PER_BLOCK)
    with_block = df.withColumns({**input_cols, "_block": block})

    def build_agg_exprs(
        window: WindowSpec | None = None, prefix: str = "_of_"
    ) -> Iterator[Column]:
        for name, (agg_func, _) in agg_specs.items():
            agg_expr = agg_func(f"_of_{name}")
            yield (agg_expr if window is None else agg_expr.over(window)).alias(
                prefix + name
            )

    block_window = Window.partitionBy(*by).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        with_block.groupBy(*by, "_block")
        .agg(*build_agg_exprs())
        .select(
            *by,
            "_block",
            *build_agg_exprs(preceding_window),
            lag("_block").over(block_window).alias("_after"),
        )
        .filter(col("_after").isNotNull())
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .select(*df.columns, *build_agg_exprs(running_window, prefix=""))
        .filter(col(order_col).isNotNull())
    )
