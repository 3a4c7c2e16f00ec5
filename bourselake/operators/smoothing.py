"""Exponential moving averages (EMAs), whose recurrence cannot be expressed with window functions."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_exponential_moving_averages(
    df: DataFrame, key: str, order_col: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add one EMA column for each entry of `spans`. `value_col` must not contain nulls.

    Each key's EMA is seeded with its first value and updated with a smoothing factor of 2 / (span + 1).
    Sorted partitions are streamed in Arrow batches, so a full series never has to fit in memory.
    """
    is_series_start = (
        F.row_number().over(Window.partitionBy(key).orderBy(order_col)) == 1
    )
    seeded = df.withColumns(
        {
            "_starts": is_series_start,
            **dict.fromkeys(spans, F.col(value_col).cast("double")),
        }
    )
    sorted_df = seeded.sortWithinPartitions(key, order_col)
    return sorted_df.mapInArrow(
        partial(_compute_ema_batches, dict(spans)), sorted_df.schema
    ).drop("_starts")


def _compute_ema_batches(
    spans: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_ema = dict.fromkeys(spans, 0.0)
    for batch in batches:
        # Series 0 continues the previous batch's last series, so prepend its last EMA as the seed.
        series_ids = np.cumsum(
            np.append(False, batch["_starts"].to_numpy(zero_copy_only=False))
        )
        for name, span in spans.items():
            values = pd.Series(np.append(last_ema[name], batch[name].to_numpy()))
            ema = (
                values.groupby(series_ids)
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
            )
            last_ema[name] = ema[-1]
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(ema[1:])
            )
        yield batch
