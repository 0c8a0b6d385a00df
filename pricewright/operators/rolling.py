"""Vectorized computation of the panel's rolling means for one partition of products."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rolling window size in rows (days with sales) per series, regardless of calendar gaps.
ROLLING_ROWS = 7
ROLLING_MEANS = {
    "rolling_qty_7": "qty",
    "rolling_price_7": "price",
    "rolling_price_change_7": "price_change",
}
ROWS_PER_BATCH = 10_000


def _rank_strings(strings: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each string in byte order."""
    encoded = strings.combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)
        .take(encoded.indices.to_numpy())
    )


def _compute_rolling_means(values: np.ndarray, preceding_rows: np.ndarray) -> pa.Array:
    """Compute sliding-window means, summing oldest to newest and skipping missing values to match Spark."""
    not_null = ~np.isnan(values)
    totals = np.zeros(len(values))
    counts = np.zeros(len(values), np.int8)
    for lag in reversed(range(ROLLING_ROWS)):
        valid_mask = not_null[: -lag or None] & (preceding_rows[lag:] >= lag)
        np.add(totals[lag:], values[: -lag or None], out=totals[lag:], where=valid_mask)
        counts[lag:] += valid_mask
    return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)


def rolled_products(
    min_obs: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield daily rows in key order with ``ROLLING_MEANS``, dropping products with fewer than ``min_obs`` rows.

    ``batches`` must contain every row of each product it includes.
    """
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    daily_sales = pa.Table.from_batches(non_empty_batches)
    product_ids = _rank_strings(daily_sales["stock_code"])
    market_ids = _rank_strings(daily_sales["country_top"])
    series_ids = product_ids * (market_ids.max() + 1) + market_ids
    order = np.lexsort(
        (daily_sales["sale_date"].cast(pa.int32()).to_numpy(), series_ids)
    )
    order = order[np.bincount(product_ids)[product_ids[order]] >= min_obs]
    daily_sales, positions = daily_sales.take(order), np.arange(
        len(order), dtype=np.int32
    )
    preceding_rows = positions - np.maximum.accumulate(
        positions * (np.diff(series_ids[order], prepend=0) != 0)
    )

    values = {
        name: daily_sales[name].to_numpy().astype(float) for name in ("qty", "price")
    }
    prev_price = np.roll(values["price"], 1)
    comparable = (
        (preceding_rows > 0) & (np.abs(prev_price) > 0) & ~np.isnan(values["price"])
    )
    values["price_change"] = (
        np.divide(
            values["price"], prev_price, out=np.ones(len(daily_sales)), where=comparable
        )
        - 1
    )
    for name, source in ROLLING_MEANS.items():
        daily_sales = daily_sales.append_column(
            name, _compute_rolling_means(values[source], preceding_rows)
        )
    yield from daily_sales.to_batches(ROWS_PER_BATCH)
