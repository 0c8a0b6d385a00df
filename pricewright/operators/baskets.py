"""Market basket analysis: co-purchased products and their cross-price elasticities."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from pricewright.operators.cleaning import MISSING_CODE
from pricewright.operators.history import flag_price_outliers
from pricewright.operators.ordering import OrderedRows
from pricewright.operators.skew import salted_join
from pricewright.schemas import DOUBLE, LONG, SERIES_KEYS, TEXT, record
from pricewright.session import compute_partition_count
from pricewright.sources.scratch import materialize, workspace

PAIR_KEYS = ["stock_code", "companion_code"]
DEFAULT_COMPANION_COUNT = 5
LARGE_BASKET_THRESHOLD = 500
PAIRS_PER_BLOCK = 2_000_000
DAYS_PER_BLOCK = 400_000
MIN_OBSERVATIONS = 60
MIN_PRICE_VARIATION = 1e-6
MAX_SQUARED_CORRELATION = 0.999
MOMENTS = {
    "own": ("log_price", "log_price"),
    "other": ("other_price", "other_price"),
    "joint": ("log_price", "other_price"),
    "own_qty": ("log_price", "log_qty"),
    "other_qty": ("other_price", "log_qty"),
}
MARKET_MOMENTS_SCHEMA = record(
    stock_code=TEXT,
    companion_code=TEXT,
    observations=LONG,
    **dict.fromkeys(MOMENTS, DOUBLE),
)


def _assign_product_numbers(codes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each product an integer ``number`` in stock code order. Odd numbers mark products in a large basket."""
    ranked = OrderedRows.by(codes, "stock_code").accumulate({"place": lit(1)}).rows
    number = 2 * col("place") + col("large").isNotNull().cast("int")
    return ranked.join(memberships, "stock_code", "left").select(
        "stock_code", number.cast("int").alias("number")
    )


def _partition_pairs(
    blocks: int, parts_of: dict[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate product pairs for each chunk of baskets, yielding one row of two parallel arrays per block.

    Pairs are hash-partitioned by product. Hot products are salted by companion across the number of blocks given in
    ``parts_of``. In both cases, all occurrences of a pair land in the same block.
    """
    hot_products = pd.Index(list(parts_of), dtype=np.int32)
    salt_counts = np.array([*parts_of.values(), 1], np.int32)
    for batch in batches:
        pair_counts = pc.list_value_length(batch[0]).to_numpy().astype(np.int64) ** 2
        for rows in np.split(
            np.arange(len(batch)),
            np.flatnonzero(np.diff(pair_counts.cumsum() // PAIRS_PER_BLOCK)) + 1,
        ):
            baskets = batch[0].take(rows)
            items, item_baskets = baskets.flatten().to_numpy(), baskets.take(
                baskets.value_parent_indices()
            )
            item_idx, companions = (
                item_baskets.value_parent_indices().to_numpy(),
                item_baskets.flatten().to_numpy(),
            )
            base_block = (pd.util.hash_array(items) % blocks).astype(np.int32)
            block = (
                base_block[item_idx]
                + (companions >> 1)
                % salt_counts[hot_products.get_indexer(items)][item_idx]
            ) % blocks
            order = np.argsort(block.astype(np.min_scalar_type(blocks)), kind="stable")
            offsets = np.append(0, np.bincount(block)).cumsum(dtype=np.int32)
            pair_arrays = [
                pa.ListArray.from_arrays(offsets, side[order])
                for side in (items[item_idx], companions)
            ]
            partitioned = pa.record_batch(
                [np.arange(len(offsets) - 1), *pair_arrays],
                names=["block", "numbers", "others"],
            )
            yield partitioned.filter(np.diff(offsets) > 0)


def _count_pairs(block: pa.Table, top_n: int) -> pa.Table:
    """Count a block's pairs, keeping the ``top_n`` per product and any whose count large baskets may still increase."""
    product, companion = (
        pc.list_flatten(block[name]).to_numpy() for name in ("numbers", "others")
    )
    pairs, basket_counts = np.unique(
        ((product.astype(np.int64) << 32) | companion)[product != companion],
        return_counts=True,
    )
    product = pairs >> 32
    companion = pairs & 0xFFFFFFFF
    rank_order = np.argsort((product << 32) - basket_counts, kind="stable")
    keep_mask = (product & companion & 1).astype(bool)
    keep_mask[
        rank_order[np.arange(len(pairs)) - np.searchsorted(product, product) < top_n]
    ] = True
    return pa.table(
        {
            "number": product[keep_mask],
            "other": companion[keep_mask],
            "ordinary": basket_counts[keep_mask],
        }
    )


def _count_regular_basket_pairs(
    baskets: DataFrame, product_numbers: DataFrame, top_n: int
) -> DataFrame:
    """Return exact regular-basket counts for the pairs that can reach the ``top_n``. Other pairs produce no rows."""
    basket_items = baskets.select(size("numbers").alias("size"), "numbers").withColumn(
        "number", explode("numbers")
    )
    total_pairs = baskets.agg(F.sum(size("numbers") ** 2)).first()[0] or 0
    blocks = compute_partition_count(baskets.sparkSession, total_pairs, PAIRS_PER_BLOCK)
    # Each salt bucket holds a quarter of a block, so at most four products per block are collected to the driver.
    salt_counts = basket_items.groupBy("number").agg(
        ceil(F.sum("size") * 4 / PAIRS_PER_BLOCK).alias("parts")
    )
    partition_fn = partial(
        _partition_pairs, blocks, dict(salt_counts.where("parts > 1").collect())
    )
    partitioned = baskets.mapInArrow(
        partition_fn, "block long, numbers array<int>, others array<int>"
    ).repartition(blocks, "block")
    pair_counts = partitioned.groupBy("block").applyInArrow(
        lambda block: _count_pairs(block, top_n),
        "number long, other long, ordinary long",
    )
    with_codes = pair_counts.join(
        product_numbers.toDF("companion_code", "other"), "other"
    ).join(product_numbers, "number")
    return with_codes.select(*PAIR_KEYS, "ordinary")


def _find_large_basket_pairs(
    items: DataFrame, memberships: DataFrame, top_n: int
) -> DataFrame:
    """Return the candidate pairs that can reach the ``top_n`` through large baskets alone.

    Products in the same set of large baskets have equal counts there, and ties are broken by stock code. Only the first
    ``top_n + 1`` of each such group are candidates, so an invoice listing the whole catalogue has linear rather than
    quadratic cost.
    """
    rank = row_number().over(Window.partitionBy("large").orderBy("stock_code"))
    top_per_group = memberships.withColumn("place", rank).where(
        col("place") <= top_n + 1
    )
    candidates = top_per_group.select(
        explode("large").alias("invoice_no"), col("stock_code").alias("companion_code")
    )
    return salted_join(items, candidates, ["invoice_no"]).select(
        *PAIR_KEYS, lit(0).alias("ordinary")
    )


def find_top_companions(
    lines: DataFrame,
    products: DataFrame,
    top_n: int = DEFAULT_COMPANION_COUNT,
    large: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each product's ``top_n`` companions by number of shared invoices, breaking ties by stock code.

    Lines without an invoice number are ignored. Baskets with more than ``large`` products are still counted exactly,
    but without enumerating their pairs.
    """
    with workspace(lines.sparkSession) as store:
        purchases = lines.where(col("invoice_no") != MISSING_CODE).select(
            "invoice_no", "stock_code"
        )
        codes = store(products.select("stock_code").distinct())
        long_invoices = store(
            purchases.groupBy("invoice_no")
            .count()
            .where(col("count") > large)
            .drop("count")
        )
        long_invoice_items = store(
            purchases.join(long_invoices, "invoice_no", "left_semi")
            .distinct()
            .join(codes, "stock_code")
        )
        large_baskets = store(
            long_invoice_items.groupBy("invoice_no")
            .count()
            .where(col("count") > large)
            .drop("count")
        )
        large_basket_items = long_invoice_items.join(
            large_baskets, "invoice_no", "left_semi"
        )
        memberships = store(
            large_basket_items.groupBy("stock_code").agg(
                sort_array(collect_list("invoice_no")).alias("large")
            )
        )

        product_numbers = store(_assign_product_numbers(codes, memberships))
        items = salted_join(
            purchases.join(large_baskets, "invoice_no", "left_anti"),
            product_numbers,
            ["stock_code"],
        )
        baskets = (
            items.groupBy("invoice_no")
            .agg(collect_set("number").alias("numbers"))
            .drop("invoice_no")
        )
        pairs = _count_regular_basket_pairs(
            store(baskets.where(size("numbers") > 1)), product_numbers, top_n
        )
        pairs = pairs.union(
            _find_large_basket_pairs(large_basket_items, memberships, top_n)
        ).where("stock_code != companion_code")
        pair_counts = pairs.groupBy(*PAIR_KEYS).agg(F.sum("ordinary").alias("ordinary"))
        joined = pair_counts.join(
            memberships.toDF("companion_code", "its_large"), "companion_code", "left"
        )
        shared_large_count = coalesce(
            array_size(array_intersect("large", "its_large")), lit(0)
        )
        totals = joined.join(memberships, "stock_code", "left").withColumn(
            "shared_baskets", col("ordinary") + shared_large_count
        )
        rank = row_number().over(
            Window.partitionBy("stock_code").orderBy(
                desc("shared_baskets"), "companion_code"
            )
        )
        ranked = totals.select(
            *PAIR_KEYS, rank.alias("companion_rank"), "shared_baskets"
        )
        return materialize(ranked.where(col("companion_rank") <= top_n))


def _compute_comoment(
    pair_idx: np.ndarray, x: np.ndarray, y: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Return the sum of ``(x - mean(x)) * (y - mean(y))`` per pair, ignoring rows where either value is NaN."""
    if (is_missing := np.isnan(x + y)).any():
        pair_idx, x, y = pair_idx[~is_missing], x[~is_missing], y[~is_missing]
    row_counts = np.maximum(np.bincount(pair_idx, minlength=num_pairs), 1)
    dx, dy = (
        values - (np.bincount(pair_idx, values, num_pairs) / row_counts)[pair_idx]
        for values in (x, y)
    )
    return np.bincount(pair_idx, dx * dy, num_pairs).astype(float)


def _compute_market_moments(own: pa.Table, offered: pa.Table) -> pa.Table:
    """Compute the moments of each product-companion pair in one block and market, over the days both sold."""

    def flatten_field(series: pa.Table, name: str) -> np.ndarray:
        return pc.struct_field(pc.list_flatten(series["days"]), name).to_numpy()

    if not (len(own) and len(offered)):
        return pa.table({})
    product_idx = pc.list_parent_indices(own["companions"])
    companion_codes = pc.list_flatten(own["companions"])
    pairs = own.select(["stock_code", "days"]).take(product_idx)
    pair_idx = pc.list_parent_indices(pairs["days"]).to_numpy()
    companion_idx = (
        pc.index_in(companion_codes, offered["companion_code"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    companion_day_keys = (
        pc.list_parent_indices(offered["days"]).to_numpy() << 32
    ) + flatten_field(offered, "day")
    match_idx = pd.Index(companion_day_keys).get_indexer(
        (companion_idx[pair_idx] << 32) + flatten_field(pairs, "day")
    )
    matched_rows = np.flatnonzero(match_idx >= 0)
    values = {
        name: flatten_field(pairs, name)[matched_rows]
        for name in ("log_price", "log_qty")
    }
    values["other_price"], pair_idx = (
        flatten_field(offered, "log_price")[match_idx[matched_rows]],
        pair_idx[matched_rows],
    )
    moments = [
        _compute_comoment(pair_idx, values[x], values[y], len(pairs))
        for x, y in MOMENTS.values()
    ]
    observations = np.bincount(pair_idx, minlength=len(pairs))
    return pa.table(
        [pairs["stock_code"], companion_codes, observations, *moments],
        names=MARKET_MOMENTS_SCHEMA.names,
    )


def cross_price_effects(pairs: DataFrame, panel: DataFrame) -> DataFrame:
    """Add own- and cross-price elasticities to each pair by regressing the product's log demand on both log prices.

    The regression has an intercept per market and uses the days on which both products sold in the same market,
    excluding price outliers. Elasticities are null with too few ``observations``, a constant price or collinear prices.

    Series are shuffled as arrays: once for a product, and once per block that references it for a companion.
    """
    inliers = flag_price_outliers(panel).where(col("side").isNull())
    day = struct(unix_date("sale_date").alias("day"), "log_price", "log_qty")
    series = materialize(
        inliers.groupBy(*SERIES_KEYS).agg(collect_list(day).alias("days"))
    )
    blocks = compute_partition_count(panel.sparkSession, panel.count(), DAYS_PER_BLOCK)
    block = pmod(xxhash64("stock_code"), blocks)
    companion_lists = pairs.groupBy("stock_code").agg(
        collect_list("companion_code").alias("companions")
    )
    product_series = series.join(companion_lists, "stock_code").withColumn(
        "block", block
    )
    block_companions = pairs.select(block.alias("block"), "companion_code").distinct()
    companion_series = block_companions.join(
        series.toDF("companion_code", "country_top", "days"), "companion_code"
    )
    cogrouped = product_series.groupBy("block", "country_top").cogroup(
        companion_series.groupBy("block", "country_top")
    )
    market_moments = cogrouped.applyInArrow(
        _compute_market_moments, MARKET_MOMENTS_SCHEMA
    )
    pair_moments = market_moments.groupBy(*PAIR_KEYS).agg(
        *[F.sum(name).alias(name) for name in ["observations", *MOMENTS]]
    )

    own, other, joint, own_qty, other_qty = map(col, MOMENTS)
    is_identifiable = (least(own, other) >= MIN_PRICE_VARIATION) & (
        joint**2 <= MAX_SQUARED_CORRELATION * own * other
    )
    determinant = when(
        (col("observations") >= MIN_OBSERVATIONS) & is_identifiable,
        own * other - joint**2,
    )
    return pairs.join(pair_moments, PAIR_KEYS, "left").select(
        *pairs.columns,
        coalesce("observations", lit(0)).alias("observations"),
        ((own_qty * other - other_qty * joint) / determinant).alias("own_elasticity"),
        ((other_qty * own - own_qty * joint) / determinant).alias("cross_elasticity"),
    )
