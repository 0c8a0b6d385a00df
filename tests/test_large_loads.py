"""Test that large loads use bounded partition sizes and avoid redundant shuffles."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pricewright import Settings, session
from pricewright.operators import backtest, cleaning, panel
from pricewright.operators.holdout import split_by_time
from pricewright.operators.pricing import build_contexts_from_panel, recommend
from pricewright.plans.inputs import Inputs
from pricewright.plans.runs import prepare_panel
from pricewright.plans.stages import PricingRun
from pricewright.sources import files
from pricewright.sources.scratch import materialize
from pricewright.streaming.lines import LiveDistinctLines
from pricewright.streaming.panel import LivePanel
from pricewright.streaming.prices import LivePrices
from tests import shop
from tests.compare import assert_tables_equal
from tests.events import traffic

PRODUCTS, DAYS = 60, 100
NUM_ROWS = PRODUCTS * DAYS
ROWS_PER_TASK = 1_000
TWO_BUCKET_SETTINGS = Settings(state_buckets=2)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", ROWS_PER_TASK)


def create_lines_for_days(spark, days):
    lines = [
        shop.line(str(sku), day, 1 + (sku + day) % 5)
        for sku in range(PRODUCTS)
        for day in days
    ]
    return materialize(shop.create_lines_df(spark, lines).coalesce(1))


@pytest.fixture
def many_lines(spark, tmp_path, monkeypatch, as_if_large):
    """Return inputs that need far more tasks than the session has shuffle partitions."""
    inputs = Inputs(spark, str(tmp_path))
    create_lines_for_days(spark, range(DAYS)).write.parquet(
        inputs.path("invoice_lines")
    )
    num_tasks = 8 * session.get_shuffle_partitions(spark)
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", NUM_ROWS // num_tasks or 1)
    monkeypatch.setattr(
        session,
        "MAX_BYTES_PER_TASK",
        files.get_visible_bytes(spark, inputs.path("invoice_lines")) / num_tasks,
    )
    return inputs


def test_initial_aggregation_partitions_scale_with_input_size(spark, many_lines):
    original_conf = spark.conf.getAll
    with traffic(spark) as metrics:
        stored_df = prepare_panel(spark, many_lines.data_dir)
    assert metrics.most_rows_received < NUM_ROWS / 10
    assert spark.conf.getAll == original_conf
    assert_tables_equal(stored_df, many_lines.panel())


def test_training_split_uses_bounded_partitions_and_caller_session(spark, many_lines):
    with traffic(spark) as metrics:
        split = many_lines.training_split()
    assert metrics.most_rows_received < NUM_ROWS / 10
    assert split.panel.sparkSession is spark
    assert_tables_equal(split.panel, many_lines.panel())


def test_price_list_backtest_partitions_scale_with_panel_size(
    spark, shop_dir, tmp_path, monkeypatch, as_if_large
):
    run = PricingRun(
        spark, str(tmp_path / "run"), saved_model=f"{shop_dir}/demand_trees.parquet"
    )
    create_lines_for_days(spark, range(DAYS)).write.parquet(str(tmp_path / "lines"))
    run.prepare(str(tmp_path / "lines"))
    prices = materialize(
        run.panel()
        .selectExpr("stock_code", "country_top", "9D AS recommended_price")
        .distinct()
    )
    num_tasks = 8 * session.get_shuffle_partitions(spark)
    monkeypatch.setattr(
        session,
        "MAX_BYTES_PER_TASK",
        files.get_total_bytes(spark, run.path("panel")) / num_tasks,
    )
    with traffic(spark) as metrics:
        matched_count = run.evaluate(prices)
    assert metrics.most_rows_received < matched_count / 10
    priced_df = backtest.build_holdout(split_by_time(run.panel())).withColumn(
        "recommended_price", lit(9.0)
    )
    assert_tables_equal(
        run.backtest_detail(), backtest.backtest_detail(priced_df, run.model())
    )


def test_cloned_session_scales_partitions_and_preserves_other_config(
    spark, as_if_large
):
    cloned_session = session.clone_session_for_size(
        spark, 10_000 * session.MAX_BYTES_PER_TASK
    )
    assert int(cloned_session.conf.get("spark.sql.shuffle.partitions")) >= 10_000
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.checkpoint.dir",
    ):
        assert cloned_session.conf.get(key) == spark.conf.get(key)
    assert session.clone_session_for_size(spark, session.MAX_BYTES_PER_TASK) is spark


def test_sorted_panel_has_bounded_range_partitions(spark):
    sales = cleaning.sales(create_lines_for_days(spark, range(DAYS)))
    sorted_df = panel.build_sorted_panel(
        materialize(panel.aggregate_country_days(sales))
    )
    assert (
        sorted_df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
        <= 2 * ROWS_PER_TASK
    )
    assert_tables_equal(sorted_df, panel.build_panel(sales))


def test_sorted_panel_has_no_aggregation_after_range_partitioning(spark, capsys):
    countries = ["Avalon", "Avalon", "Avalon", "Other", "Other", "Borduria", None]
    lines = [
        shop.line("MUG", day, 1 + n, 2.0 + n, country)
        for day in range(3)
        for n, country in enumerate(countries)
    ]
    sales = cleaning.sales(
        shop.create_lines_df(spark, [*lines, shop.line(invoice_date=None)])
    )
    settings = Settings(top_countries=2, min_obs=1)
    sorted_df = panel.build_sorted_panel(
        materialize(panel.aggregate_country_days(sales)), settings
    )
    sorted_df.explain()
    assert (
        "Aggregate"
        not in capsys.readouterr().out.partition("Exchange rangepartitioning")[0]
    )
    assert_tables_equal(sorted_df, panel.build_panel(sales, settings))


def test_deduplication_shuffles_lines_for_new_days_once(spark, tmp_path):
    live = LiveDistinctLines(spark, str(tmp_path), TWO_BUCKET_SETTINGS)
    lines = create_lines_for_days(spark, range(DAYS))
    live.load("first", materialize(lines.orderBy("invoice_date").limit(PRODUCTS)))
    with traffic(spark) as metrics:
        live.load("all", lines)
    assert metrics.rows_shuffled < 1.5 * NUM_ROWS
    assert live.read().select("line_count", "distinct_lines").distinct().collect() == [
        (DAYS + 1, DAYS)
    ]
    assert live.lines.read().count() == live.fingerprints.read().count() == NUM_ROWS


def test_panel_refresh_shuffles_history_once(spark, tmp_path):
    live = LivePanel(spark, str(tmp_path), TWO_BUCKET_SETTINGS)
    history_df = create_lines_for_days(spark, range(DAYS))
    late_df = create_lines_for_days(spark, [DAYS - 2, DAYS])
    live.load("history", history_df)
    with traffic(spark) as metrics:
        live.load("late", late_df)
    assert metrics.rows_shuffled < 2 * NUM_ROWS
    assert_tables_equal(
        live.read(), panel.build_panel(cleaning.sales(history_df.union(late_df)))
    )


def test_repricing_shuffles_history_once(spark, shop_dir, tmp_path):
    live = LivePrices(
        spark, str(tmp_path), Inputs(spark, shop_dir).saved_model(), TWO_BUCKET_SETTINGS
    )
    history_df = create_lines_for_days(spark, range(DAYS))
    late_df = create_lines_for_days(spark, [DAYS - 2, DAYS])
    live.load("history", history_df)
    with traffic(spark) as metrics:
        live.load("late", late_df)
    assert metrics.rows_shuffled < 1.5 * NUM_ROWS
    rebuilt_df = panel.build_panel(cleaning.sales(history_df.union(late_df)))
    assert_tables_equal(
        live.read(), recommend(build_contexts_from_panel(rebuilt_df), live.model)
    )
