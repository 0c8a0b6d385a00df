"""Test reading and backtesting buyer-edited CSV price lists. All test data is synthetic."""

import pytest

from pricewright import cli
from pricewright.plans.price_lists import backtest_csv_lists
from pricewright.plans.stages import PricingRun
from pricewright.sources.price_lists import InvalidPriceListError, read_price_list
from tests.events import traffic

EDITED_CSV = (
    "\ufeffrecommended_price,note, country_top ,,stock_code,note,stock_code\r\n"
    ' 8.5 ,"see ""me"",\r\nplease","Isles, Outer",,007,x,ignored\r\n'
    '8.50,again,"Isles, Outer",,007\r\n'
    ",,Avalon,, pad \r\n"
)


def write_csv(tmp_path, content: str, name: str = "list") -> str:
    (tmp_path / f"{name}.csv").write_bytes(content.encode())
    return str(tmp_path / f"{name}.csv")


def test_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    expected = [
        ("007", "Isles, Outer", 8.5),
        ("007", "Isles, Outer", 8.5),
        (" pad ", "Avalon", None),
    ]
    assert read_price_list(spark, write_csv(tmp_path, EDITED_CSV)).collect() == expected


def test_errors_report_missing_columns_and_unparseable_prices(spark, tmp_path):
    with pytest.raises(
        InvalidPriceListError, match=r"\['country_top', 'recommended_price'\]"
    ):
        read_price_list(spark, write_csv(tmp_path, "stock_code,price\n"))
    with pytest.raises(Exception, match="is no number: 2,55"):
        read_price_list(
            spark,
            write_csv(
                tmp_path, 'stock_code,country_top,recommended_price\nA,UK,"2,55"'
            ),
        ).collect()


def test_rejects_mismatched_headers_across_files(spark, tmp_path):
    write_csv(tmp_path, "stock_code,country_top,recommended_price\nA,UK,1", "first")
    write_csv(tmp_path, "country_top,stock_code,recommended_price\nUK,B,2", "second")
    with pytest.raises(Exception, match="header does not conform"):
        read_price_list(spark, str(tmp_path)).collect()


def test_backtests_price_lists_via_cli_and_in_batch(
    spark, shop_dir, shop_panel, tmp_path
):
    contents = {"edited": EDITED_CSV, "empty": "", "bad": "a,b"}
    csv_paths = {
        name: write_csv(tmp_path, text, name) for name, text in contents.items()
    }
    run = PricingRun(
        spark, str(tmp_path / "run"), saved_model=f"{shop_dir}/demand_trees.parquet"
    )
    path_args = [
        "--input",
        f"{shop_dir}/invoice_lines.parquet",
        "--output",
        run.folder,
        "--model",
        run.saved_model,
    ]
    assert (
        cli.main(
            [
                "run",
                *path_args,
                "--stages",
                "prepare",
                "evaluate",
                "--prices",
                csv_paths["edited"],
            ]
        )
        == 0
    )

    edited, empty, bad, missing = backtest_csv_lists(
        run, csv_paths | {"missing": str(tmp_path / "nowhere")}
    ).collect()
    holdout = shop_panel[shop_panel.is_holdout]
    matched_count = len(
        holdout.query("stock_code == '007' and country_top == 'Isles, Outer'")
    )
    assert edited[:4] == ("edited", "ok", len(holdout), matched_count)
    assert edited[5:] == pytest.approx(run.backtest_summary().first()[2:])
    assert (
        run.backtest_detail("edited").filter("recommended_price = 8.5").count()
        == matched_count
        > 0
    )
    assert empty[1:4] == missing[1:4] == ("ok", len(holdout), 0)
    assert run.backtest_detail("missing").filter("recommended_price != price").isEmpty()
    assert bad == ("bad", "rejected", *[None] * 7)


def test_additional_price_lists_do_not_rescan_panel(spark, shop_dir, tmp_path):
    run = PricingRun(
        spark, str(tmp_path / "run"), saved_model=f"{shop_dir}/demand_trees.parquet"
    )
    run.prepare(f"{shop_dir}/invoice_lines.parquet")
    path = write_csv(tmp_path, EDITED_CSV)
    with traffic(spark) as one_list_metrics:
        (single_result,) = backtest_csv_lists(run, {"first": path}).collect()
    with traffic(spark) as two_list_metrics:
        _, second_result = backtest_csv_lists(
            run, {"first": path, "second": path}
        ).collect()
    assert (
        two_list_metrics.rows_read(run.path("panel"))
        == one_list_metrics.rows_read(run.path("panel"))
        > 0
    )
    assert second_result[2:] == pytest.approx(single_result[2:])
