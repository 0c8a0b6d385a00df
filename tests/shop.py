"""A small synthetic retail dataset covering the edge cases that the jobs must handle."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright import schemas
from pricewright.sources.formats import create_local_dataframe

NAN = float("nan")
START_DATE = datetime(2024, 1, 1)
NUM_DAYS = 260
# 'Other' is an actual country value here, and 'Latecomia' enters the top five only through late-arriving lines.
COUNTRIES = {
    "Avalon": 30,
    "Isles, Outer": 14,
    "Other": 11,
    "": 9,
    "Côte": 7,
    "Latecomia": 4,
    "霧": 3,
    None: 2,
}
PRODUCTS = {
    "HOT": 2.5,
    "007": 9.0,
    "7": 40.0,
    'a,"b"\n': 1.2,
    "": 5.0,
    " pad ": 0.08,
    None: 15.0,
    "DEAR": 900.0,
}
HEADERS = list(schemas.REQUIRED_HEADERS)


def table(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def line(
    stock_code="MUG",
    day=0.5,
    quantity=1,
    unit_price=10.0,
    country="Avalon",
    **overrides,
) -> dict:
    """Build an invoice line dated ``day`` days after ``START_DATE`` and loaded an hour later."""
    sold_at = START_DATE + timedelta(days=day)
    keys = {
        "invoice_no": f"{int(day * 3)}",
        "stock_code": stock_code,
        "customer_id": "1",
        "country": country,
    }
    timestamps = {"invoice_date": sold_at, "loaded_at": sold_at + timedelta(hours=1)}
    return {
        **keys,
        **timestamps,
        "description": None,
        "quantity": quantity,
        "unit_price": unit_price,
        **overrides,
    }


def create_lines_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return create_local_dataframe(spark, lines, schemas.LOADED_LINES)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(
            schemas.TREES if name == "demand_trees" else schemas.INPUT_TABLES[name]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def invoice_lines() -> list[dict]:
    rng = random.Random(7)
    max_loaded_at = START_DATE + timedelta(days=NUM_DAYS + 1)

    def make_sale(code, base_price, first_day=0, last_day=NUM_DAYS, **overrides):
        factor = rng.choice([0.7, 0.85, 1, 1, 1.2, 1.4])
        quantity = max(
            1,
            round(30 / math.sqrt(base_price) * factor**-2 * rng.lognormvariate(0, 0.3)),
        )
        overrides = {
            "country": rng.choices(list(COUNTRIES), COUNTRIES.values())[0],
            **overrides,
        }
        customer = rng.choice(["1", "1", "2", "3", "", None])
        day = round(rng.uniform(first_day, last_day) * 96) / 96
        return line(
            code,
            day,
            quantity,
            round(base_price * factor, 2),
            customer_id=customer,
            **overrides,
        )

    lines = [
        make_sale(code, price)
        for code, price in PRODUCTS.items()
        for _ in range(1500 if code == "HOT" else 260)
    ]
    lines += [make_sale("NEW", 6.0, first_day=NUM_DAYS - 50) for _ in range(170)]
    lines += [make_sale("GONE", 3.0, last_day=100) for _ in range(120)]
    lines += [
        make_sale("FLAT", 4.0) | {"unit_price": 4.1, "quantity": 3} for _ in range(110)
    ]
    lines += [make_sale("RARE", 8.0) for _ in range(25)]
    lines += [
        line("SIXTY", day + 0.4, 2, 3 + day % 3)
        for day in range(NUM_DAYS - 60, NUM_DAYS)
    ]
    lines += [
        line("FIFTY-NINE", day + 0.4) for day in range(NUM_DAYS - 58, NUM_DAYS + 1)
    ]
    skewed_counts = {"Avalon": 90, "Other": 1, "Isles, Outer": 3, "": 6}
    lines += [
        make_sale("LOCAL", 7.0, country=country)
        for country, count in skewed_counts.items()
        for _ in range(count)
    ]
    lines += [
        make_sale("HOT", 2.5, country="Latecomia", loaded_at=max_loaded_at)
        for _ in range(220)
    ]
    for late_line in rng.sample(lines, 200):
        late_line["loaded_at"] = min(
            late_line["loaded_at"] + timedelta(days=rng.randint(1, 120)), max_loaded_at
        )

    edge_cases = [
        *({"invoice_no": text} for text in ("c1", " C1", "nan", "", None)),
        *({"quantity": quantity} for quantity in (0, -4, None, 10**9)),
        *(
            {"unit_price": price}
            for price in (NAN, None, 0.0, -1.0, 0.009, 0.01, 2500.0)
        ),
        {"invoice_date": None},
        {"stock_code": "nan"},
        {"country": "Unknown"},
        {"description": "two\nlines"},
        {"loaded_at": max_loaded_at},
        {"loaded_at": max_loaded_at - timedelta(days=14)},
        {"invoice_date": datetime(2024, 3, 10, 2, 30)},
        {},
    ]
    edge_case_lines = [
        rng.choice(lines[:3000]) | overrides
        for overrides in edge_cases
        for _ in range(3)
    ]
    cancellations = [
        sale
        | {"invoice_no": "C9", "quantity": rng.choice([-1, -2, -500, 3, 0, None])}
        | {
            "invoice_date": sale["invoice_date"]
            + timedelta(days=rng.choice([-300, 0, 0.1, 2, 9, 60]))
        }
        for sale in rng.sample(lines, 400)
    ]
    return lines + edge_case_lines + edge_case_lines[::2] + cancellations


def demand_trees() -> list[dict]:
    """Generate a single-leaf base tree followed by random trees in which demand tends to fall as price rises."""
    rng = random.Random(11)
    ranges = {
        "rolling_qty_7": (1, 60),
        "rolling_price_7": (0, 30),
        "rolling_price_change_7": (-0.1, 0.2),
        "dow": (0, 6),
        "month": (1, 12),
        "is_weekend": (0, 1),
        "country_top=Isles, Outer": (0, 1),
        "country_top=": (0, 1),
        "country_top=Nowhere": (0, 1),
    }

    def build_subtree(nodes: list, depth: int, base_value: float) -> int:
        node_index = len(nodes)
        nodes.append({"feature": None, "leaf_value": base_value + rng.gauss(0, 0.02)})
        if depth and rng.random() < 0.93:
            feature, bounds = (
                ("log_price", (-3, 5))
                if rng.random() < 0.55
                else rng.choice(list(ranges.items()))
            )
            step = 0.05 if feature == "log_price" else 0
            children = {
                "right_node": build_subtree(nodes, depth - 1, base_value - step)
            }
            children["left_node"] = build_subtree(nodes, depth - 1, base_value + step)
            nodes[node_index] = {
                "feature": feature,
                "threshold": rng.uniform(*bounds),
                **children,
            }
        return node_index

    trees = [[{"feature": None, "leaf_value": 2.6}], *([] for _ in range(23))]
    for nodes in trees[1:]:
        build_subtree(nodes, 5, 0.0)
    return [{"tree_id": 100 - i, "nodes": nodes} for i, nodes in enumerate(trees)]


def _to_records(schema: StructType, *rows: tuple) -> list[dict]:
    return [dict(zip(schema.names, row, strict=True)) for row in rows]


def _build_sheet_tables() -> dict[str, list[dict]]:
    aliased = [
        "Country ",
        "Price",
        None,
        "  Invoice\t",
        "Price",
        "StockCode",
        "",
        "Quantity",
        "InvoiceDate",
        "Till",
    ]
    headers = _to_records(
        schemas.INPUT_TABLES["sheet_headers"],
        (1, 1, HEADERS),
        (2, 2, aliased),
        (3, 2, ["Customer ID", "Description", "CustomerID", " "]),
        (4, 3, ["price", "COUNTRY", *HEADERS[:5]]),
        (5, 3, []),
    )
    quantities = [
        "12",
        " 12.0 ",
        "-3.",
        "+4",
        "1.5",
        "2,55",
        "1e3",
        " ",
        str(2**63 - 1),
        str(2**63),
        "",
        None,
    ]
    dates = [
        "2024-02-29",
        "2024-02-30 10:00:00",
        "2024-03-10T02:30",
        "2024-01-05 24:00",
        " 2024-01-05 09:00:07\t",
    ]
    dates += [
        "2024-1-5",
        "45000",
        "2024-01-05 09:00:60",
        "2024-01-05 09:00:00Z",
        "0000-01-01",
        None,
    ]
    prices = ["2.55", ".5", "-1", "NaN", "1.2.3", " 7 ", None]
    mixed_format_rows = [
        (
            1,
            row,
            [
                "C1",
                " 007",
                "",
                quantities[row % 12],
                dates[row % 11],
                prices[row % 7],
                None,
                "Avalon",
            ],
        )
        for row in range(2, 200)
    ]
    rows = _to_records(
        schemas.INPUT_TABLES["sheet_rows"],
        *mixed_format_rows,
        (1, 200, []),
        (1, 201, ["", None, ""]),
        (1, 202, ["short"]),
        (
            2,
            2,
            [
                "Côte",
                "3",
                "x",
                "9",
                "ignored",
                "A",
                "x",
                "2",
                "2024-01-05",
                "x",
                "beyond the header",
            ],
        ),
        (2, 3, [None, None, "only in unused columns", None, "4"]),
        (3, 2, ["17", "note", "18"]),
        (4, 2, ["1", "Avalon", "1", "A", "", "1", "2024-01-05"]),
        (99, 2, ["no such sheet"]),
    )
    return {"sheet_headers": headers, "sheet_rows": rows}


def edge_case_tables() -> dict[str, list[dict]]:
    proposals = _to_records(
        schemas.PRICE_LIST,
        *[
            ("HOT", "Avalon", price)
            for price in (2.0, 2.0, 3.5, 0.0, -1.0, NAN, None, 1e9)
        ],
        ("007", "Isles, Outer", 8.0),
        ("7", "Avalon", NAN),
        ('a,"b"\n', "Other", 1.0),
        ("", "", 5.5),
        (None, None, 5.5),
        (None, "Avalon", 1.0),
        (None, "Avalon", 2.0),
        (None, None, None),
        ("nan", "Avalon", 14.0),
        (" pad ", "avalon", 0.1),
        ("NEW", "Avalon", 7.0),
        ("NEVER", "Côte", 1.0),
    )
    costs = _to_records(
        schemas.INPUT_TABLES["unit_costs"],
        (1, "HOT", date(2024, 2, 1), 1.0),
        (3, "HOT", date(2024, 5, 1), 1.4),
        (2, "HOT", date(2024, 5, 1), 1.9),
        (4, "HOT", date(2024, 3, 1), 1.2),
        (5, "HOT", date(2030, 1, 1), 9.0),
        *[
            (6 + i, "HOT", date(2024, 6, 1), cost)
            for i, cost in enumerate((NAN, None, 0.0, -1.0))
        ],
        (10, "007", date(2020, 1, 1), 9000.0),
        (11, None, date(2024, 1, 1), 1.0),
        (12, "7", None, 1.0),
        (13, "", START_DATE.date() + timedelta(days=NUM_DAYS - 1), 2.0),
    )
    limits = _to_records(
        schemas.INPUT_TABLES["sku_limits"],
        ("HOT", 2.5, None),
        ("007", NAN, 0),
        ("7", 1e6, -3),
        ("GONE", 4.9, 100),
        ("NEW", 0.5, 30),
        ("FLAT", None, 2),
        ("SIXTY", -1.0, 10**6),
        (" pad ", 0.1, 750),
        ("nan", 15.0, 12),
    )
    tables = {"price_proposals": proposals, "unit_costs": costs, "sku_limits": limits}
    return {
        "invoice_lines": invoice_lines(),
        "demand_trees": demand_trees(),
        **tables,
        **_build_sheet_tables(),
    }
