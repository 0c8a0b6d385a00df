"""Global and per-product linear demand models."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    sin,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from pricewright.functions.numeric import log_price
from pricewright.models.base import DemandModel
from pricewright.models.evaluation import rolling_mean_prediction
from pricewright.models.features import TARGET, TrainingProfile, encode_country
from pricewright.operators.holdout import TimeSplit
from pricewright.schemas import DOUBLE, LONG, TEXT, record
from pricewright.sources import files
from pricewright.sources.formats import read_parquet, write_parquet

# Clip relative prices and price changes to this magnitude so that a mistyped price cannot distort the fit.
MAX_PRICE_CHANGE = 0.5
GLOBAL_L2_PENALTY = 1e-6
PRODUCT_L2_PENALTY = 0.3
PRODUCT_FITS_SCHEMA = record(
    stock_code=TEXT, sku_train_rows=LONG, intercept=DOUBLE, weights=ArrayType(DOUBLE)
)
_PRODUCT_FITS_ARROW_SCHEMA = to_arrow_schema(PRODUCT_FITS_SCHEMA)


def linear_terms(countries: Sequence[str]) -> list[Column]:
    """Transform the eight features into small, similarly scaled terms in which log demand is roughly linear."""

    def clip(change: Column) -> Column:
        return least(greatest(change, lit(-MAX_PRICE_CHANGE)), lit(MAX_PRICE_CHANGE))

    month_angle = col("month") * (2 * np.pi / 12)
    calendar_terms = [
        col("dow") / 6,
        col("is_weekend"),
        sin(month_angle) / 2,
        cos(month_angle) / 2,
    ]
    return [
        clip(col("log_price") - log_price(col("rolling_price_7"))),
        clip(col("rolling_price_change_7")),
        *[
            term / 5
            for term in [
                rolling_mean_prediction(),
                *calendar_terms,
                *encode_country(countries),
            ]
        ],
    ]


def _build_training_examples(
    train_df: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Label rows with their residual from the rolling mean, so a regularised fit shrinks towards that baseline."""
    residual = col(TARGET) - rolling_mean_prediction()
    return train_df.select(
        "stock_code",
        array(*linear_terms(countries)).alias("terms"),
        residual.alias("label"),
    )


def _linear_prediction(
    countries: Sequence[str],
    intercept: Column | float,
    weights: Column | Sequence[float],
) -> Column:
    weighted_terms = [
        term * weights[i] for i, term in enumerate(linear_terms(countries))
    ]
    return sum(weighted_terms, rolling_mean_prediction() + intercept)


@dataclass(frozen=True)
class LinearModel(DemandModel):
    """A single least-squares regression for all products."""

    countries: list[str]
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, split: TimeSplit) -> "LinearModel":
        countries = TrainingProfile.of(split, features=()).require_rows().countries
        examples_df = _build_training_examples(split.train, countries).select(
            array_to_vector("terms").alias("features"), "label"
        )
        model = LinearRegression(solver="normal", regParam=GLOBAL_L2_PENALTY).fit(
            examples_df
        )
        return cls(countries, model.intercept, model.coefficients.toArray().tolist())

    def line(self) -> Column:
        return _linear_prediction(self.countries, self.intercept, self.weights)

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.line())


def fit_product_regressions(
    train_df: DataFrame, countries: Sequence[str], min_rows: int
) -> DataFrame:
    """Fit a ridge regression for each product with enough rows. A product has at most one row per market and day."""

    def fit_product(examples: pa.Table) -> pa.Table:
        result = {
            "stock_code": examples["stock_code"][0].as_py(),
            "sku_train_rows": examples.num_rows,
        }
        if examples.num_rows >= min_rows:
            terms = (
                examples["terms"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(examples.num_rows, -1)
            )
            label = examples["label"].to_numpy()
            centred = terms - terms.mean(axis=0)
            weights = np.linalg.solve(
                centred.T @ centred + PRODUCT_L2_PENALTY * np.eye(terms.shape[1]),
                centred.T @ label,
            )
            result |= {
                "intercept": label.mean() - terms.mean(axis=0) @ weights,
                "weights": weights,
            }
        return pa.Table.from_pylist([result], _PRODUCT_FITS_ARROW_SCHEMA)

    return (
        _build_training_examples(train_df, countries)
        .groupBy("stock_code")
        .applyInArrow(fit_product, PRODUCT_FITS_SCHEMA)
    )


@dataclass(frozen=True)
class PerProductModel(DemandModel):
    """Regression coefficients keyed by stock code, with a shared fallback for products with little or no history."""

    products: DataFrame
    shared: LinearModel

    @classmethod
    def fit(cls, split: TimeSplit, min_rows: int) -> "PerProductModel":
        shared_model = LinearModel.fit(split)
        return cls(
            fit_product_regressions(split.train, shared_model.countries, min_rows),
            shared_model,
        )

    def save(self, path: str) -> None:
        write_parquet(
            self.products.sortWithinPartitions("stock_code"), f"{path}/products"
        )
        files.write_text(
            self.products.sparkSession,
            f"{path}/shared.json",
            json.dumps(asdict(self.shared), indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PerProductModel":
        products_df = read_parquet(spark, f"{path}/products", PRODUCT_FITS_SCHEMA)
        return cls(
            products_df,
            LinearModel(**json.loads(files.read_text(spark, f"{path}/shared.json"))),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the product's ``sku_train_rows`` and the ``model_scope`` used, 'own' or 'shared'."""
        has_product_model = col("weights").isNotNull()
        product_prediction = _linear_prediction(
            self.shared.countries, col("intercept"), col("weights")
        )
        new_columns = {
            "sku_train_rows": coalesce("sku_train_rows", lit(0)),
            "model_scope": when(has_product_model, "own").otherwise("shared"),
            "prediction": when(has_product_model, product_prediction).otherwise(
                self.shared.line()
            ),
        }
        joined_df = df.drop(*new_columns).join(self.products, "stock_code", "left")
        return joined_df.withColumns(new_columns).drop("intercept", "weights")
