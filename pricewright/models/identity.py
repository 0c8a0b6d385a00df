"""A gradient-boosted demand model with product-level features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    median,
    sqrt,
    struct,
    var_pop,
)

from pricewright.models.base import DemandModel
from pricewright.models.features import FEATURES, TARGET, TrainingProfile
from pricewright.models.storage import load_trained, evaluate_and_save
from pricewright.models.training import (
    TrainedModel,
    build_gbt_regressor,
    fit_with_profile,
)
from pricewright.operators.holdout import TimeSplit
from pricewright.schemas import DOUBLE, LONG, TEXT, record
from pricewright.settings import Settings
from pricewright.sources.formats import read_parquet, write_parquet

# Weight, in rows, of the prior that shrinks a product's demand level towards the global mean.
PRIOR_ROWS = 20
PRODUCT_FEATURES_SCHEMA = record(
    stock_code=TEXT,
    sku_train_rows=LONG,
    sku_demand_level=DOUBLE,
    sku_usual_log_price=DOUBLE,
)
IDENTITY_FEATURES = ("sku_demand_level", "sku_relative_price")


def compute_product_features(train_df: DataFrame, target_mean: float) -> DataFrame:
    """Compute each product's demand level (a smoothed target encoding) and median log price.

    Product cardinality is far too high for one-hot encoding, whereas a feature table can be joined at any size.
    """
    return train_df.groupBy("stock_code").agg(
        count("*").alias("sku_train_rows"),
        (F.sum(col(TARGET) - target_mean) / (count("*") + PRIOR_ROWS)).alias(
            "sku_demand_level"
        ),
        median("log_price").alias("sku_usual_log_price"),
    )


def with_identity_features(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the identity features. Products unseen in training default to average demand and a relative price of 0."""
    new_cols = {
        "sku_train_rows": coalesce("sku_train_rows", lit(0)),
        "sku_demand_level": coalesce("sku_demand_level", lit(0.0)),
        "sku_relative_price": coalesce(
            col("log_price") - col("sku_usual_log_price"), lit(0.0)
        ),
    }
    return (
        df.drop(*new_cols)
        .join(products_df, "stock_code", "left")
        .withColumns(new_cols)
        .drop("sku_usual_log_price")
    )


def profile_with_identity_features(
    profile: TrainingProfile, train_df: DataFrame, products_df: DataFrame
) -> TrainingProfile:
    """Add the identity features to the profile of complete training rows. Only one row per product is joined."""
    prices_df = train_df.groupBy("stock_code").agg(
        avg("log_price").alias("log_price"), var_pop("log_price").alias("var")
    )
    weight = col("sku_train_rows") / profile.rows
    within_variance = {"sku_demand_level": lit(0.0), "sku_relative_price": col("var")}
    means, stddevs = [], []
    for name in IDENTITY_FEATURES:
        mean = F.sum(weight * col(name))
        second_moment = F.sum(weight * (col(name) ** 2 + within_variance[name]))
        means.append(mean.alias(name))
        stddevs.append(sqrt(greatest(second_moment - mean**2, lit(0.0))).alias(name))
    stats_row = (
        with_identity_features(prices_df, products_df)
        .agg(struct(*means), struct(*stddevs))
        .collect()[0]
    )
    return profile.extended(*(stats.asDict() for stats in stats_row))


@dataclass(frozen=True)
class ProductAwareModel(DemandModel):
    """Boosted trees trained on the standard features plus product-level features."""

    traits: DataFrame
    trees: TrainedModel

    @classmethod
    def train(
        cls, split: TimeSplit, settings: Settings, path: str
    ) -> "ProductAwareModel":
        """Compute product features and fit the trees on the training rows, saving both under ``path``."""
        profile = TrainingProfile.of(split).require_rows()
        products_df = write_parquet(
            compute_product_features(split.train, profile.target_mean),
            f"{path}/products",
        )
        profile = profile_with_identity_features(profile, split.train, products_df)
        features = (*FEATURES, *IDENTITY_FEATURES)
        enriched_split = TimeSplit(
            with_identity_features(split.panel, products_df), split.cutoff
        )
        (model,) = fit_with_profile(
            enriched_split.train,
            profile,
            [build_gbt_regressor(settings)],
            settings,
            features,
        )
        evaluate_and_save(model, enriched_split, settings, path)
        return cls(products_df, model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProductAwareModel":
        return cls(
            read_parquet(spark, f"{path}/products", PRODUCT_FEATURES_SCHEMA),
            load_trained(spark, path),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and the product's ``sku_train_rows``."""
        return self.trees.predict(with_identity_features(df, self.traits)).drop(
            *IDENTITY_FEATURES
        )
