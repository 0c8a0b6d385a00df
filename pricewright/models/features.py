"""Feature definitions and numeric encoding for the demand model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from pricewright.functions.numeric import TOLERANCE
from pricewright.operators.holdout import TimeSplit
from pricewright.schemas import SERIES_DAY_KEYS

TARGET = "log_qty"
MARKET = "country_top"
# The model's inputs, in the order in which they are encoded and reported.
NUMERIC_FEATURES = (
    "log_price",
    "rolling_qty_7",
    "rolling_price_7",
    "rolling_price_change_7",
    "dow",
    "month",
    "is_weekend",
)
FEATURES = (*NUMERIC_FEATURES, MARKET)


def drop_incomplete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with a missing target or feature."""
    return df.dropna(subset=[TARGET, *features])


def country_vocabulary(panel_df: DataFrame) -> list[str]:
    """Return the panel's distinct markets (at most its top countries and 'Other') in code point order."""
    return sorted(market for (market,) in panel_df.select(MARKET).distinct().collect())


def encode_country(countries: Sequence[str]) -> list[Column]:
    """One-hot encode the market. Unknown markets are encoded as all zeros."""
    return [col(MARKET).eqNullSafe(country).cast("int") for country in countries]


def _get_scale_factors(stddevs: dict[str, float | None]) -> dict[str, float]:
    return {
        name: stddev if stddev and stddev >= TOLERANCE else 1.0
        for name, stddev in stddevs.items()
    }


@dataclass(frozen=True)
class TrainingProfile:
    """Statistics computed before any model is fitted: feature scaling, vocabulary and the constant baseline."""

    rows: int
    target_mean: float | None
    means: dict[str, float | None]
    scales: dict[str, float]
    countries: list[str]

    @classmethod
    def of(
        cls, split: TimeSplit, features: Sequence[str] = FEATURES
    ) -> "TrainingProfile":
        """Profile the training rows. Only the vocabulary also takes the holdout into account."""
        numeric_features = [name for name in features if name != MARKET]
        stats = split.train.agg(
            count("*").alias("rows"),
            avg(TARGET).alias("target_mean"),
            struct(*[avg(name).alias(name) for name in numeric_features]).alias(
                "means"
            ),
            struct(*[stddev_pop(name).alias(name) for name in numeric_features]).alias(
                "spreads"
            ),
        ).collect()[0]
        scales = _get_scale_factors(stats.spreads.asDict())
        return cls(
            stats.rows,
            stats.target_mean,
            stats.means.asDict(),
            scales,
            country_vocabulary(split.panel),
        )

    def extended(
        self, means: dict[str, float], stddevs: dict[str, float]
    ) -> "TrainingProfile":
        """Return a copy with additional numeric features, given their means and standard deviations."""
        return replace(
            self,
            means=self.means | means,
            scales=self.scales | _get_scale_factors(stddevs),
        )

    def require_rows(self) -> "TrainingProfile":
        if not self.rows:
            raise ValueError(
                "There are no training rows: the panel is empty or lies wholly within the holdout"
            )
        return self

    def _scaled(self, name: str, value: Column) -> Column:
        return (value - lit(self.means[name])) / self.scales[name]

    def scale_features(self) -> dict[str, Column]:
        """The numeric features as z-scores; null if there were no training rows."""
        return {name: self._scaled(name, col(name)) for name in self.means}

    def encode(self, name: str, value: Column) -> Column:
        """Return the z-score of a numeric feature value. A missing value becomes NaN.

        Casting to single precision drops the trailing digits, which depend on the summation order of prices.
        """
        return coalesce(self._scaled(name, value), lit(float("nan"))).cast("float")

    def encode_features(self) -> list[Column]:
        """Return the z-scores followed by the one-hot market indicators."""
        indicators = [
            indicator.cast("float") for indicator in encode_country(self.countries)
        ]
        return [*(self.encode(name, col(name)) for name in self.means), *indicators]

    def assemble_features(self) -> Column:
        """Assemble the encoded features into an MLlib vector."""
        return array_to_vector(array(*self.encode_features()))


def build_feature_matrix(split: TimeSplit, markets: int) -> DataFrame:
    """Return the encoded features as plain columns, with the market indicators zero-padded to ``markets`` columns."""
    profile = TrainingProfile.of(split)
    indicators = encode_country(profile.countries) + [lit(0)] * (
        markets - len(profile.countries)
    )
    return split.panel.select(
        *SERIES_DAY_KEYS,
        split.in_holdout.alias("is_holdout"),
        TARGET,
        *[value.alias(f"z_{name}") for name, value in profile.scale_features().items()],
        *[
            indicator.alias(f"country_{index}")
            for index, indicator in enumerate(indicators)
        ],
    )
