"""Daily sale probability per series, which a model trained only on days with sales cannot estimate."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    first,
    floor,
    lead,
    least,
    lit,
    log,
    log2,
    rint,
    sequence,
    unix_date,
    weekday,
)

from pricewright.operators.holdout import TimeSplit, date_literal, get_last_sale_date
from pricewright.schemas import SERIES_KEYS
from pricewright.sources.scratch import workspace

RECENT_DAYS = 42
# Log-scale bin width for sale rates and days since the last sale.
LEVEL_STEP = 0.25
LEVELS = ("usual_rate", "recent_rate", "gap")
REG_PARAM = 1e-4
MAX_ITERATIONS = 40


def build_calendar_examples(panel_df: DataFrame) -> DataFrame:
    """Build one row per series and day, with the ``sold`` label and point-in-time features.

    Rows run from the day after a series' first sale to the panel's last day. Each sale day is exploded into the days
    up to the next sale, carrying its counts forward. This prevents leakage from an example's own day or later, and
    avoids sorting or shuffling the much larger table of examples.
    """
    day = unix_date("sale_date")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(day)
    sale_days_df = panel_df.select(
        *SERIES_KEYS,
        col("sale_date").alias("last_sale"),
        col("price").alias("last_price"),
        lead("sale_date").over(series_window).alias("next_sale"),
        (day - first(day).over(series_window)).alias("age"),
        count("*").over(series_window).alias("sales"),
        count("*")
        .over(series_window.rangeBetween(1 - RECENT_DAYS, 0))
        .alias("recent_sales"),
    )
    days_to_fill = datediff(
        coalesce("next_sale", date_literal(get_last_sale_date(panel_df))), "last_sale"
    )
    days_since_sale = col("days_since_sale")
    age = col("age")
    recent_rate = col("recent_sales") / (least(age, lit(RECENT_DAYS)) + days_since_sale)
    raw_levels = (col("sales") / (age + days_since_sale), recent_rate, days_since_sale)
    sale_date = date_add("last_sale", days_since_sale)
    return (
        sale_days_df.filter(days_to_fill > 0)
        .withColumn("days_since_sale", explode(sequence(lit(1), days_to_fill)))
        .select(
            *SERIES_KEYS,
            sale_date.alias("sale_date"),
            sale_date.eqNullSafe(col("next_sale")).alias("sold"),
            days_since_sale,
            "last_price",
            *[
                (rint(log(value) / LEVEL_STEP) * LEVEL_STEP).alias(name)
                for name, value in zip(LEVELS, raw_levels)
            ],
            floor(log2("sales")).alias("evidence"),
            weekday(sale_date).alias("dow"),
            F.month(sale_date).alias("month"),
        )
    )


def _logistic_terms() -> list[Column]:
    """Return the level, interaction and calendar terms. An uncertainty term discounts rates based on few sales."""
    levels = [col(name) for name in LEVELS]
    uncertainty = F.pow(0.5, "evidence")
    interactions = [
        left * right
        for i, left in enumerate(levels)
        for right in [*levels[i:], uncertainty]
    ]
    calendar_terms = [col("dow") == dow for dow in range(7)] + [
        col("month") == month for month in range(1, 13)
    ]
    return [
        term.cast("double")
        for term in [*levels, uncertainty, *interactions, *calendar_terms]
    ]


def fit_sale_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression of ``sold`` and return it as an expression over ``build_calendar_examples`` output.

    All examples are used, but identical ones are first aggregated into weighted rows, so the fit iterates over a table
    that does not grow with the number of series. If either class is missing, fall back to the smoothed sale rate.
    """
    with workspace(train_df.sparkSession) as materialize:
        counts_df = materialize(
            train_df.groupBy(*LEVELS, "evidence", "dow", "month", "sold").count()
        )
        class_counts = dict(counts_df.groupBy("sold").sum("count").collect())
        if len(class_counts) < 2:
            return lit(
                (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
            )
        examples_df = counts_df.select(
            array_to_vector(array(*_logistic_terms())),
            col("sold").cast("double"),
            "count",
        )
        learner = LogisticRegression(
            weightCol="count", regParam=REG_PARAM, maxIter=MAX_ITERATIONS
        )
        model = learner.fit(examples_df.toDF("features", "label", "count"))
    log_odds = sum(
        (
            term * float(weight)
            for term, weight in zip(_logistic_terms(), model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))


def predict_sale_probabilities(split: TimeSplit) -> DataFrame:
    """Predict ``sale_probability`` for each series and calendar day in the holdout, training only on earlier days."""
    calendar_split = TimeSplit(build_calendar_examples(split.panel), split.cutoff)
    probability = fit_sale_probability(calendar_split.train).alias("sale_probability")
    return calendar_split.holdout.select(
        *SERIES_KEYS, "sale_date", "sold", "days_since_sale", "last_price", probability
    )
