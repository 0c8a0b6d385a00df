"""Gradient-boosted tree classifier for candidate spans, trained with MLlib and applied as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricewright.llm.arrays import with_columns_evaluated_once
from pricewright.llm.documents import sanitise_text
from pricewright.llm.span_candidates import KINDS, find_candidate_spans, features
from pricewright.sources.scratch import workspace

MAX_FIT_CANDIDATES = 50_000
NUM_TREES = 12
MAX_DEPTH = 6
STEP_SIZE = 0.4
CALIBRATION_STRIDE = 4
THRESHOLD_STEPS = 20
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2
# A score of 1 is reserved for strict rule matches.
MAX_PROBABILITY = 0.9999


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert one tree's MLlib debug string to a SQL expression over the feature array ``x``."""
    line = next(lines)
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def build_margin_sql(model: GBTClassificationModel) -> str:
    """Return the weighted sum of all trees as a SQL expression over the feature array ``x``."""
    tree_lines = [
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {_tree_to_sql(lines)}"
        for weight, lines in zip(model.treeWeights, tree_lines)
    )


@dataclass(frozen=True)
class SpanModel:
    """SQL for a candidate's calibrated probability given its features ``x``, and a decision threshold per kind."""

    chance_sql: str
    thresholds: dict[str, float]

    def with_accepted(self, df: DataFrame) -> DataFrame:
        """Add ``accepted``: the candidate spans in ``text`` that meet their threshold, scored by probability."""
        candidates_df = with_columns_evaluated_once(
            df, candidates=find_candidate_spans(col("text"))
        )
        features_df = with_columns_evaluated_once(
            candidates_df, features=transform("candidates", features)
        )
        probabilities = expr(
            f"transform(features, x -> least({self.chance_sql}, {MAX_PROBABILITY}D))"
        )
        scored_spans = zip_with(
            "candidates.span",
            probabilities,
            lambda s, probability: s.withField("score", probability),
        )
        thresholds = lit([self.thresholds[kind] for kind in KINDS])
        accepted_spans = F.filter(
            scored_spans, lambda s: s["score"] >= thresholds[s["rank"]]
        )
        return with_columns_evaluated_once(features_df, accepted=accepted_spans).drop(
            "candidates", "features"
        )


def _label_candidates(annotated_df: DataFrame) -> DataFrame:
    """Label a candidate as positive if an annotation has the same kind and exactly the same offsets."""
    sanitised_df = annotated_df.select(sanitise_text().alias("text"), "spans")
    candidates_df = sanitised_df.select(
        "*", explode(find_candidate_spans(col("text"))).alias("candidate")
    )
    candidate = col("candidate.span")
    is_positive = exists(
        "spans",
        lambda s: (s.kind == candidate.kind)
        & (s.start == candidate.start)
        & (s.end == candidate.end),
    )
    return candidates_df.select(
        xxhash64("text").alias("draw"),
        candidate["kind"].alias("kind"),
        features(col("candidate")).alias("x"),
        coalesce(is_positive, lit(False)).cast("double").alias("label"),
    )


def _select_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Select the threshold with the lowest misclassification cost per kind. Ties go to the one closest to 0.5."""
    grid_df = scored_df.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    threshold = col("step") / THRESHOLD_STEPS
    cost = when(col("chance") >= threshold, 1 - col("label")).otherwise(
        FALSE_NEGATIVE_COST * col("label")
    )
    costs_df = grid_df.groupBy("kind", "step").agg(F.sum(cost).alias("cost"))
    thresholds_df = costs_df.groupBy("kind").agg(
        min_by(threshold, struct("cost", F.abs(threshold - 0.5), "step"))
    )
    return dict.fromkeys(KINDS, 0.5) | dict(thresholds_df.collect())


def fit_span_model(
    annotated_df: DataFrame,
    max_fit_candidates: int = MAX_FIT_CANDIDATES,
    seed: int = 42,
) -> SpanModel:
    """Train a model on texts whose ``spans``, an array of (kind, start, end), annotate all of their PII.

    At most ``max_fit_candidates`` candidates are sampled by text hash. Candidates from three quarters of the texts
    train the trees; the rest are held out to calibrate probabilities (Platt scaling) and then select the thresholds.
    """
    with workspace(annotated_df.sparkSession) as materialise:
        labelled_df = materialise(_label_candidates(annotated_df))
        # Use a single sorted partition so that the trees do not depend on cluster size.
        sample_df = materialise(
            labelled_df.orderBy(*labelled_df.columns).limit(max_fit_candidates)
        ).coalesce(1)
        is_holdout = pmod("draw", lit(CALIBRATION_STRIDE)) == 0
        if sample_df.select(is_holdout, "label").distinct().count() < 4:
            raise ValueError(
                "Too few annotations: both fitting and calibration need right and wrong candidates"
            )
        classifier = GBTClassifier(
            maxIter=NUM_TREES,
            maxDepth=MAX_DEPTH,
            stepSize=STEP_SIZE,
            minInstancesPerNode=5,
            seed=seed,
        )
        margin_sql = build_margin_sql(
            classifier.fit(
                sample_df.filter(~is_holdout).withColumn(
                    "features", array_to_vector("x")
                )
            )
        )
        holdout_df = materialise(
            sample_df.filter(is_holdout).select(
                "kind", "label", expr(f"transform(array(x), x -> {margin_sql}) AS m")
            )
        )
        calibrator = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            holdout_df.withColumn("features", array_to_vector("m"))
        )
        sigmoid_template = f"1D / (1D + exp(-({calibrator.intercept}D + {calibrator.coefficients[0]}D * ({{}}))))"
        return SpanModel(
            sigmoid_template.format(margin_sql),
            _select_thresholds(
                holdout_df.withColumn("chance", expr(sigmoid_template.format("m[0]")))
            ),
        )
