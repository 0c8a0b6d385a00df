"""Heuristic quality filters in pure Spark SQL: repetition counts and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but is averaged
per n-gram and thresholded instead of being used for resampling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricewright.llm.arrays import (
    bind,
    with_columns_evaluated_once,
    lagged,
    record,
    array_sum,
)
from pricewright.llm.documents import WORD_PATTERN, select_texts

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Tokenise punctuation separately so it is recognised regardless of the adjacent word.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
NUM_BUCKETS = 1 << 14
# Average pseudo-count per bucket added to the trusted counts, distributed according to the raw corpus.
PRIOR_PER_BUCKET = 4
MIN_LOG_RATIO = -0.25


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash per sliding window of ``REPEAT_WINDOW`` words, built by combining half-window hashes."""

    def combine_halves(halves: Column, width: int) -> Column:
        count = greatest(size(halves) - width, lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, width + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        hashes, width = (
            bind(hashes, lambda halves, width=width: combine_halves(halves, width)),
            2 * width,
        )
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts with no duplicates."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        prev_starts = lagged(starts, fill=-REPEAT_WINDOW)
        return array_sum(
            zip_with(
                starts,
                prev_starts,
                lambda start, prev: least(start - prev, lit(REPEAT_WINDOW)),
            )
        )

    sorted_by_hash = sort_array(
        transform(windows, lambda window, i: record(hash=window, start=i))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind(bind(sorted_by_hash, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _ngram_buckets(text: Column) -> Column:
    """Return the hash buckets of all unigrams and bigrams. The first token is paired with a start-of-text sentinel."""

    def to_buckets(hashes: Column) -> Column:
        bigrams = zip_with(
            lagged(hashes),
            hashes,
            lambda prev, token: F.hash(prev, token).bitwiseAND(NUM_BUCKETS - 1),
        )
        return concat(
            transform(hashes, lambda token: token.bitwiseAND(NUM_BUCKETS - 1)), bigrams
        )

    return bind(
        transform(
            regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: F.hash(token)
        ),
        to_buckets,
    )


def _bucket_counts(docs: DataFrame, count_col: str) -> DataFrame:
    # Use explode_outer: with explode, the optimiser would evaluate every array twice to filter out the empty ones.
    hashed = select_texts(docs).select(_ngram_buckets(col("text")).alias("buckets"))
    ngrams = hashed.select(explode_outer("buckets").alias("bucket"))
    return ngrams.groupBy(coalesce("bucket", lit(-1)).alias("id")).agg(
        F.count("*").alias(count_col)
    )


def fit_log_ratios(raw: DataFrame, trusted: DataFrame) -> list[float]:
    """Return the log ratio of each bucket's probability in the trusted versus the raw corpus, without sampling.

    Smoothing shrinks the trusted distribution towards the raw one, so a small trusted corpus gives values near zero and
    an empty one gives zeros. Each task emits at most ``NUM_BUCKETS`` counts regardless of corpus size.
    """
    counts = _bucket_counts(raw, "raw").join(
        _bucket_counts(trusted, "trusted"), "id", "full"
    )
    all_buckets = (
        raw.sparkSession.range(NUM_BUCKETS).join(counts, "id", "left").fillna(0)
    )
    global_window = Window.partitionBy()
    prior = PRIOR_PER_BUCKET * NUM_BUCKETS
    raw_prob = (col("raw") + 1) / (F.sum("raw").over(global_window) + NUM_BUCKETS)
    trusted_prob = (col("trusted") + prior * raw_prob) / (
        F.sum("trusted").over(global_window) + prior
    )
    return [
        ratio
        for _, ratio in sorted(
            all_buckets.select("id", log(trusted_prob / raw_prob)).collect()
        )
    ]


def _mean_log_ratio(buckets: Column, log_ratios: list[float]) -> Column:
    # A single string literal is constant-folded into an array; a list would create one expression per element.
    lookup_table = split(
        lit(",".join(f"{ratio:.6f}" for ratio in log_ratios)), ","
    ).cast("array<double>")
    total = aggregate(buckets, lit(0.0), lambda acc, bucket: acc + lookup_table[bucket])
    return total / greatest(size(buckets), lit(1))


def apply_quality_rules(
    docs: DataFrame, log_ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one), ``n_repeat_words`` (words in 8-word windows that occur more than once),
    ``base_failed`` (under 20 words, or over 30% of them repeated), ``kept`` and ``log_ratio`` (the mean over the
    text's n-grams). A text is kept if it passes the base rules and its ratio is at least ``min_log_ratio``. A null or
    empty text has all-zero metrics and fails.
    """
    text, words = col("text"), col("words")
    metrics = with_columns_evaluated_once(
        with_columns_evaluated_once(
            select_texts(docs), words=regexp_extract_all(text, lit(WORD_PATTERN), 0)
        ),
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=bind(_window_hashes(words), _count_repeated_words),
        log_ratio=bind(
            _ngram_buckets(text), lambda buckets: _mean_log_ratio(buckets, log_ratios)
        ),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    passes_filters = ~base_failed & (col("log_ratio") >= min_log_ratio)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return metrics.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "log_ratio",
    )
