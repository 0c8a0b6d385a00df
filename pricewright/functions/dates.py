"""Calendar expressions. They operate on dates only, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, weekday

SATURDAY = 5


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return columns for day of week (Monday is 0), month and a 0/1 weekend flag."""
    return {
        "dow": weekday(date_col),
        "month": month(date_col),
        "is_weekend": (weekday(date_col) >= SATURDAY).cast("int"),
    }
