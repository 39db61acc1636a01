"""Feature-token encoders.

Each function builds the text of one feature token from columns.  The token
text is part of the models' input because it is hashed into buckets, so the
formats below are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctrflow.functions.identity import text


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _num(n: str | Column) -> Column:
    return _c(n).cast("string")


def field_token(name: str, value: str | Column | None = None) -> Column:
    """'<name>-<value>'; a NULL value gives '<name>-'."""
    return F.concat(F.lit(name + "-"), text(value if value is not None else name))


def field_tokens(fields: list[str]) -> Column:
    """Array of '<field>-<value>' tokens, in the given order."""
    return F.array(*[field_token(f) for f in fields])


def hour_token(hour: str | Column = "hour") -> Column:
    """'hour-' + the last two characters of the hour text (hour of day)."""
    h = text(hour)
    return F.concat(F.lit("hour-"), F.substring(h, -2, 2))


def day_token(hour: str | Column = "hour") -> Column:
    """'hour-' + the hour text without its last two characters (the date)."""
    h = text(hour)
    return F.concat(F.lit("hour-"), F.left(h, F.greatest(F.length(h) - 2, F.lit(0))))


def rare_backoff(name: str, value: str | Column, n: str | Column, threshold: int) -> Column:
    """Frequent values (n > T) as '<name>-<value>', rare ones as '<name>-less-<n>'."""
    return F.when(_c(n) > threshold, F.concat(F.lit(name + "-"), text(value))
                  ).otherwise(F.concat(F.lit(name + "-less-"), _num(n)))


def count_backoff(name: str, n: str | Column, threshold: int) -> Column:
    """'<name>-<n>' when n > T, else '<name>-less-<n>'; the value never appears."""
    return F.when(_c(n) > threshold, F.concat(F.lit(name + "-"), _num(n))
                  ).otherwise(F.concat(F.lit(name + "-less-"), _num(n)))


def capped_count(name: str, n: str | Column, threshold: int) -> Column:
    """'<name>-0' when n > T (one shared token above the cap), else '<name>-<n>'."""
    return F.when(_c(n) > threshold, F.lit(name + "-0")
                  ).otherwise(F.concat(F.lit(name + "-"), _num(n)))


def history_token(name: str, n: str | Column, history: str | Column, threshold: int) -> Column:
    """Heavy users (n > T): '<name>-<n>'; light users: '<name>-<n>-<history>'."""
    return F.when(_c(n) > threshold, F.concat(F.lit(name + "-"), _num(n))
                  ).otherwise(F.concat(F.lit(name + "-"), _num(n), F.lit("-"), text(history)))


def dual_history_token(n: str | Column, identified: str | Column, history: str | Column,
                       history2: str | Column, threshold: int,
                       name: str = "user_click_history",
                       name2: str = "user_click_history2") -> Column:
    """As history_token, but light unknown-device users use the second history."""
    return (F.when(_c(n) > threshold, F.concat(F.lit(name + "-"), _num(n)))
            .when(_c(identified), F.concat(F.lit(name + "-"), _num(n), F.lit("-"), text(history)))
            .otherwise(F.concat(F.lit(name2 + "-"), _num(n), F.lit("-"), text(history2))))


def log_bucket(n: str | Column, threshold: int, name: str = "spl") -> Column:
    """'<name>-log-<floor(ln n)>' when n > T, else '<name>-<n>'."""
    return F.when(_c(n) > threshold,
                  F.concat(F.lit(name + "-log-"), F.floor(F.log(_c(n).cast("double"))).cast("string"))
                  ).otherwise(F.concat(F.lit(name + "-"), _num(n)))


def count_token(name: str, n: str | Column) -> Column:
    """'<name>-<n>'."""
    return F.concat(F.lit(name + "-"), _num(n))


def bias_token() -> Column:
    return F.lit("bias")
