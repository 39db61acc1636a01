"""Probability, log-odds and log-loss expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctrflow.schema import EPSILON

# A number: optional sign, digits with an optional decimal point and digits,
# optional exponent.  'nan', 'inf', '?' and '1.0.0' are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(s: str | Column) -> Column:
    return F.coalesce(_c(s).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(s: str | Column) -> Column:
    """The text as a DOUBLE when it is a number, else NULL."""
    return F.when(is_number(s), _c(s).cast("double"))


def clip(p: str | Column, eps: float = EPSILON) -> Column:
    return F.least(F.greatest(_c(p).cast("double"), F.lit(eps)), F.lit(1.0 - eps))


def logit(p: str | Column, eps: float = EPSILON) -> Column:
    """ln(p / (1 - p)) of the clipped probability; never infinite."""
    q = clip(p, eps)
    return F.log(q / (F.lit(1.0) - q))


def sigmoid(x: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def log_loss_term(y: str | Column, p: str | Column, eps: float = EPSILON) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped to [eps, 1 - eps]."""
    q = clip(p, eps)
    yy = _c(y).cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))
