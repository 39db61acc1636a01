"""Text sinks: enriched CSV, hashed rows, field-aware rows, LibSVM, predictions."""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Feature count of every LibSVM file, which readers need as it does not follow from the lines.
LIBSVM_FEATURES = 1_000_000


def libsvm_index(bucket: Column) -> Column:
    """The one-based index of a bucket; a bucket outside the feature count is an error."""
    inside = bucket.isNull() | bucket.between(0, LIBSVM_FEATURES - 1)
    return F.when(inside, bucket + 1).otherwise(F.raise_error(F.format_string(
        f"bucket %d is not below the feature count {LIBSVM_FEATURES}", bucket)).cast("int"))


def plain_decimal(v: Column) -> Column:
    """The shortest decimal text that reads back as the double, never in E notation."""
    s = v.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # The mantissa is d.ddd, so the decimal point sits after the first digit.
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(mant, "^-", ""), r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    large = F.when(F.length(digits) > exp + 1,
                   F.concat(F.left(digits, exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(1 << 20)))
                   ).otherwise(F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0")))
    expanded = F.concat(sign, F.when(exp < 0, small).otherwise(large))
    return F.when(F.instr(s, "E") > 0, expanded).otherwise(s)


def padded_decimal(v: Column, places: int = 20) -> Column:
    """Shortest decimal of the double, padded with zeros to ``places`` decimals."""
    s = plain_decimal(v)
    whole = F.substring_index(s, ".", 1)
    frac = F.when(F.instr(s, ".") > 0, F.substring_index(s, ".", -1)).otherwise(F.lit(""))
    return F.concat(whole, F.lit("."), F.rpad(frac, F.greatest(F.length(frac), F.lit(places)), "0"))


def rounded_decimal(v: Column, places: int = 5) -> Column:
    """The double rounded half-up to ``places`` decimals, printed with exactly that many."""
    return F.format_string(f"%.{places}f", F.round(v, places))


def hashed_line(id_col: Column, click: Column, features: Column) -> Column:
    """'id click b1 b2 ...'."""
    return F.concat_ws(" ", F.coalesce(id_col, F.lit("")), F.coalesce(click.cast("string"), F.lit("")),
                       F.transform(features, lambda b: b.cast("string")))


# The lines of weighted features are put together by whole Arrow batches.  A log has few distinct
# weights, so each is printed once per batch, whatever the number of features that carry it.

def _plain(value: float) -> str:
    """As ``plain_decimal``."""
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else f"{text}.0"


def _padded(value: float, places: int = 20) -> str:
    """As ``padded_decimal``."""
    whole, _, part = _plain(value).partition(".")
    return f"{whole}.{part.ljust(places, '0')}"


def _rounded(value: float, places: int = 5) -> str:
    """As ``rounded_decimal``."""
    return format(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP), "f")


def _printed(values: pa.Array, show: Callable[[float], str]) -> pa.Array:
    coded = values.dictionary_encode()
    return pa.array([show(v) for v in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def _flat(rows: pa.Array, columns: list[str]) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of the row that holds each feature, and columns of the features; those with a null are left out."""
    row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
    table = pa.table([pa.array(row), *[pc.struct_field(rows.flatten(), c) for c in columns]], ["row", *columns]).drop_null().combine_chunks()
    row, *found = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns]
    return row.to_numpy(), found


def _by_row(items: pa.Array, row: np.ndarray, rows: int) -> pa.Array:
    """The items of each row joined by spaces; null for a row without any."""
    starts = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), items), " ")
    return pc.if_else(pa.array(np.diff(starts) > 0), lines, pa.scalar(None, pa.string()))


def field_aware_items(features: Column, row_fields: int = 15) -> Column:
    """'field:index:value ...'; row features with 20 decimals, bag features rounded to 5."""
    def lines(rows: pa.Array) -> pa.Array:
        row, (field, index, value) = _flat(rows, ["field", "index", "value"])
        of_row = pc.less_equal(field, row_fields)
        printed = pc.if_else(of_row, _printed(pc.if_else(of_row, value, 0.0), _padded), _printed(pc.if_else(of_row, 0.0, value), _rounded))
        return _by_row(pc.binary_join_element_wise(field.cast(pa.string()), index.cast(pa.string()), printed, ":"), row, len(rows))

    return F.arrow_udf(lines, "string")(features)


def field_aware_line(id_col: Column, click: Column, features: Column) -> Column:
    return F.concat_ws(" ", F.coalesce(id_col, F.lit("")), F.coalesce(click.cast("string"), F.lit("")), field_aware_items(features))


def libsvm_binary_line(label: Column, buckets: Column) -> Column:
    """'label i:c ...' with i = bucket + 1 ascending and c its number of occurrences."""
    idx = F.array_sort(F.transform(buckets, libsvm_index))
    distinct = F.array_distinct(idx)
    items = F.transform(distinct, lambda d: F.concat(
        d.cast("string"), F.lit(":"), F.size(F.filter(idx, lambda x: x == d)).cast("string")))
    return F.concat_ws(" ", label.cast("string"), items)


def summed_items(features: Column) -> Column:
    """'index:value ...' by ascending one-based index, the weights of equal indices summed in line order."""
    def lines(rows: pa.Array) -> pa.Array:
        row, (index, value) = _flat(rows, ["index", "value"])
        index = index.to_numpy(zero_copy_only=False).astype(np.int64)
        outside = index[(index < 0) | (index >= LIBSVM_FEATURES)]
        if len(outside):
            raise ValueError(f"bucket {outside[0]} is not below the feature count {LIBSVM_FEATURES}")
        cells, cell = np.unique(row * LIBSVM_FEATURES + index, return_inverse=True)
        values = _printed(pa.array(np.bincount(cell, value.to_numpy(zero_copy_only=False), len(cells))), _plain)
        items = pc.binary_join_element_wise(pa.array(cells % LIBSVM_FEATURES + 1).cast(pa.string()), values, ":")
        return _by_row(items, cells // LIBSVM_FEATURES, len(rows))

    return F.arrow_udf(lines, "string")(features)


def libsvm_weighted_line(label: Column, features: Column) -> Column:
    return F.concat_ws(" ", label.cast("string"), summed_items(features))


def write_text(df: DataFrame, path: str, partition_by: list[str] | None = None,
               order_by: list[str] | None = None, line: Column | None = None, compression: str = "none") -> None:
    """Write the single string column of ``df`` (plus partition columns) as text files.

    With ``order_by`` the rows are range-partitioned and sorted, so each output
    folder's files, read in name order, hold the rows in that order.  A ``line`` over the
    columns of ``df`` is written in place of a column; it is built once per row, after sorting.
    Files of a ``compression`` such as gzip are read like others by Spark's text and LibSVM readers.
    """
    text_col = [line.alias("line")] if line is not None else [
        c for c in df.columns if c not in (partition_by or []) and c not in (order_by or [])]
    if order_by:
        df = df.orderBy(*order_by)
    df = df.select(*(partition_by or []), *text_col)
    w = df.write.mode("overwrite").option("compression", compression).option("zlib.compress.level", "BEST_SPEED")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, header: bool = True, compression: str = "none") -> None:
    """CSV with an empty string written as "" and NULL as nothing (see read_csv, which reads compressed files alike)."""
    w = df.write.mode("overwrite").option("header", header).option("emptyValue", '""').option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


# Text read back as NULL: a marker that never occurs, so that an empty quoted
# field ("") reads as the empty string and only an empty unquoted field as NULL.
_NULL_MARKER = "\\N"


def read_csv(spark, path: str, schema, header: bool = True) -> DataFrame:
    """Read CSV written by write_csv, keeping '' and NULL apart."""
    return spark.read.schema(schema).option("header", header).option("nullValue", _NULL_MARKER).csv(path)
