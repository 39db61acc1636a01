"""Past click rates of field values, as features that see neither the present nor the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.identity import text
from ctrflow.operators.fields import with_values
from ctrflow.operators.joins import lookup_join
from ctrflow.schema import STANDARD_FIELDS, TRAIN


# Tables of at most this many values and hours are broadcast; larger ones are joined by a shuffle.
SMALL_TABLE = 200_000


def earlier_clicks(rows: DataFrame, fields: list[str] = STANDARD_FIELDS) -> DataFrame:
    """(field, value, hour, n_rows, n, c): for each hour in which a value occurs, its training rows of earlier hours.

    ``n_rows`` counts the value's rows in the hour itself, ``n`` the earlier training rows with
    a known click and ``c`` those clicked.  The field 'all' with the value '' stands for every
    row.  Rows are counted per hour before the running totals, so these see one row per hour.
    """
    known = (F.col("split") == TRAIN) & F.col("click").isNotNull()
    hourly = (with_values(rows.withColumn("all", F.lit("")), [*fields, "all"], ["split", "click", "hour"])
              .groupBy("field", "value", "hour")
              .agg(F.count("*").alias("n_rows"), F.count_if(known).alias("n"), F.count_if(known & (F.col("click") == 1)).alias("c")))
    before = Window.partitionBy("field", "value").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.withColumns({x: F.coalesce(F.sum(x).over(before), F.lit(0)) for x in ("n", "c")})


def attach_past_rates(rows: DataFrame, earlier: DataFrame, fields: list[str] = STANDARD_FIELDS,
                      small_table: int = SMALL_TABLE, **hot) -> DataFrame:
    """(seq, id, <field>_rate ...): each value's past click rate, drawn towards the overall past rate by one row's worth.

    ``earlier`` is the written table of ``earlier_clicks``.  Rates are NULL where nothing is past.
    """
    hours = earlier.filter("field = 'all'").select("hour", F.try_divide("c", "n").alias("r"))  # one row per hour of the log
    out = rows.select("seq", "id", "hour", *[text(f).alias(f) for f in fields]).join(F.broadcast(hours), "hour")
    sizes = {r["field"]: r["count"] for r in earlier.groupBy("field").count().collect()}
    for f in fields:
        table = earlier.filter(F.col("field") == f).select(F.col("value").alias(f), "hour", "n_rows", "n", "c")
        joined = (out.join(F.broadcast(table), [f, "hour"]) if sizes.get(f, 0) <= small_table
                  else lookup_join(out, table, [f, "hour"], "n_rows", **hot))
        out = joined.withColumn(f"{f}_rate", (F.col("c") + F.col("r")) / (F.col("n") + 1)).drop(f, "n_rows", "n", "c")
    return out.drop("hour", "r")
