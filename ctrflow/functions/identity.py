"""Who an impression belongs to and which channel it came through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.schema import APP_SITE_ID, UNKNOWN_DEVICE_ID


def text(col: str | Column) -> Column:
    """A column with NULL read as the empty string, for building or comparing text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def is_identified(device_id: str = "device_id",
                  unknown: str = UNKNOWN_DEVICE_ID) -> Column:
    """True unless the device id is exactly the unknown-device sentinel."""
    return text(device_id) != F.lit(unknown)


def user_key(device_id: str = "device_id", device_ip: str = "device_ip",
             device_model: str = "device_model",
             unknown: str = UNKNOWN_DEVICE_ID) -> Column:
    """'id-<device_id>', or 'ip-<device_ip>-<device_model>' for unknown devices."""
    return F.when(is_identified(device_id, unknown),
                  F.concat(F.lit("id-"), text(device_id))
                  ).otherwise(F.concat(F.lit("ip-"), text(device_ip), F.lit("-"),
                                       text(device_model)))


def group_key(device_id: str = "device_id", device_ip: str = "device_ip",
              device_model: str = "device_model",
              unknown: str = UNKNOWN_DEVICE_ID) -> Column:
    """The bag group of a row: its device id, or '<device_ip>-<device_model>'."""
    return F.when(is_identified(device_id, unknown), text(device_id)
                  ).otherwise(F.concat(text(device_ip), F.lit("-"), text(device_model)))


def channel(site_id: str = "site_id", app_site_id: str = APP_SITE_ID) -> Column:
    """'app' when site_id equals the app marker exactly, else 'site'."""
    return F.when(text(site_id) == F.lit(app_site_id), F.lit("app")).otherwise(F.lit("site"))


def with_publisher(df: DataFrame, app_site_id: str = APP_SITE_ID) -> DataFrame:
    """Add channel and the unified publisher columns pub_id, pub_domain, pub_category."""
    is_app = text("site_id") == F.lit(app_site_id)
    return df.withColumns({
        "channel": F.when(is_app, F.lit("app")).otherwise(F.lit("site")),
        "pub_id": F.when(is_app, F.col("app_id")).otherwise(F.col("site_id")),
        "pub_domain": F.when(is_app, F.col("app_domain")).otherwise(F.col("site_domain")),
        "pub_category": F.when(is_app, F.col("app_category")).otherwise(F.col("site_category")),
    })
