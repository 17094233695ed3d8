"""Text of an enriched purchase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_enriched(purchase: Column | str, user_info: Column | str, matched: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<u>]`` on a match, ``Purchase=<p>,UserInfo=null`` on a miss."""
    p = F.col(purchase) if isinstance(purchase, str) else purchase
    u = F.col(user_info) if isinstance(user_info, str) else user_info
    return F.when(
        matched, F.concat(F.lit("Purchase="), p, F.lit(",UserInfo=["), u, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), p, F.lit(",UserInfo=null")))
