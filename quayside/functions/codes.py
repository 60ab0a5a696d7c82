"""Code tables of the domain: order status ranks and aircraft emitter categories."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status -> rank; the lowest rank is the most advanced state of an order.
# Anything not listed (unknown words, empty, null) ranks 99.
ORDER_STATUS_RANK = {
    "created": 6,
    "approved": 5,
    "invoiced": 4,
    "processing": 3,
    "shipped": 2,
    "delivered": 1,
    "canceled": 1,
    "unavailable": 1,
}
UNKNOWN_STATUS_RANK = 99

# ADS-B emitter category code -> label (telemetry state vector slot 17).
EMITTER_CATEGORY_LABELS = {
    0: "No information at all",
    1: "No ADS-B Emitter Category Information",
    2: "Light (< 15500 lbs)",
    3: "Small (15500 to 75000 lbs)",
    4: "Large (75000 to 300000 lbs)",
    5: "High Vortex Large",
    6: "Heavy (> 300000 lbs)",
    7: "High Performance (> 5g and > 400 knots)",
    8: "Rotorcraft",
    9: "Glider / Sailplane",
    10: "Lighter-than-air",
    14: "UAV",
    20: "Space / Trans-atmospheric vehicle",
}
NO_CATEGORY_LABEL = "NO information provided"
UNKNOWN_CATEGORY_PREFIX = "Unknown Code: "


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def status_rank(status: Column | str) -> Column:
    """Rank of an order status text, matched on its trimmed lower-case form."""
    c = F.col(status) if isinstance(status, str) else status
    key = F.lower(F.trim(c))
    return F.coalesce(F.try_element_at(_map_literal(ORDER_STATUS_RANK), key), F.lit(UNKNOWN_STATUS_RANK))


def category_label(code: Column | str) -> Column:
    """Label of an integer emitter category code; null gives the no-information label."""
    c = F.col(code) if isinstance(code, str) else code
    return (F.when(c.isNull(), F.lit(NO_CATEGORY_LABEL))
             .otherwise(F.coalesce(F.try_element_at(_map_literal(EMITTER_CATEGORY_LABELS), c),
                                   F.concat(F.lit(UNKNOWN_CATEGORY_PREFIX), c.cast("string")))))
