"""Truck id hygiene: the canonical form and the ways device ids break it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical truck id: 'TRK-' then exactly eight ASCII digits.
CANONICAL_TRUCK_ID = r"^TRK-[0-9]{8}$"


def truck_id_fault(truck_id: Column) -> Column:
    """Kind of format fault of a truck id, or NULL for a canonical id.

    The first that applies: null, empty, padded (surrounding white space),
    lower_case (upper-casing makes it canonical), other.
    """
    return (
        F.when(truck_id.isNull(), F.lit("null"))
        .when(truck_id == F.lit(""), F.lit("empty"))
        .when(truck_id != _trim_white(truck_id), F.lit("padded"))
        .when(truck_id.rlike(CANONICAL_TRUCK_ID), F.lit(None).cast("string"))
        .when(F.upper(truck_id).rlike(CANONICAL_TRUCK_ID), F.lit("lower_case"))
        .otherwise(F.lit("other"))
    )


def _trim_white(c: Column) -> Column:
    # Strip any Unicode white space, not only the ASCII space F.trim removes.
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def near_match_key(truck_id: Column) -> Column:
    """Id with surrounding white space trimmed and upper-cased, to pair a
    misspelled id with the dimension row it most likely means."""
    return F.upper(_trim_white(truck_id))
