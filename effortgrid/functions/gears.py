"""Gear groups.

Raw gear types are matched exactly (case and spaces matter) to four groups.
Values outside the mapping pass through unchanged and NULL stays NULL, so a raw
value that already names a group lands in that group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

# Gear types of each group, as the modelling workflow defines them.
GEAR_GROUPS: dict[str, tuple[str, ...]] = {
    "mobile_lines": ("drifting_longlines", "pole_and_line", "trollers"),
    "static": ("fixed_gear", "pots_and_traps", "set_gillnets", "set_longlines"),
    "towed": (
        "trawlers",
        "dredge_fishing",
        "tuna_purse_seines",
        "other_seines",
        "other_purse_seines",
        "purse_seines",
        "seiners",
    ),
    "inconclusive": ("fishing", "inconclusive"),
}

LISTED_GEARS: tuple[str, ...] = tuple(g for members in GEAR_GROUPS.values() for g in members)

# Gear groups that get dense panels, and the modelling windows panels are built for.
PANEL_GROUPS: tuple[str, ...] = ("towed", "static")
PANEL_WINDOWS: tuple[str, ...] = ("area_a", "area_b_east", "area_b_west", "area_c", "area_d")
TOTAL_GROUP = "total"


def gear_group(geartype="geartype", mapping: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Group of a raw gear type; unlisted values pass through, NULL stays NULL."""
    mapping = GEAR_GROUPS if mapping is None else mapping
    g = col_of(geartype)
    expr = None
    for group, members in mapping.items():
        cond = g.isin(*members)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return g if expr is None else expr.otherwise(g)


def raw_values_of(groups, mapping: dict[str, tuple[str, ...]] | None = None) -> list[str]:
    """Raw gear values that classify into ``groups``: the members plus the group names themselves.

    Filtering raw values with ``isin`` lets the predicate reach the Parquet scan,
    which a filter on the derived group column does not.
    """
    mapping = GEAR_GROUPS if mapping is None else mapping
    listed = {m for members in mapping.values() for m in members}
    out: list[str] = []
    for g in groups:
        out.extend(mapping.get(g, ()))
        if g not in listed:
            out.append(g)
    return sorted(set(out))
