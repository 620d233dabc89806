"""Unit conversions. Each table covers one quantity, so energy cannot be converted to power."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

BTU_PER_KWH = 3412.14163
KWH_PER_MWH = 1000.0

# Factors are relative to each table's first unit. Unit names must match exactly, including case.
METERED_ENERGY = {"kWh": 1.0, "MWh": KWH_PER_MWH}
ENERGY = {**METERED_ENERGY, "trillion_btu": 1e12 / BTU_PER_KWH}
POWER = {"kW": 1.0, "kw": 1.0, "MW": 1e3, "GW": 1e6}

UnitTable = Mapping[str, float]


def factor(source: str, target: str, units: UnitTable = ENERGY) -> float:
    """Return the multiplier that converts `source` units to `target` units."""
    if source not in units or target not in units:
        raise ValueError(
            f"cannot convert {source} to {target}; the units are {list(units)}"
        )
    return units[source] / units[target]


def conversion_factor(unit: Column, target: str, units: UnitTable = ENERGY) -> Column:
    """Return the conversion factor from each row's unit to `target`, or null for unknown units."""
    map_entries = [
        lit(item) for name in units for item in (name, factor(name, target, units))
    ]
    return try_element_at(create_map(*map_entries), unit)
