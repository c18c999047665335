"""Column expressions shared by the operators."""

from clickscope.functions.time import (add_time_parts, bin_start, parse_wallclock,
                                       WALLCLOCK_PATTERN)
from clickscope.functions.numeric import rounded_ratio, seeded_unit, seeded_hash

__all__ = ["add_time_parts", "bin_start", "parse_wallclock", "WALLCLOCK_PATTERN",
           "rounded_ratio", "seeded_unit", "seeded_hash"]
