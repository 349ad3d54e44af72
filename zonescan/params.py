"""Scan parameters.

The defaults are the rule set of the demand-zone scanner: how large a move has to be to count as a
leg, how far pivots reach, how the base candle is judged and how a bounce is scored.  Every public
function takes a ``ScanParams`` so a sweep can vary one value while keeping the others.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

INTERVALS = ("15m", "1h", "1d", "1wk")
"""Bar intervals the library builds or reads."""

MODE_BY_INTERVAL = {"1wk": "weekly", "1d": "daily", "1h": "hourly", "15m": "15m"}
"""Report name of each interval, used in output file names such as ``energy_weekly.csv``."""


class UnknownIntervalError(ValueError):
    """Raised for an interval outside ``INTERVALS``."""


def mode_name(interval: str) -> str:
    """Report name of an interval ("1wk" -> "weekly"); raises for unknown intervals."""
    try:
        return MODE_BY_INTERVAL[interval]
    except KeyError as exc:
        raise UnknownIntervalError(f"unknown interval {interval!r}; expected one of {INTERVALS}") from exc


@dataclass(frozen=True)
class ScanParams:
    # A bar is a green leg-out when its % change is at least this multiple of the symbol's average
    # up move, and a red leg-in when it is at least red_multiple times the average down move.
    green_multiple: float = 1.7
    red_multiple: float = 2.0
    # A bar bounced when some close within the horizon is this many % above the bar's low.
    min_bounce_pct: float = 5.0
    short_horizon: int = 4
    long_horizon: int = 8
    # Demand-zone look-back for support / resistance / red legs, and the collapse reach.
    dz_lookback: int = 6
    collapse_reach: int = 2
    # Base candle: body at most this % of the range, each wick at most this fraction of it.
    base_body_max_pct: float = 50.0
    base_wick_max_ratio: float = 0.6
    # A bar enters a zone when its low is between entry_floor_ratio * zone_low and zone_high.
    entry_floor_ratio: float = 0.95
    # Likelihood of a bounce = short_weight * rate over short horizon + long_weight * rate over long.
    short_weight: float = 0.4
    long_weight: float = 0.6
    # Fallback zone half-width around a leg-out price.
    band_pct: float = 0.03

    def with_legs(self, green: float, red: float) -> "ScanParams":
        return replace(self, green_multiple=green, red_multiple=red)


DEFAULT = ScanParams()
