"""zonescan: demand-zone scanning and backtesting of price series on Spark.

Subpackages:
  sources    readers with explicit schemas; cleaning of provider bars, trades, member lists, zone lists
  functions  column expressions (candles, rounding, text and time helpers)
  operators  window pipeline of the scan, bounce look-aheads, bar building, range join, global rank
  plans      the scan's tables, backtests and reports, composed from the above
  streaming  trade-feed jobs: live bars, latest prices, zone-touch alerts
"""

from zonescan.params import DEFAULT, ScanParams

__all__ = ["DEFAULT", "ScanParams"]
