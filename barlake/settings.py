"""Parameters of the bar jobs, with defaults that reproduce the original pipeline's results."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

# Value of the _source lineage column written by the bronze job.
BRONZE_SOURCE = "bronze_ingest_v1"

# Exchange suffix that provider symbols carry and tickers drop.
EXCHANGE_SUFFIX = ".AX"

# Sector label for tickers the sector map does not know.
UNKNOWN_SECTOR = "Unknown"

# Name of the published staging model.
STAGING_VIEW = "stg_silver"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds of the ten bar quality checks."""

    max_null_rate_close: float = 0.01
    max_null_rate_volume: float = 0.05
    min_close: float = 0.001
    max_close: float = 5000.0
    high_close_tolerance: float = 0.01
    min_date: date = date(2020, 1, 1)
    min_rows_per_ticker: int = 200


@dataclass(frozen=True)
class IndicatorSpec:
    """Frame lengths (in rows) and constants of the silver indicators."""

    sma_short: int = 20
    sma_long: int = 50
    band_rows: int = 20
    band_width: float = 2.0
    rsi_rows: int = 14
    volatility_rows: int = 30
    trading_days: int = 252

    @property
    def annualise(self) -> float:
        return math.sqrt(self.trading_days)

    @property
    def history_rows(self) -> int:
        """Rows before a bar that any of its indicators can read."""
        return max(self.sma_short, self.sma_long, self.band_rows, self.rsi_rows, self.volatility_rows) - 1


DEFAULT_LIMITS = QualityLimits()
DEFAULT_INDICATORS = IndicatorSpec()
