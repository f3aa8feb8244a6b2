"""Detector settings.

Two profiles exist because the hourly detector and the standalone detector
treat the data differently:

* ``screened``: only series whose busiest candle passes the pump screen are
  featurized; zero volumes become null and nulls are left alone.
* ``full``: every series on the scored exchanges is featurized; zero volumes
  become the series' mean non-zero volume and nulls are carried forward.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Exchanges scored by the detector, in alerting priority order.
DEFAULT_EXCHANGES = ("mexc", "kucoin")
# Quote suffix of the markets the detector watches.
DEFAULT_QUOTE_SUFFIX = "/USDT"


@dataclass(frozen=True)
class DetectorConfig:
    """Thresholds and switches of one detection profile.

    ``zero_volume``: ``"null"`` masks zero volumes, ``"mean"`` imputes the
    series' mean non-zero volume.
    ``fill``: ``"none"`` leaves nulls, ``"forward"`` carries the last known
    value forward before returns are taken.
    ``precision``: ``"double"`` or ``"float32"`` (measures narrowed to single
    precision after the screen, returns computed in single precision).
    ``lookback_hours``: if set, only candles with
    ``hour(as_of) - lookback <= ts <= as_of`` are used.
    """

    screen: bool = True
    zero_volume: str = "null"
    fill: str = "none"
    precision: str = "double"
    ratio: float = 2.0
    min_notional: float = 10000.0
    min_candles: int = 160
    quote_suffix: str = DEFAULT_QUOTE_SUFFIX
    exchanges: tuple = DEFAULT_EXCHANGES
    as_of: _dt.datetime | None = None
    lookback_hours: int | None = None

    def with_(self, **kw) -> "DetectorConfig":
        return replace(self, **kw)

    @property
    def name(self) -> str:
        base = "screened" if self.screen else "full"
        if self.precision == "float32":
            base += "_float32"
        if self.lookback_hours:
            base += f"_lookback{self.lookback_hours}h"
        return base


SCREENED = DetectorConfig(screen=True, zero_volume="null", fill="none")
SCREENED_FLOAT32 = SCREENED.with_(precision="float32")
FULL = DetectorConfig(screen=False, zero_volume="mean", fill="forward")


def utc(year, month, day, hour=0, minute=0, second=0) -> _dt.datetime:
    """A timezone-aware UTC datetime."""
    return _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)


def hour_floor(ts: _dt.datetime) -> _dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)
