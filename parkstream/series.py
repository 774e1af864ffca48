"""The two stored time series share one shape: a key, a measured value, a time column and a
printed unit. Reports take a ``Series`` so one implementation serves both."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Series:
    name: str          # 'garage' or 'shuttle'
    table: str         # stored table name
    key: str           # key column (trailing spaces are removed on read)
    value: str         # measured value column
    time: str          # wall-clock time column
    id: str            # arrival-order column
    unit: str          # printed after the value
    measure: str       # words used in the weekday caption


GARAGE = Series("garage", "garage_readings", "name", "fullness", "time", "id", "%", "fullness")
SHUTTLE = Series("shuttle", "shuttle_events", "stop_name", "time_to_departure", "updated_at", "seq",
                 " minutes", "time to departure")
