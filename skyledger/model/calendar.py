"""Configuration for the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

FIRST_DAY = date(1990, 1, 1)
LAST_DAY = date(2030, 12, 31)
FISCAL_START_MONTH = 4


@dataclass(frozen=True)
class Calendar:
    """The calendar's inclusive date range and the first month of the fiscal year."""

    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY
    fiscal_start_month: int = FISCAL_START_MONTH

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar cannot end on {self.last_day}, before it starts on {self.first_day}"
            )
