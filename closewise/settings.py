"""Parameters of a close.  Defaults are the group's usual January-February 2026 close."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Months of the close, as first days of month.
    close_periods: tuple[dt.date, ...] = (dt.date(2026, 1, 1), dt.date(2026, 2, 1))
    # Year of a bare month number in a sales file that is no month of the close; the close's last year if none is set.
    default_year: int | None = None
    # Months a commission statement's first and second amount belong to.
    statement_periods: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 2, 1))
    # Ledger account prefixes: commission income and commission ceded to collaborators.
    income_class: str = "705"
    ceded_class: str = "623"
    ledger_account_length: int = 6
    # Variance grading: absolute euros, then percent of the ledger.
    match_abs: int = 10
    warning_pct: int = 5
    mismatch_pct: int = 20
    # Placeholder tax id written where an id is empty or illegal; it passes validation.
    placeholder_tax_id: str = "X0000000T"
    # Audit limits.
    outlier_abs: int = 10_000_000
    small_file_rows: int = 10
    empty_sources_limit: int = 3
    coverage_pct: int = 60
    catalogue_size: int = 20
    preview_items: int = 6
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.default_year is None:
            object.__setattr__(self, "default_year", max(self.close_periods).year)

    @property
    def years(self) -> tuple[int, ...]:
        """The year that a bare month number stands for, January to December."""
        of_close = {p.month: p.year for p in self.close_periods}
        return tuple(of_close.get(m, self.default_year) for m in range(1, 13))

    @property
    def close_end(self) -> dt.date:
        """First day after the last month of the close."""
        last = max(self.close_periods)
        return dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
