"""Parameters shared by the operators: windows, months, categories, edges."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The 19 spending categories, in feature order, with the prefix of each
# category's share column in the customer feature table.
CATEGORY_SHARE_PREFIXES: tuple[tuple[str, str], ...] = (
    ("Grocery", "grocery"),
    ("Dining", "dining"),
    ("Gas", "gas"),
    ("Digital/Subscriptions", "digital"),
    ("Electronics/Computers", "electronics"),
    ("Telecom/Cable", "telecom"),
    ("Retail", "retail"),
    ("Healthcare", "healthcare"),
    ("Pets", "pets"),
    ("Home/Hardware", "home"),
    ("Automotive", "automotive"),
    ("Clothing", "clothing"),
    ("Entertainment/Leisure", "entertainment"),
    ("Financial Services", "financial"),
    ("Personal Care", "personal_care"),
    ("Transportation", "transport"),
    ("Utilities", "utilities"),
    ("Government/Community", "government"),
    ("Other", "other"),
)

# The eleven headline categories of the segment category report, in order.
HEADLINE_CATEGORIES: tuple[str, ...] = (
    "grocery", "dining", "gas", "digital", "retail", "healthcare",
    "entertainment", "financial", "telecom", "utilities", "other",
)


@dataclass(frozen=True)
class Settings:
    """Frozen run parameters.

    The feature window is one day longer than the report window on purpose:
    features cover 2025-11-20..2026-01-25, reports 2025-11-20..2026-01-24.
    """

    feature_start: dt.date = dt.date(2025, 11, 20)
    feature_end: dt.date = dt.date(2026, 1, 25)
    report_start: dt.date = dt.date(2025, 11, 20)
    report_end: dt.date = dt.date(2026, 1, 24)
    # Months compared by the month-over-month features: (year, month).
    months: tuple[tuple[int, int], ...] = ((2025, 11), (2025, 12), (2026, 1))
    home_state: str = "ME"
    home_label: str = "In-State (Maine)"
    away_label: str = "Out-of-State"
    # Money is summed exactly as whole minor units (10 ** -money_scale).
    money_scale: int = 2
    amount_edges: tuple[float, ...] = (10, 50, 100, 500, 1000)
    activity_edges: tuple[int, ...] = (10, 50, 100, 200, 500)
    expected_code_count: int = 478
    categories: tuple[tuple[str, str], ...] = CATEGORY_SHARE_PREFIXES
    default_category: str = "Other"
    unknown_category: str = "Unknown"
    # Broadcast a lookup table only when it has at most this many rows.
    broadcast_row_limit: int = 1_000_000
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def feature_week_divisor(self) -> float:
        """Weeks in the feature window as (end - start) days / 7."""
        return (self.feature_end - self.feature_start).days / 7


DEFAULT_SETTINGS = Settings()

# The period after the fitted one, of the same length, in which customers are scored again.
LATER_SETTINGS = replace(
    DEFAULT_SETTINGS, feature_start=dt.date(2026, 2, 1), feature_end=dt.date(2026, 4, 8), months=((2026, 2), (2026, 3), (2026, 4)))
