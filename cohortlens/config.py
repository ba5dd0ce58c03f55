"""Study parameters, gathered in one frozen object.

Every threshold the study uses is a field here, so a run can be repeated with a
different cut-off, window or age range without touching the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Plan names that count as commercial coverage when plans are bucketed.
COMMERCIAL_PLANS = ("Commercial", "Com-Ers", "Com-ErsTrs", "Com-Trs")


@dataclass(frozen=True)
class StudyConfig:
    """Thresholds and windows of the study.

    Days are whole calendar days; date intervals are closed at both ends.
    """

    earliest_dob: dt.date = dt.date(2019, 1, 1)
    earliest_month: int = 201801
    claims_thru: dt.date = dt.date(2025, 6, 30)
    followup_cap_days: int = 400
    any_claim_horizon_days: int = 400
    claim_windows: tuple[int, ...] = (7, 30, 60, 90)
    headline_claim_window: int = 30
    month_days: int = 30
    enroll_months: int = 12
    wide_months: tuple[int, ...] = (1, 3, 6, 12)
    first_report_year: int = 2019
    last_report_year: int = 2025
    last_complete_year: int = 2024
    person_year_first: int = 2019
    person_year_last: int = 2024
    min_maternal_age: int = 12
    max_maternal_age: int = 50
    episode_gap_days: int = 1
    episode_tolerances: tuple[int, ...] = (1, 7, 30, 90, 180, 270)
    newborn_dob_window_days: int = 7
    min_delivery_gap_days: int = 270
    gap_cap_days: int = 1825
    gap_compare_max_days: int = 365
    gap_bin_days: int = 7
    duration_cap_days: int = 21
    headline_stage: int = 3
    survival_max_day: int = 365
    delay_bin_days: int = 30
    delay_cap_days: int = 400
    cdf_max_day: int = 120
    legacy_enroll_window_days: int = 365
    hit_offset_range: tuple[int, int] = (-30, 60)
    benchmark_first_year: int = 2019

    @property
    def enroll_window_days(self) -> int:
        """Twelve months of thirty days: the 'enrolled' threshold of the reports."""
        return self.enroll_months * self.month_days

    @property
    def pooled_label(self) -> str:
        return f"{self.first_report_year}-{self.last_complete_year}"


DEFAULT = StudyConfig()
