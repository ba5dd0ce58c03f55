"""Payer buckets from enrollment plans and from claim submitters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import COMMERCIAL_PLANS

NOT_ENROLLED = "Not Enrolled"


def payer_bucket(plan: str | Column, null_label: str | None = NOT_ENROLLED) -> Column:
    """Medicaid stays; the commercial plans give Commercial; NULL gives ``null_label``; the rest Other."""
    p = F.col(plan) if isinstance(plan, str) else plan
    out = F.when(p == "Medicaid", "Medicaid").when(p.isin(*COMMERCIAL_PLANS), "Commercial")
    if null_label is not None:
        out = out.when(p.isNull(), null_label)
    return out.otherwise("Other")


def submitter_bucket(medicaid_plan: str | Column, commercial_plan: str | Column) -> Column:
    """Medicaid if the submitter is flagged ``MD``, else Commercial if ``C``, else Other."""
    md = F.col(medicaid_plan) if isinstance(medicaid_plan, str) else medicaid_plan
    cm = F.col(commercial_plan) if isinstance(commercial_plan, str) else commercial_plan
    return (F.when(F.coalesce(md == "MD", F.lit(False)), "Medicaid")
             .when(F.coalesce(cm == "C", F.lit(False)), "Commercial")
             .otherwise("Other"))
