"""Column expressions shared by the operators, plus the Student t tail probability."""

from pulsegauge.functions.columns import (
    COUNTED_KINDS,
    COMMENT,
    LIKE,
    code_point_length,
    country_key,
    normalized_kind,
    split_bucket,
    split_name,
    strip_space,
    utc_date,
    utc_month,
)
from pulsegauge.functions.tdist import student_t_two_sided_p, t_two_sided_p

__all__ = [
    "COMMENT",
    "COUNTED_KINDS",
    "LIKE",
    "code_point_length",
    "country_key",
    "normalized_kind",
    "split_bucket",
    "split_name",
    "strip_space",
    "student_t_two_sided_p",
    "t_two_sided_p",
    "utc_date",
    "utc_month",
]
