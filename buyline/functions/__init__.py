"""Column helpers and distributed building blocks shared by all operators."""

from buyline.functions.columns import (
    clip_score,
    day_diff,
    period_label,
    round_half_even,
    safe_ratio,
)
from buyline.functions.ordering import ordered_running_sum, top_keys
from buyline.functions.quantiles import exact_percentiles
from buyline.functions.skew import join_lookup

__all__ = [
    "clip_score",
    "day_diff",
    "exact_percentiles",
    "join_lookup",
    "ordered_running_sum",
    "period_label",
    "round_half_even",
    "safe_ratio",
    "top_keys",
]
