"""Structured Streaming jobs that keep purchasing aggregates current."""

from buyline.streaming.jobs import (
    category_month_spend_stream,
    run_to_completion,
    vendor_on_time_stream,
)

__all__ = ["category_month_spend_stream", "run_to_completion", "vendor_on_time_stream"]
