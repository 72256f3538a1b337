"""Built-in column expressions for the warehouse's business rules."""

from .columns import (
    ACTIVE_FLAG,
    EPOCH,
    active_or_false,
    any_over_length,
    category,
    dash_joined,
    earning_amount,
    earning_plan_desc,
    epoch_if_null,
    epoch_literal,
    hours_between,
    is_active,
    key_text,
    normalized,
    over_length,
    plan_type,
    rows_equal,
    status_is,
    text_length,
)

__all__ = [
    "ACTIVE_FLAG",
    "EPOCH",
    "active_or_false",
    "any_over_length",
    "category",
    "dash_joined",
    "earning_amount",
    "earning_plan_desc",
    "epoch_if_null",
    "epoch_literal",
    "hours_between",
    "is_active",
    "key_text",
    "normalized",
    "over_length",
    "plan_type",
    "rows_equal",
    "status_is",
    "text_length",
]
