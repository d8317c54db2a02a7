"""Column expressions: hashed keys, change times, date arithmetic and masking."""

from tessera.functions.columns import (
    NULL_KEY_SENTINEL,
    WATERMARK_FLOOR,
    add_days,
    as_date,
    change_time,
    days_between,
    mask_text,
    surrogate_key,
    today,
    watermark_floor,
)

__all__ = [
    "NULL_KEY_SENTINEL",
    "WATERMARK_FLOOR",
    "add_days",
    "as_date",
    "change_time",
    "days_between",
    "mask_text",
    "surrogate_key",
    "today",
    "watermark_floor",
]
