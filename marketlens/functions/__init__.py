"""Column -> Column helpers built only from Spark's built-in functions."""

from marketlens.functions.columns import (
    epoch_to_timestamp,
    parse_decimal_text,
    ratio,
    sentinel_number,
    utc_date,
    utc_date_from_epoch,
)

__all__ = [
    "epoch_to_timestamp",
    "parse_decimal_text",
    "ratio",
    "sentinel_number",
    "utc_date",
    "utc_date_from_epoch",
]
