"""Column expressions built from Spark's built-in functions."""

from ledgerline.functions.dates import event_day, utc_date, iso_utc_millis
from ledgerline.functions.hmac import hmac_sha256_hex
from ledgerline.functions.jsontext import (
    strict_json_object,
    variant_text_form,
    json_type_name,
    is_json_null,
    is_truthy,
)

__all__ = [
    "event_day",
    "utc_date",
    "iso_utc_millis",
    "hmac_sha256_hex",
    "strict_json_object",
    "variant_text_form",
    "json_type_name",
    "is_json_null",
    "is_truthy",
]
