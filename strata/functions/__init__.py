"""Column-level cleansing functions.  Each returns a ``Column`` and stays JVM-side."""

from strata.functions.codes import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    normalize_country,
)
from strata.functions.dates import int_to_date, month_start, null_future_date, timestamp_to_date
from strata.functions.keys import (
    extract_category_id,
    extract_product_number,
    match_key,
    remove_separator,
    source_precedence,
    strip_prefix,
)
from strata.functions.measures import fill_null, repair_price, repair_sales
from strata.functions.text import has_leading_space, text_length, trim_spaces

__all__ = [
    "decode_crm_gender",
    "decode_erp_gender",
    "decode_marital_status",
    "decode_product_line",
    "normalize_country",
    "int_to_date",
    "month_start",
    "null_future_date",
    "timestamp_to_date",
    "extract_category_id",
    "extract_product_number",
    "match_key",
    "remove_separator",
    "source_precedence",
    "strip_prefix",
    "fill_null",
    "repair_price",
    "repair_sales",
    "has_leading_space",
    "text_length",
    "trim_spaces",
]
