"""Column expressions for cleaning and parsing text."""

from tidewater.functions.parsing import (
    parse_count, parse_digits, parse_double, parse_event_time, parse_invoice_time, parse_iso_day, parse_utc, utc_day,
    utc_text, week_start,
)
from tidewater.functions.text import (
    clean_description, clean_tweet_text, collapse_whitespace, decode_payload, extract_hashtags, extract_track_id,
    flatten_list_literal, flatten_newlines, is_valid_payload, list_literal, list_literal_items, pluck, split_field,
    strip_apostrophes, strip_symbols, strip_trailing_punct, tokenize, unwrap_bytes_literal,
)

__all__ = [
    "clean_description", "clean_tweet_text", "collapse_whitespace", "decode_payload", "extract_hashtags",
    "extract_track_id", "flatten_list_literal", "flatten_newlines", "is_valid_payload", "list_literal",
    "list_literal_items", "parse_count", "parse_digits", "parse_double", "parse_event_time", "parse_invoice_time",
    "parse_iso_day", "parse_utc", "pluck", "split_field", "strip_apostrophes", "strip_symbols", "strip_trailing_punct",
    "tokenize", "unwrap_bytes_literal", "utc_day", "utc_text", "week_start",
]
