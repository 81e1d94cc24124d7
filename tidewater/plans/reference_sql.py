"""Shared SQL fragments for the DuckDB queries kept beside each report.

Those queries state, in plain SQL over the raw input tables, what a report
must return; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

# A signed decimal: digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def sql_double(cell: str) -> str:
    """Decimal text (spaces trimmed) as DOUBLE, else NULL."""
    t = f"trim({cell}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_count(cell: str) -> str:
    """Decimal text truncated toward zero as BIGINT, else NULL."""
    t = f"trim({cell}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38, 18))) AS BIGINT) END)"


def sql_iso_day(cell: str) -> str:
    """Strict yyyy-MM-dd text naming a real day, else NULL."""
    return f"(CASE WHEN regexp_full_match({cell}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({cell} AS DATE) END)"


def sql_event_time(cell: str) -> str:
    """Strict yyyy-MM-dd HH:mm:ss text naming a real time, as TIMESTAMP, else NULL."""
    return (f"(CASE WHEN regexp_full_match({cell}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({cell}, '%Y-%m-%d %H:%M:%S') END)")
