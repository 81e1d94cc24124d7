"""Each single step run over a whole input table matches its reference SQL."""

from __future__ import annotations

import pytest

from expected_sql import assert_same_rows
from tidewater.plans import mentions, steps

CASES = [
    (steps.project, steps.PROJECT_SQL), (steps.derive_column, steps.DERIVE_COLUMN_SQL),
    (steps.project_expr, steps.PROJECT_EXPR_SQL), (steps.rename_column, steps.RENAME_COLUMN_SQL),
    (steps.filter_equals, steps.FILTER_EQUALS_SQL), (steps.filter_not_null, steps.FILTER_NOT_NULL_SQL),
    (steps.group_sum_quantity, steps.GROUP_SUM_SQL), (steps.group_count_language, steps.GROUP_COUNT_SQL),
    (steps.group_avg_price, steps.GROUP_AVG_SQL), (steps.sort_multi_key, steps.SORT_MULTI_KEY_SQL),
    (steps.word_count_values, steps.WORD_COUNT_SQL), (steps.upper_case, steps.UPPER_CASE_SQL),
    (steps.trim_spaces, steps.TRIM_SPACES_SQL), (steps.collapse_whitespace, steps.COLLAPSE_WHITESPACE_SQL),
    (steps.strip_trailing_punct, steps.STRIP_TRAILING_PUNCT_SQL), (steps.strip_symbols, steps.STRIP_SYMBOLS_SQL),
    (steps.strip_apostrophes, steps.STRIP_APOSTROPHES_SQL),
    (steps.unwrap_bytes_literal, steps.UNWRAP_BYTES_LITERAL_SQL),
    (steps.flatten_list_literal, steps.FLATTEN_LIST_LITERAL_SQL), (steps.split_field, steps.SPLIT_FIELD_SQL),
    (steps.extract_track_id, steps.EXTRACT_TRACK_ID_SQL), (steps.parse_timestamp, steps.PARSE_TIMESTAMP_SQL),
    (steps.to_day, steps.TO_DAY_SQL), (steps.decode_payload, steps.DECODE_PAYLOAD_SQL),
    (steps.tokenize, steps.TOKENIZE_SQL), (steps.flatten_newlines, steps.FLATTEN_NEWLINES_SQL),
    (steps.extract_hashtags, steps.EXTRACT_HASHTAGS_SQL), (steps.pluck_field, steps.PLUCK_FIELD_SQL),
    (mentions.mentions_rewrite, mentions.MENTIONS_DEDUPE_SQL),
]


@pytest.mark.parametrize("step, sql", CASES, ids=[step.__name__ for step, _ in CASES])
def test_step_matches_reference_sql(spark, tables, step, sql):
    assert_same_rows(step(spark, tables), tables, sql)


@pytest.mark.parametrize("step, sql", CASES[11:22], ids=[step.__name__ for step, _ in CASES[11:22]])
def test_step_on_odd_rows(spark, odd_tables, step, sql):
    assert_same_rows(step(spark, odd_tables), odd_tables, sql)
