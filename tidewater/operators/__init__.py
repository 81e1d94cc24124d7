"""DataFrame operators: grouping, deduplication and ranking, pairs within a row, graphs."""

from tidewater.operators.grouping import (
    ascending, best_per_group, count_matches, dedupe, descending, explode_pairs, group_avg, group_count, group_sum,
    latest_per_key, rank_within, top_groups, word_count,
)

__all__ = [
    "ascending", "best_per_group", "count_matches", "dedupe", "descending", "explode_pairs", "group_avg",
    "group_count", "group_sum", "latest_per_key", "rank_within", "top_groups", "word_count",
]
