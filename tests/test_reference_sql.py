"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from feedstats.plans import archives, bus, collected, entry, history, lines, listings, sinks, streams
from tests.helpers import duck, first_difference, rows_of, spark_rows

# (job, reference SQL) pairs; batch jobs first, then jobs that write and stream.
CASES = {
    "entry_average_score": (entry.entry_average_score, entry.ENTRY_AVERAGE_SCORE_SQL),
    "newest_per_subreddit": (listings.newest_per_subreddit, listings.NEWEST_PER_SUBREDDIT_SQL),
    "drop_seen_posts": (listings.drop_seen_posts, listings.DROP_SEEN_POSTS_SQL),
    "first_seen_posts": (listings.first_seen_posts, listings.FIRST_SEEN_POSTS_SQL),
    "score_growth_per_post": (listings.score_growth_per_post, listings.SCORE_GROWTH_PER_POST_SQL),
    "new_posts_per_poll": (listings.new_posts_per_poll, listings.NEW_POSTS_PER_POLL_SQL),
    "project_listing_post": (listings.project_listing_post, listings.PROJECT_LISTING_POST_SQL),
    "route_posts_to_topics": (listings.route_posts_to_topics, listings.ROUTE_POSTS_TO_TOPICS_SQL),
    "listing_page_checks": (listings.listing_page_checks, listings.LISTING_PAGE_CHECKS_SQL),
    "feed_average_score_end_to_end": (listings.feed_average_score_end_to_end, listings.FEED_AVERAGE_SCORE_END_TO_END_SQL),
    "decode_feed_lines": (lines.decode_feed_lines, lines.DECODE_FEED_LINES_SQL),
    "tumbling_window_assign": (lines.tumbling_window_assign, lines.TUMBLING_WINDOW_ASSIGN_SQL),
    "window_post_count": (lines.window_post_count, lines.WINDOW_POST_COUNT_SQL),
    "window_count_by_subreddit": (lines.window_count_by_subreddit, lines.WINDOW_COUNT_BY_SUBREDDIT_SQL),
    "window_max_score": (lines.window_max_score, lines.WINDOW_MAX_SCORE_SQL),
    "unpack_window_bundles": (lines.unpack_window_bundles, lines.UNPACK_WINDOW_BUNDLES_SQL),
    "late_lines": (lines.late_lines, lines.LATE_LINES_SQL),
    "archived_line_stats": (lines.archived_line_stats, lines.ARCHIVED_LINE_STATS_SQL),
    "json_roundtrip": (archives.json_roundtrip, archives.JSON_ROUNDTRIP_SQL),
    "archive_post_count": (archives.archive_post_count, archives.ARCHIVE_POST_COUNT_SQL),
    "archive_count_by_subreddit": (archives.archive_count_by_subreddit, archives.ARCHIVE_COUNT_BY_SUBREDDIT_SQL),
    "archive_max_score": (archives.archive_max_score, archives.ARCHIVE_MAX_SCORE_SQL),
    "rank_subreddits_by_count": (archives.rank_subreddits_by_count, archives.RANK_SUBREDDITS_BY_COUNT_SQL),
    "archive_average_score": (archives.archive_average_score, archives.ARCHIVE_AVERAGE_SCORE_SQL),
    "daily_community_summary": (archives.daily_community_summary, archives.DAILY_COMMUNITY_SUMMARY_SQL),
    "archive_duplicates": (archives.archive_duplicates, archives.ARCHIVE_DUPLICATES_SQL),
    "latest_snapshot": (history.latest_snapshot, history.LATEST_SNAPSHOT_SQL),
    "dedup_snapshot_history": (history.dedup_snapshot_history, history.DEDUP_SNAPSHOT_HISTORY_SQL),
    "snapshot_history_gaps": (history.snapshot_history_gaps, history.SNAPSHOT_HISTORY_GAPS_SQL),
    "reconcile_stream_batch": (history.reconcile_stream_batch, history.RECONCILE_STREAM_BATCH_SQL),
    "topic_offset_ranges": (bus.topic_offset_ranges, bus.TOPIC_OFFSET_RANGES_SQL),
    "duplicate_messages": (bus.duplicate_messages, bus.DUPLICATE_MESSAGES_SQL),
    "topic_archive_completeness": (bus.topic_archive_completeness, bus.TOPIC_ARCHIVE_COMPLETENESS_SQL),
    "route_conflicts": (bus.route_conflicts, bus.ROUTE_CONFLICTS_SQL),
    "topic_window_stats": (bus.topic_window_stats, bus.TOPIC_WINDOW_STATS_SQL),
    "misrouted_messages": (bus.misrouted_messages, bus.MISROUTED_MESSAGES_SQL),
    "producer_clock_gap": (bus.producer_clock_gap, bus.PRODUCER_CLOCK_GAP_SQL),
    "update_seen_set": (sinks.update_seen_set, listings.UPDATE_SEEN_SET_SQL),
    "stream_count_by_subreddit": (streams.stream_count_by_subreddit, bus.STREAM_COUNT_BY_SUBREDDIT_SQL),
    "running_average_snapshots": (streams.running_average_snapshots, bus.RUNNING_AVERAGE_SNAPSHOTS_SQL),
    "line_fanout_sinks": (streams.line_fanout_sinks, lines.LINE_FANOUT_SINKS_SQL),
    "windowed_line_stats": (streams.windowed_line_stats, lines.WINDOWED_LINE_STATS_SQL),
    "closed_windows_append": (streams.closed_windows_append, lines.CLOSED_WINDOWS_APPEND_SQL),
    "reconcile_window_counts": (streams.reconcile_window_counts, lines.RECONCILE_WINDOW_COUNTS_SQL),
    "reconcile_count_by_subreddit": (streams.reconcile_count_by_subreddit, bus.RECONCILE_COUNT_BY_SUBREDDIT_SQL),
    "community_poll_yield": (listings.community_poll_yield, listings.COMMUNITY_POLL_YIELD_SQL),
    "reconcile_line_stats": (streams.reconcile_line_stats, lines.RECONCILE_LINE_STATS_SQL),
    "archive_record_audit": (bus.archive_record_audit, bus.ARCHIVE_RECORD_AUDIT_SQL),
    "topic_consumer_lag": (bus.topic_consumer_lag, bus.TOPIC_CONSUMER_LAG_SQL),
    "daily_top_posts": (listings.daily_top_posts, listings.DAILY_TOP_POSTS_SQL),
    "rebuild_snapshot_history": (history.rebuild_snapshot_history, history.REBUILD_SNAPSHOT_HISTORY_SQL),
    "snapshot_latency": (history.snapshot_latency, history.SNAPSHOT_LATENCY_SQL),
    "backfill_archive": (streams.backfill_archive, bus.BACKFILL_ARCHIVE_SQL),
    "snapshot_mean_drift": (history.snapshot_mean_drift, history.SNAPSHOT_MEAN_DRIFT_SQL),
    "post_change_history": (collected.post_change_history, collected.POST_CHANGE_HISTORY_SQL),
    "uncollected_periods": (collected.uncollected_periods, collected.UNCOLLECTED_PERIODS_SQL),
    "prune_seen_ids": (collected.prune_seen_ids, collected.PRUNE_SEEN_IDS_SQL),
    "community_key_terms": (collected.community_key_terms, collected.COMMUNITY_KEY_TERMS_SQL),
}


def _compare(spark, base_dir, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, base_dir))
    expected = rows_of(duck(base_dir).execute(sql).fetchall())
    extra, missing = first_difference(got, expected)
    assert got == expected, f"{name}: {len(got)} rows vs {len(expected)}; only in job {extra}; only in SQL {missing}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    if name == "entry_average_score":
        pytest.skip("the odd tables hold no routed event types")
    _compare(spark, odd_dir, name)
