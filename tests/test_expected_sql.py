"""Each query with a fixed answer equals its expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pytest

from keyflow.plans import balances as B
from keyflow.plans import enrichment as EN
from keyflow.plans import logs as L
from keyflow.plans import preferences as P
from keyflow.plans import words as W

CASES = [
    (W.word_count_from, W.WORD_COUNT_SQL),
    (W.word_count_no_empty_from, W.WORD_COUNT_NO_EMPTY_SQL),
    (W.word_count_unicode_from, W.WORD_COUNT_UNICODE_SQL),
    (W.top_words_from, W.TOP_WORDS_SQL),
    (W.line_quarantine_from, W.LINE_QUARANTINE_SQL),
    (W.word_count_changes_daily_from, W.WORD_COUNT_CHANGES_DAILY_SQL),
    (W.word_count_unicode_updates_from, W.WORD_COUNT_UNICODE_UPDATES_SQL),
    (B.account_balances_from, B.ACCOUNT_BALANCES_SQL),
    (B.balance_updates_from, B.BALANCE_UPDATES_SQL),
    (B.transaction_quarantine_from, B.TRANSACTION_QUARANTINE_SQL),
    (B.decode_transactions_from, B.DECODE_TRANSACTIONS_SQL),
    (B.amount_or_zero_from, B.AMOUNT_OR_ZERO_SQL),
    (B.latest_event_time_from, B.LATEST_EVENT_TIME_SQL),
    (B.late_transactions_from, B.LATE_TRANSACTIONS_SQL),
    (B.name_key_mismatch_from, B.NAME_KEY_MISMATCH_SQL),
    (B.balance_overflow_accounts_from, B.BALANCE_OVERFLOW_ACCOUNTS_SQL),
    (B.balance_changelog_daily_from, B.BALANCE_CHANGELOG_DAILY_SQL),
    (B.observe_records_from, L.OBSERVE_RECORDS_SQL),
    (P.preference_counts_from, P.PREFERENCE_COUNTS_SQL),
    (P.preference_counts_no_zero_from, P.PREFERENCE_COUNTS_NO_ZERO_SQL),
    (P.preference_count_updates_from, P.PREFERENCE_COUNT_UPDATES_SQL),
    (P.current_colour_by_user_from, P.CURRENT_COLOUR_BY_USER_SQL),
    (P.vote_quarantine_from, P.VOTE_QUARANTINE_SQL),
    (P.rejected_colours_from, P.REJECTED_COLOURS_SQL),
    (P.decode_votes_from, P.DECODE_VOTES_SQL),
    (P.preference_counts_daily_from, P.PREFERENCE_COUNTS_DAILY_SQL),
    (L.log_scan_from, L.LOG_SCAN_SQL),
    (L.log_inspect_from, L.LOG_INSPECT_SQL),
    (L.count_changelog_current_from, L.COUNT_CHANGELOG_CURRENT_SQL),
    (L.count_log_to_text_from, L.COUNT_LOG_TO_TEXT_SQL),
    (L.log_partition_summary_from, L.LOG_PARTITION_SUMMARY_SQL),
    (L.hot_keys_from, L.HOT_KEYS_SQL),
    (L.log_validation_from, L.LOG_VALIDATION_SQL),
    (EN.purchase_enrichment_from, EN.PURCHASE_ENRICHMENT_SQL),
    (EN.purchase_enrichment_left_from, EN.PURCHASE_ENRICHMENT_LEFT_SQL),
    (EN.purchase_enrichment_inner_from, EN.PURCHASE_ENRICHMENT_INNER_SQL),
    (EN.purchase_enrichment_asof_left_from, EN.PURCHASE_ENRICHMENT_ASOF_LEFT_SQL),
    (EN.purchase_enrichment_asof_inner_from, EN.PURCHASE_ENRICHMENT_ASOF_INNER_SQL),
    (EN.purchase_versions_from, EN.PURCHASE_VERSIONS_SQL),
    (EN.enrichment_misses_from, EN.ENRICHMENT_MISSES_SQL),
    (EN.purchase_counts_by_user_from, EN.PURCHASE_COUNTS_BY_USER_SQL),
    (EN.current_user_table_from, EN.CURRENT_USER_TABLE_SQL),
    (EN.deleted_users_from, EN.DELETED_USERS_SQL),
    (EN.log_compact_from, EN.LOG_COMPACT_SQL),
    (EN.user_versions_from, EN.USER_VERSIONS_SQL),
    (EN.enrichment_corrections_from, EN.ENRICHMENT_CORRECTIONS_SQL),
    (W.word_count_takeover_from, W.WORD_COUNT_TAKEOVER_SQL),
    (L.log_cleanup_from, L.LOG_CLEANUP_SQL),
]

TABLES = ["text_lines", "colour_votes", "bank_transactions", "user_changes", "user_purchases",
          "count_changelog", "topic_configs"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__.removesuffix("_from") for q, _ in CASES])
def test_query_equals_reference_sql(spark, tables, query, sql):
    folder, con = tables
    assert _rows(query(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
