"""Every deterministic query against its reference SQL, on the small and the odd tables."""

import pytest
from oracle import assert_same

from erario.plans import dimensions, landing, outlook, refresh, revisions, watchlist
from erario.sources import catalog

CASES = {
    "ledger_landing": (landing.ledger_landing, landing.LEDGER_LANDING_SQL),
    "source_catalog": (landing.source_catalog_at, catalog.SOURCE_CATALOG_REPORT_SQL),
    "scan_conformed": (landing.scan_conformed, landing.SCAN_CONFORMED_SQL),
    "scan_wide": (watchlist.scan_wide, watchlist.SCAN_WIDE_SQL),
    "schema_drift": (landing.schema_drift_at, landing.SCHEMA_DRIFT_SQL),
    "watchlist_codes": (watchlist.watchlist_codes_at, watchlist.WATCHLIST_CODES_SQL),
    "filter_scope": (landing.filter_scope_at, landing.FILTER_SCOPE_SQL),
    "stamp_version": (landing.stamp_version_at, landing.STAMP_VERSION_SQL),
    "semi_watchlist": (watchlist.semi_watchlist_rows, watchlist.SEMI_WATCHLIST_SQL),
    "anti_unmatched": (watchlist.anti_unmatched, watchlist.ANTI_UNMATCHED_SQL),
    "watchlist_profile": (watchlist.watchlist_profile_at, watchlist.WATCHLIST_PROFILE_SQL),
    "label_code_name": (dimensions.label_code_name, dimensions.LABEL_CODE_NAME_SQL),
    "label_generic": (dimensions.label_generic, dimensions.LABEL_GENERIC_SQL),
    "label_classifier": (dimensions.label_classifier, dimensions.LABEL_CLASSIFIER_SQL),
    "label_project": (dimensions.label_project, dimensions.LABEL_PROJECT_SQL),
    "month_label": (dimensions.month_label_at, dimensions.MONTH_LABEL_SQL),
    "month_start": (dimensions.month_start_at, dimensions.MONTH_START_SQL),
    "month_default": (dimensions.month_default_at, dimensions.MONTH_DEFAULT_SQL),
    "code_strip_zeros": (dimensions.code_strip_zeros, dimensions.CODE_STRIP_ZEROS_SQL),
    "key_strip_decimal": (dimensions.key_strip_decimal_at, dimensions.KEY_STRIP_DECIMAL_SQL),
    "key_from_label": (dimensions.key_from_label_at, dimensions.KEY_FROM_LABEL_SQL),
    "amount_lenient": (dimensions.amount_lenient_at, dimensions.AMOUNT_LENIENT_SQL),
    "code_from_number": (watchlist.code_from_number_at, watchlist.CODE_FROM_NUMBER_SQL),
    "version_text": (landing.version_text_at, landing.VERSION_TEXT_SQL),
    "year_closed": (refresh.year_closed_at, refresh.YEAR_CLOSED_SQL),
    "rows_live": (refresh.rows_live_at, refresh.ROWS_LIVE_SQL),
    "rows_pending_archive": (refresh.rows_pending_archive_at, refresh.ROWS_PENDING_ARCHIVE_SQL),
    "stale_by_stamp": (refresh.stale_by_stamp_at, refresh.STALE_BY_STAMP_SQL),
    "totals_as_reported": (revisions.totals_as_reported_at, revisions.TOTALS_AS_REPORTED_SQL),
    "classifier_shares": (outlook.classifier_shares_at, outlook.CLASSIFIER_SHARES_SQL),
    "year_end_projection": (outlook.year_end_projection_at, outlook.YEAR_END_PROJECTION_SQL),
    "code_names": (outlook.code_names_at, outlook.CODE_NAMES_SQL),
    "stamp_newest_year": (refresh.stamp_newest_year_at, refresh.STAMP_NEWEST_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf0001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd_dir), odd_dir, sql)
