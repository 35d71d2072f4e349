"""Reports against DuckDB statements of what they return, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import checks, credits, loads, reports
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (credits.late_documents, credits.LATE_DOCUMENTS_SQL),
    (credits.returns_rate_by_item, credits.RETURNS_RATE_BY_ITEM_SQL),
    (reports.currency_mix_monthly, reports.CURRENCY_MIX_MONTHLY_SQL),
    (credits.over_credited_lines, credits.OVER_CREDITED_LINES_SQL),
    (credits.orphan_lines, credits.ORPHAN_LINES_SQL),
    (credits.repeated_document_lines, credits.REPEATED_DOCUMENT_LINES_SQL),
    (credits.gross_returns_net_monthly, credits.GROSS_RETURNS_NET_MONTHLY_SQL),
    (reports.rate_gaps, reports.RATE_GAPS_SQL),
    (reports.monthly_rate_stats, reports.MONTHLY_RATE_STATS_SQL),
    (reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (credits.broken_credit_links, credits.BROKEN_CREDIT_LINKS_SQL),
    (credits.credit_lag_stats, credits.CREDIT_LAG_STATS_SQL),
    (credits.earliest_documents, credits.EARLIEST_DOCUMENTS_SQL),
    (checks.normalized_key_collisions, checks.NORMALIZED_KEY_COLLISIONS_SQL),
    (credits.shift_dates, credits.SHIFT_DATES_SQL),
    (loads.salesperson_dimension, loads.SALESPERSON_DIMENSION_SQL),
    (loads.country_dimension, loads.COUNTRY_DIMENSION_SQL),
]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), f"{sf_dir('0.01')}/../odd"], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, query, sql, folder):
    assert_same(query(spark, folder), duck(folder, sql))
