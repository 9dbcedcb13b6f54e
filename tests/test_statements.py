"""Check that every query with an exact SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.catalog import QUERIES
from daybook.plans.staging import LoadError
from daybook.specs import load_spec_sql
from tests.results import assert_matches_sql

# These queries load the marts without quarantine, so they must fail on null or duplicate keys.
STRICT_QUERIES = {
    "account_balance_day",
    "account_turnover_day",
    "balance_backfill",
    "balance_late_restatement",
    "day_rerun",
    "delete_date_slice",
    "load_audit_completed",
    "load_audit_error",
    "month_load",
    "opening_balance_seed",
    "range_load_rollback",
    "rate_update_restatement",
    "stale_days_refresh",
    "turnover_backfill",
    "turnover_late_merge",
}
# These queries have no exact expected result. They are covered by the estimate, graph and model tests.
QUERIES_WITHOUT_SPEC = {
    "account_communities",
    "account_flow_rank",
    "account_inactivity_model",
    "account_segments",
    "account_side_classifier",
    "approx_active_accounts",
    "approx_amount_quantiles",
    "posting_anomaly_scores",
    "turnover_forecast",
}
QUERIES_WITH_SPEC = sorted(set(QUERIES) - QUERIES_WITHOUT_SPEC)
DIRTY_FIXTURE_BY_QUERY = {
    **dict.fromkeys(STRICT_QUERIES, "unruly_bank"),
    "deliveries_to_marts": "delivering_bank",
}

CASES = [
    *(("small_bank", name) for name in QUERIES_WITH_SPEC),
    *(
        (DIRTY_FIXTURE_BY_QUERY.get(name, "broken_bank"), name)
        for name in QUERIES_WITH_SPEC
    ),
    *(("empty_bank", name) for name in sorted(QUERIES)),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each query uses only one core on tables this small."""

    def check_query(data_dir, name):
        result = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITHOUT_SPEC:
            assert result.isEmpty()
        else:
            assert_matches_sql(result, data_dir, load_spec_sql(name))

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (bank, name): pool.submit(check_query, request.getfixturevalue(bank), name)
        for bank, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(STRICT_QUERIES))
def test_strict_load_fails_on_null_or_duplicate_keys(spark, broken_bank, name):
    with pytest.raises(LoadError, match="null or repeated keys"):
        QUERIES[name](spark, broken_bank)
