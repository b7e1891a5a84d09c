"""Request-log jobs against their equivalent SQL, plus the approximate quantiles."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck, tables_dir

from feedreel.plans import backfill as B
from feedreel.plans import requests as Q

CASES = [
    ("run_completeness_report", Q.run_completeness_report, Q.RUN_COMPLETENESS_SQL),
    ("pages_to_refetch", Q.pages_to_refetch, Q.PAGES_TO_REFETCH_SQL),
    ("request_error_rates", Q.request_error_rates, Q.ERROR_RATES_SQL),
    ("fetch_window_coverage", Q.fetch_window_coverage, Q.WINDOW_COVERAGE_SQL),
    ("reconcile_files_with_requests", Q.reconcile_files_with_requests, Q.RECONCILE_SQL),
    ("lost_results_by_run", Q.lost_results_by_run, Q.LOST_RESULTS_SQL),
    ("pagination_drift_ids", Q.pagination_drift_ids, Q.DRIFT_IDS_SQL),
    ("request_windows", lambda s, d: Q.request_windows(Q.requests(s, d)), Q.REQUEST_WINDOWS_SQL),
    ("run_resume_plan_by_kind", B.run_resume_plan_by_kind, B.RESUME_PLAN_SQL),
    ("backfill_release_windows", B.backfill_release_windows, B.BACKFILL_WINDOWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_request_job_matches_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql, name)


def test_latency_quantiles_within_rank_error(spark, small):
    import math

    got = {r.request_date: r for r in Q.request_latency_quantiles(spark, small).collect()}
    by_day = {}
    for r in Q.requests(spark, small).select("requested_at", "elapsed_ms").collect():
        by_day.setdefault(r.requested_at.date(), []).append(r.elapsed_ms)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert v in values
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
