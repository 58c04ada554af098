"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from tests.compare import duck
from tunestar.plans import approx
from tunestar.sources.tables import Store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_monthly_active_customers_within_five_percent(spark, folder):
    got = {(r.year, r.month_number): r.active_customers_est
           for r in approx.approx_monthly_active_customers(Store(spark, folder)).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(folder).execute(
        "SELECT year(invoice_date), month(invoice_date), COUNT(DISTINCT customer_id) "
        "FROM invoice GROUP BY 1, 2").fetchall())
    assert got.keys() == exact.keys()
    bad = {k: (got[k], exact[k]) for k in exact if abs(got[k] - exact[k]) > 0.05 * exact[k]}
    assert not bad


def test_distinct_tracks_within_five_percent(spark, folder):
    got = {r.country: r.tracks_est
           for r in approx.approx_distinct_tracks_by_country(Store(spark, folder)).collect()}
    exact = dict(duck(folder).execute(
        "SELECT i.billing_country, COUNT(DISTINCT l.track_id) FROM invoice_line l "
        "JOIN (SELECT DISTINCT invoice_id, billing_country FROM invoice) i "
        "ON l.invoice_id = i.invoice_id WHERE l.track_id IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    bad = {k: (got[k], exact[k]) for k in exact if abs(got[k] - exact[k]) > 0.05 * exact[k]}
    assert not bad


def test_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    totals = {}
    for country, total in con.execute(
            "SELECT billing_country, total FROM (SELECT DISTINCT * FROM invoice) "
            "WHERE total IS NOT NULL").fetchall():
        totals.setdefault(country, []).append(total)
    rows = approx.approx_invoice_total_quantiles(Store(spark, folder)).collect()
    assert {r.country for r in rows} == set(totals)
    for r in rows:
        values = totals[r.country]
        assert r.invoices == len(values)
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)


def test_heavy_hitters_respect_share_bounds(spark, folder):
    got = {r.track_id: r.lines_est
           for r in approx.approx_heavy_hitter_tracks(Store(spark, folder)).collect()}
    counts = dict(duck(folder).execute(
        "SELECT track_id, COUNT(*) FROM invoice_line WHERE track_id IS NOT NULL "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    for t, n in counts.items():
        if n >= 0.005 * total:
            assert t in got
        if n < 0.004 * total:
            assert t not in got
    assert all(abs(got[t] - counts[t]) <= 0.02 * counts[t] for t in got)


def test_sampled_revenue_interval_covers_most_groups(spark, folder):
    rows = approx.approx_country_revenue_by_sample(Store(spark, folder)).collect()
    exact = {(c, y): float(v or 0) for c, y, v in duck(folder).execute(
        "SELECT i.billing_country, year(i.invoice_date), SUM(l.unit_price * l.quantity) "
        "FROM (SELECT DISTINCT invoice_id, billing_country, invoice_date FROM invoice) i "
        "JOIN (SELECT DISTINCT * FROM invoice_line) l ON l.invoice_id = i.invoice_id "
        "GROUP BY 1, 2").fetchall()}
    big = [r for r in rows if r.sampled_invoices >= 30 and (r.country, r.year) in exact]
    assert big
    covered = sum(r.ci_low <= exact[(r.country, r.year)] <= r.ci_high for r in big)
    assert covered >= 0.8 * len(big)
