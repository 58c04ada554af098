"""A star small enough to check by hand, built in both modes.

The store rows are made up for the test. Track 5 names an album that does not
exist, so it and the line that sold it drop out of the star. Invoices 1 and 2
share the clock time 00:00:00, which the legacy time dimension repeats.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tunestar.plans import reports

D = Decimal


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _write(spark, folder, "genre", [(1, "Rock"), (2, "Soundtrack"), (3, None)],
           "genre_id bigint, name string")
    _write(spark, folder, "media_type", [(1, "audio"), (2, "video")],
           "media_type_id bigint, name string")
    _write(spark, folder, "album", [(1, "First", 1)],
           "album_id bigint, title string, artist_id bigint")
    _write(spark, folder, "track",
           [(1, "Echo", 1, 1, 1, None, 1000, 10, D("0.98")),
            (2, "Echo", 1, 1, 1, None, 1000, 10, D("0.99")),
            (3, "Pilot", 1, 2, 2, None, 1000, 10, D("1.99")),
            (4, "Dusk", 1, 1, 3, None, 1000, 10, D("2.00")),
            (5, "Orphan", 9, 1, 1, None, 1000, 10, D("0.99"))],
           "track_id bigint, name string, album_id bigint, media_type_id bigint, "
           "genre_id bigint, composer string, milliseconds bigint, bytes bigint, "
           "unit_price decimal(10,2)")
    person = ("first_name string, last_name string, company string, address string, "
              "city string, state string, country string, postal_code string, "
              "phone string, fax string, email string")
    _write(spark, folder, "store_customer",
           [(1, "A", "B", "Acme", "x", "x", None, "NO", None, None, None, "a@x", 1),
            (2, "C", "D", None, "x", "x", None, "BR", None, None, None, "c@x", 1)],
           f"customer_id bigint, {person}, support_rep_id bigint")
    _write(spark, folder, "invoice",
           [(1, 1, dt.datetime(2021, 1, 3, 0, 0, 0), "x", "x", None, "NO", None, D("4.95")),
            (2, 1, dt.datetime(2021, 4, 5, 0, 0, 0), "x", "x", None, "SE", None, D("2.00")),
            (3, 2, dt.datetime(2021, 4, 5, 13, 5, 7), "x", "x", None, "BR", None,
             D("6.96"))],
           "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
           "billing_address string, billing_city string, billing_state string, "
           "billing_country string, billing_postal_code string, total decimal(10,2)")
    _write(spark, folder, "invoice_line",
           [(1, 1, 1, D("0.98"), 1), (2, 1, 2, D("0.99"), 2), (3, 1, 3, D("1.99"), 1),
            (4, 2, 4, D("2.00"), 1), (5, 3, 3, D("1.99"), 3), (6, 3, 5, D("0.99"), 1)],
           "invoice_line_id bigint, invoice_id bigint, track_id bigint, "
           "unit_price decimal(10,2), quantity bigint")
    return folder


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_mean_invoice_by_company(spark, store_dir):
    got = _rows(reports.avg_invoice_by_company_job(spark, store_dir), "customer", "average")
    assert [c for c, _ in got] == [None, "Acme"]
    assert got[0][1] == pytest.approx(6.96)
    assert got[1][1] == pytest.approx(4.2125)


def test_media_type_popularity(spark, store_dir):
    got = reports.media_type_popularity_job(spark, store_dir).collect()
    assert [tuple(r)[:2] for r in got] == [("audio", 3), ("video", 2)]


@pytest.mark.parametrize("as_written, want", [
    (False, [("April", D("7.97")), ("January", D("4.95"))]),
    (True, [("April", D("9.97")), ("January", D("9.90"))])])
def test_monthly_sales(spark, store_dir, as_written, want):
    job = reports.monthly_sales_as_written_job if as_written else reports.monthly_sales_job
    got = [(r.month, r.total_sales) for r in job(spark, store_dir).collect()]
    assert got == want


def test_top_countries(spark, store_dir):
    got = [tuple(r)[:2] for r in reports.top_countries_job(spark, store_dir).collect()]
    assert got == [("NO", 4), ("BR", 3), ("SE", 1)]


@pytest.mark.parametrize("as_written, want", [
    (False, [("Pilot", 4), ("Echo", 3), ("Dusk", 1)]),
    (True, [("Echo", 6), ("Pilot", 5), ("Dusk", 2)])])
def test_top_tracks(spark, store_dir, as_written, want):
    job = reports.top_tracks_as_written_job if as_written else reports.top_tracks_job
    got = [tuple(r)[:2] for r in job(spark, store_dir).collect()]
    assert got == want
