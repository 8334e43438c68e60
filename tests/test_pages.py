"""Page extraction on made-up pages, checked against a direct count."""

import html
import re

import pytest

from incidentlake.operators import pages

# Made-up page: a label with an entity, icons including a decoy class, a span
# that is not a div, one complete popup, one missing fields, and a popup cut
# off by the end of the page.
PAGE = (
    '<html><head><title>x</title></head><body>'
    '<header><span class="wm-rgeocoding"> Vega &amp; Sur </span></header>'
    '<div class="wm-alert-icon">outside the pane</div>'
    '<div class="leaflet-map-pane">'
    '<div class="leaflet-marker-icon wm-alert-icon wm-alert-icon--jam"></div>'
    '<div class="wm-alert-icon-legend"></div><span class="wm-alert-icon"></span>'
    '<div class="leaflet-popup-pane">'
    '<div class="wm-alert-details"><div class="wm-alert-details__title">Jam</div>'
    '<div class="wm-alert-details__address">Av. Uno, <b>Centro</b></div>'
    '<div class="wm-alert-details__description">lento</div>'
    '<div class="wm-alert-details__reporter-name">drv_1</div>'
    '<div class="wm-alert-details__time">hace 3 minutos</div></div>'
    '<div class="wm-alert-details"><div class="wm-alert-details__title">Hazard</div></div>'
    '<div class="wm-alert-details"><div class="wm-alert-details__title">Police</div>'
    '<div class="wm-alert-details__address">Calle 2</div>'
    '<div class="wm-alert-details__description">control</div>'
    '<div class="wm-alert-details__reporter-name">drv_2</div>'
    '<div class="wm-alert-details__time">hace 1'
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_icons_label_and_popups(spark):
    import datetime

    at = datetime.datetime(2026, 2, 3, 4, 5, 6)
    df = _pages(spark, [(1, "u", at, PAGE), (2, "u", at, "<html><body>no map</body></html>")])
    icons = dict((r.page_id, r.icons) for r in pages.count_alert_icons(df).collect())
    assert icons == {1: 2, 2: 0}
    labels = [(r.page_id, r.label) for r in pages.geocoding_labels(df).collect()]
    assert labels == [(1, "Vega & Sur")]
    popups = [tuple(r) for r in pages.page_alerts(df).collect()]
    assert popups == [(1, 0, "Jam", "Av. Uno, Centro", "lento", "drv_1", "hace 3 minutos")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_icon_counts_agree_with_a_direct_scan(spark, data_root, folder):
    import os

    import duckdb

    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    rows = duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{root}/map_pages.parquet')").fetchall()
    expected = {}
    for page_id, html in rows:
        start = html.find('class="leaflet-map-pane"')
        pane = html[start:] if start >= 0 else ""
        tags = re.findall(r'<div\b[^>]*\bclass="([^"]*)"[^>]*>', pane)
        expected[page_id] = sum("wm-alert-icon" in c for c in tags)
    df = _pages(spark, [(pid, "u", None, html) for pid, html in rows])
    got = dict((r.page_id, r.icons) for r in pages.count_alert_icons(df).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_agree_with_a_direct_scan(spark, data_root, folder):
    import os

    import duckdb

    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    rows = duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{root}/map_pages.parquet')").fetchall()
    expected = {}
    for page_id, text in rows:
        # The label element holds plain text in these pages.
        m = re.search(r'<(\w+)[^>]*class="[^"]*\bwm-rgeocoding\b[^"]*"[^>]*>([^<]*)</\1>', text)
        if m:
            expected[page_id] = html.unescape(m.group(2)).strip()
    df = _pages(spark, [(pid, "u", None, text) for pid, text in rows])
    got = {r.page_id: r.label for r in pages.geocoding_labels(df).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popups_agree_with_a_direct_scan(spark, data_root, folder):
    import os

    import duckdb

    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    rows = duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{root}/map_pages.parquet')").fetchall()
    names = [("title", "title"), ("address", "address"), ("description", "description"),
             ("reporter", "reporter-name"), ("time", "time")]
    expected = set()
    for page_id, text in rows:
        # Popups in these pages are flat: each field is a closed div with text only.
        parts = re.split(r'<div class="wm-alert-details">', text)[1:]
        for i, part in enumerate(parts):
            found = {}
            for out, cls in names:
                m = re.search(rf'<div class="wm-alert-details__{cls}">([^<]*)</div>', part)
                if m:
                    found[out] = html.unescape(m.group(1)).strip()
            if len(found) == len(names):
                expected.add((page_id, i, *[found[o] for o, _ in names]))
    df = _pages(spark, [(pid, "u", None, text) for pid, text in rows])
    assert {tuple(r) for r in pages.page_alerts(df).collect()} == expected
