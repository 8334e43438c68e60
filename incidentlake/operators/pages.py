"""Facts extracted from saved live-map pages.

HTML is not XML, so Spark's XPath functions reject ordinary pages.  Each
partition of pages is parsed with the standard library's ``html.parser``
inside ``mapInPandas``; the parser is a small element-stack walker, and the
rest (joins, counts) stays in Spark.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Parsing helpers travel to executors by value; workers only need the
# standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAP_PANE_CLASS = "leaflet-map-pane"
ICON_MARKER = "wm-alert-icon"
GEOCODING_CLASS = "wm-rgeocoding"
POPUP_CLASS = "wm-alert-details"
# Popup fields in output order: (output column, class of the field element).
POPUP_FIELDS = [
    ("title", "wm-alert-details__title"),
    ("address", "wm-alert-details__address"),
    ("description", "wm-alert-details__description"),
    ("reporter", "wm-alert-details__reporter-name"),
    ("time", "wm-alert-details__time"),
]

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class _Element:
    tag: str
    classes: list[str]
    text: list[str] = field(default_factory=list)
    popup: dict | None = None          # set on popup elements
    field_name: str | None = None      # set on popup field elements
    owner: dict | None = None          # popup a field element belongs to
    label: bool = False


@dataclass
class PageFacts:
    icons: int = 0
    label: str | None = None
    popups: list[dict] = field(default_factory=list)


class _PageWalker(HTMLParser):
    """Tracks open elements; records icons, the geocoding label and popups.

    An element's text is collected into every open element, so a closed
    element holds its full text content.  Elements still open when the
    input ends (a truncated page) count as missing, except for the label.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.facts = PageFacts()
        self.pane_depth: int | None = None
        self.pane_seen = False
        self.label_done = False

    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        class_attr = attr.get("class") or ""
        classes = class_attr.split()
        if self.pane_depth is not None and tag == "div" and ICON_MARKER in class_attr:
            self.facts.icons += 1
        if tag in VOID_ELEMENTS:
            return
        el = _Element(tag, classes)
        if MAP_PANE_CLASS in classes and not self.pane_seen:
            self.pane_seen = True
            self.pane_depth = len(self.stack)
        if GEOCODING_CLASS in classes and not self.label_done:
            el.label = True
            self.label_done = True
        if POPUP_CLASS in classes:
            el.popup = {"fields": {}, "taken": set()}
            self.facts.popups.append(el.popup)
        owner = next((e.popup for e in reversed(self.stack) if e.popup is not None), None)
        if owner is not None:
            for name, cls in POPUP_FIELDS:
                if cls in classes:
                    if name not in owner["taken"]:  # the first element counts, also if others lie inside it
                        owner["taken"].add(name)
                        el.field_name, el.owner = name, owner
                    break
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            self._close(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._close(i)
                return

    def _close(self, index: int):
        while len(self.stack) > index:
            el = self.stack.pop()
            if self.pane_depth is not None and len(self.stack) == self.pane_depth:
                self.pane_depth = None
            text = "".join(el.text).strip()
            if el.label:
                self.facts.label = text
            if el.field_name:
                el.owner["fields"][el.field_name] = text

    def end_of_page(self):
        """A label still open holds all there is of it; open popup fields stay missing."""
        for el in self.stack:
            if el.label:
                self.facts.label = "".join(el.text).strip()

    def handle_data(self, data):
        for el in self.stack:
            el.text.append(data)


def parse_page(html: str | None) -> PageFacts:
    """Icons, geocoding label and popups of one page."""
    walker = _PageWalker()
    if html:
        walker.feed(html)
        # A page may be cut off: text before the cut counts, half a tag does not.
        walker.rawdata = walker.rawdata.partition("<")[0]
        walker.close()
        walker.end_of_page()
    return walker.facts


ICON_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()),
                            T.StructField("icons", T.IntegerType())])
LABEL_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()),
                             T.StructField("fetched_at", T.TimestampType()),
                             T.StructField("label", T.StringType())])
POPUP_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("popup_index", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name, _ in POPUP_FIELDS])


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.name for f in schema.fields])


def count_alert_icons(pages: DataFrame) -> DataFrame:
    """page_id, icons: alert-icon divs inside the map pane (0 when none)."""
    def run(batches):
        for pdf in batches:
            rows = [{"page_id": r.page_id, "icons": parse_page(r.html).icons}
                    for r in pdf.itertuples(index=False)]
            yield _frame(rows, ICON_SCHEMA)
    return pages.select("page_id", "html").mapInPandas(run, ICON_SCHEMA)


def geocoding_labels(pages: DataFrame) -> DataFrame:
    """page_id, fetched_at, label for pages showing a geocoding label."""
    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                label = parse_page(r.html).label
                if label is not None:
                    rows.append({"page_id": r.page_id, "fetched_at": r.fetched_at, "label": label})
            yield _frame(rows, LABEL_SCHEMA)
    return pages.select("page_id", "fetched_at", "html").mapInPandas(run, LABEL_SCHEMA)


def page_alerts(pages: DataFrame) -> DataFrame:
    """One row per popup holding all five fields, with its position on the page."""
    names = [name for name, _ in POPUP_FIELDS]

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                for i, popup in enumerate(parse_page(r.html).popups):
                    got = popup["fields"]
                    if all(n in got for n in names):
                        rows.append({"page_id": r.page_id, "popup_index": i, **{n: got[n] for n in names}})
            yield _frame(rows, POPUP_SCHEMA)
    return pages.select("page_id", "html").mapInPandas(run, POPUP_SCHEMA)
