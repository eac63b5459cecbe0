"""Finding station files on the archive's HTML index pages.

Anchors are read with the standard library's HTML parser inside
``mapInPandas``: each task parses its own pages (Arrow batches in and out),
so the parser is a per-row helper and the grouping and de-duplication that
follow are ordinary Spark aggregations.  Arrow caps each batch handed to
the parser by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by
default) as well as by row count, so large pages never pile up in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where the archive serves a station file: this prefix plus the file name.
DOWNLOAD_BASE = "https://wx-archive.example/wx/raw/"
# A station file name starts with three letters, each U, S or C.
STATION_FILE_PATTERN = r"^[USC]{3}"

LINK_SCHEMA = "url string, pos int, href string"


class _AnchorHrefs(HTMLParser):
    """Collects the ``href`` of every ``<a>`` start tag, in document order.

    The parser lower-cases tag and attribute names and decodes character
    references in attribute values.  A bare ``href`` counts as empty.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                self.hrefs.append(value if value is not None else "")
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)


def anchor_hrefs(html: str | None) -> list[str]:
    """Every anchor ``href`` of one page, in order, duplicates kept."""
    if not html:
        return []
    parser = _AnchorHrefs()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _links_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        urls: list[str] = []
        positions: list[int] = []
        hrefs: list[str] = []
        for url, html in zip(pages["url"], pages["html"]):
            found = anchor_hrefs(html)
            urls += [url] * len(found)
            positions += range(1, len(found) + 1)
            hrefs += found
        yield pd.DataFrame({"url": urls, "pos": pd.Series(positions, dtype="int32"), "href": hrefs})


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an ``href`` on every page: ``url, pos, href``.

    ``pos`` numbers a page's anchors from 1 in document order; repeated
    links keep their own rows.
    """
    return pages.select("url", "html").mapInPandas(_links_of_pages, LINK_SCHEMA)


def link_file_name(href: str = "href"):
    """The part of a link after its last ``/`` (query string included)."""
    return F.substring_index(F.col(href), "/", -1)


def station_links(links: DataFrame, pattern: str = STATION_FILE_PATTERN) -> DataFrame:
    """Links whose last path segment matches the station-file pattern."""
    named = links.select("url", "pos", link_file_name().alias("filename"))
    return named.where(F.col("filename").rlike(pattern))


def manifest_urls(station: DataFrame, base: str = DOWNLOAD_BASE) -> DataFrame:
    """Each distinct station file once, with its download address and first sighting."""
    first = station.groupBy("filename").agg(F.min(F.struct("url", "pos")).alias("_first"))
    return first.select(
        "filename",
        F.concat(F.lit(base), F.col("filename")).alias("url"),
        F.col("_first.url").alias("page_url"),
        F.col("_first.pos").alias("pos"),
    )


def discover_station_files(pages: DataFrame, base: str = DOWNLOAD_BASE,
                           pattern: str = STATION_FILE_PATTERN) -> DataFrame:
    """Each distinct station file the index links to: ``filename, url, n_links``."""
    found = station_links(extract_links(pages), pattern)
    return found.groupBy("filename").agg(F.count(F.lit(1)).alias("n_links")).select(
        "filename", F.concat(F.lit(base), F.col("filename")).alias("url"), "n_links")
