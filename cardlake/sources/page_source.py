"""A Spark data source for the pages of a web feed: ``spark.read.format("web_pages")``.

Each page is its own partition, so Spark fetches pages in parallel, retries a
page whose executor is lost, and fetches none before an action. For page lists
too long to name in options, ``http_feed.fetch_pages`` takes a DataFrame of URLs.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cardlake.sources.http_feed import FETCH_SCHEMA, http_get


class Page(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)


class WebPages(DataSource):
    """Rows of PAGE_URL, HTTP_STATUS, FETCHED_AT and BODY, one for each page.

    Options: ``urls``, a JSON list of URLs; or ``path``, a URL that holds ``{page}``,
    with ``firstPage`` (default 1) and ``lastPage``. ``timeout`` is in seconds (30).
    A page that can't be fetched is a row without a body; its status is 0 if no answer came.
    """

    @classmethod
    def name(cls) -> str:
        return "web_pages"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> "WebPagesReader":
        if "urls" in self.options:
            urls = json.loads(self.options["urls"])
        elif "path" in self.options:
            pattern = self.options["path"]
            if "{page}" in pattern and "lastPage" not in self.options:
                raise ValueError("lastPage is missing")
            pages = range(int(self.options.get("firstPage", 1)), int(self.options["lastPage"]) + 1) if "{page}" in pattern else [0]
            urls = [pattern.replace("{page}", str(page)) for page in pages]
        else:
            raise ValueError("name the pages with the option urls or path")
        return WebPagesReader(urls, float(self.options.get("timeout", 30)))


class WebPagesReader(DataSourceReader):
    def __init__(self, urls: list[str], timeout: float):
        self.urls, self.timeout = urls, timeout

    def partitions(self) -> list[Page]:
        return [Page(url) for url in self.urls]

    def read(self, partition: Page) -> Iterator[tuple]:
        if partition is None or partition.value is None:
            return
        status, body = http_get(partition.value, self.timeout)
        yield partition.value, status, datetime.datetime.now(datetime.timezone.utc), body


def read_pages(spark: SparkSession, pattern: str, last_page: int, first_page: int = 1) -> DataFrame:
    """The pages of a numbered feed, such as ``https://example.org/loans?page={page}``."""
    spark.dataSource.register(WebPages)
    return (spark.read.format(WebPages.name()).option("firstPage", first_page).option("lastPage", last_page).load(pattern))
