"""Filing archive clients, backed by either a mirror table or the archive website."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions.filings import archive_url, has_cmbs_marker
from loantape.sources import file_tasks
from loantape.sources.folders import Folder
from loantape.sources.scratch import materialize
from loantape.sources.texts import TextSource
from loantape.sources.waves import process_waves

# The base URL shown in manifests for table-backed archives, which have no real URL.
PLACEHOLDER_URL = "https://archive.example"


class Archive(Protocol):
    """Interface for fetching filings. Each request is a row with `file_name` and `accession`."""

    base_url: str

    def copy(self, requests: DataFrame, folder: Folder) -> DataFrame:
        """Write each available filing to its `file_path`, and return the `Folder.write` result."""

    def inspect(self, requests: DataFrame, markers: Sequence[str]) -> DataFrame:
        """Return all requests with a `has_marker` flag, which is null for unavailable filings."""


@dataclass(frozen=True)
class TableArchive:
    """An archive backed by a submissions table or a filing pack."""

    texts: TextSource
    base_url: str = PLACEHOLDER_URL

    def copy(self, requests: DataFrame, folder: Folder) -> DataFrame:
        return process_waves(self.texts.waves(requests), folder.write)

    def inspect(self, requests: DataFrame, markers: Sequence[str]) -> DataFrame:
        return self.texts.marked(requests, markers)


@dataclass(frozen=True)
class LineArchive:
    """An archive of text files, backed by a table of `file_url`, `line_no` and `line_text`."""

    lines: DataFrame
    base_url: str = PLACEHOLDER_URL

    def copy(self, requests: DataFrame, folder: Folder) -> DataFrame:
        """Write each available file to its `file_path`, and return the `Folder.write` result."""
        requested_files = requests.select(
            "file_path", archive_url(self.base_url).alias("file_url")
        )
        return folder.write_lines(self.lines.join(requested_files, "file_url"))


@dataclass(frozen=True)
class WebArchive:
    """A remote archive with a per-user rate limit.

    The limit is enforced cluster-wide: requests are sent from `connections` tasks, each throttled
    to its share of `requests_per_second`. Transient errors are retried, up to `attempts` tries.
    """

    base_url: str
    user_agent: str
    requests_per_second: float = 10
    connections: int = 4
    attempts: int = 3

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch the requested files, and return the successful requests with their `body`."""
        interval_seconds = self.connections / self.requests_per_second
        fetch_partition = partial(
            file_tasks.fetch_files,
            self.base_url.rstrip("/"),
            self.user_agent,
            interval_seconds,
            self.attempts,
        )
        return (
            requests.repartition(self.connections, "file_name")
            .mapInArrow(fetch_partition, f"{requests.schema.toDDL()}, content binary")
            .filter(F.col("content").isNotNull())
            .select(*requests.columns, F.col("content").cast("string").alias("body"))
        )

    def copy(self, requests: DataFrame, folder: Folder) -> DataFrame:
        return folder.write(self.fetch(requests))

    def inspect(self, requests: DataFrame, markers: Sequence[str]) -> DataFrame:
        responses = self.fetch(requests.select("file_name").distinct())
        has_marker = has_cmbs_marker(F.col("body"), markers)
        marker_flags = responses.select("file_name", has_marker.alias("has_marker"))
        # Materialize eagerly so that later actions do not resend the requests.
        return requests.join(materialize(marker_flags, "findings"), "file_name", "left")
