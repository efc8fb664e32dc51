"""List remote storage with paginated requests, splitting large key ranges adaptively.

An object store returns the keys after a given key in sorted pages, and HDFS does the same within a
directory. Each task fetches a limited number of pages for its range. If more keys may remain, the
rest of the range is split at the points where a digit or letter of the last key increases. Spark
distributes those subranges, and any subdirectories, in the next pass. A single filer's files are
therefore listed by many tasks, and no task holds more than one page in memory.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from http import HTTPStatus
from importlib import import_module
from itertools import pairwise
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase, digits
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loantape.session import get_task_count
from loantape.sources.scratch import materialize_and_aggregate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a prefix and a start-after path, and returns the next page of (path, size) pairs, which is
# empty once the listing is exhausted. On hierarchical storage, a subdirectory is returned as a
# single entry with a size of None.
PageFetcher = Callable[[str, str], Sequence[tuple[str, int | None]]]

# Config key for the comma-separated WebHDFS URLs of the NameNodes.
NAME_NODES_SETTING = "spark.loantape.webhdfs.urls"

PAGES_PER_RANGE = 10

_KEYS_PER_PAGE = 1000
_KEY_RANGE_FIELDS = dict.fromkeys(("prefix", "after", "until"), pa.string())
_LISTING_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64()} | _KEY_RANGE_FIELDS
)


@dataclass(frozen=True)
class S3PageFetcher:
    """`PageFetcher` for the keys under `root` in an S3 bucket. Requires `boto3` on executors."""

    bucket: str
    root: str

    @cached_property
    def _client(self):
        return import_module("boto3").client("s3")

    def __call__(self, prefix: str, after: str) -> list[tuple[str, int]]:
        responses = self._client.get_paginator("list_objects_v2").paginate(
            Bucket=self.bucket, Prefix=self.root + prefix, StartAfter=self.root + after
        )
        # A response can be empty even when more keys follow.
        objects = next(
            filter(None, (response.get("Contents") for response in responses)), []
        )
        return [(obj["Key"].removeprefix(self.root), obj["Size"]) for obj in objects]


@dataclass(frozen=True)
class GcsPageFetcher:
    """`PageFetcher` for a GCS bucket. Requires `google-cloud-storage` on executors."""

    bucket: str
    root: str

    @cached_property
    def _client(self):
        return import_module("google.cloud.storage").Client()

    def __call__(self, prefix: str, after: str) -> list[tuple[str, int]]:
        start_key = self.root + after
        blobs = self._client.list_blobs(
            self.bucket,
            prefix=self.root + prefix,
            start_offset=start_key,
            max_results=_KEYS_PER_PAGE,
        )
        page_blobs = (blob for blob in blobs if blob.name != start_key)
        return [(blob.name.removeprefix(self.root), blob.size) for blob in page_blobs]


@dataclass(frozen=True)
class HdfsPageFetcher:
    """`PageFetcher` for directories under `root`, using WebHDFS on the first active NameNode."""

    name_nodes: Sequence[str]
    root: str
    user: str

    def __call__(self, prefix: str, after: str) -> list[tuple[str, int | None]]:
        query = {"op": "LISTSTATUS_BATCH", "user.name": self.user}
        if after != prefix:
            query["startAfter"] = after.removeprefix(prefix)
        request = f"webhdfs/v1/{quote(self.root + prefix)}?{urlencode(query)}"
        return [
            (
                prefix + entry["pathSuffix"],
                entry["length"] if entry["type"] == "FILE" else None,
            )
            for entry in self._entries(request)
            # Listing a file returns the file itself, with an empty path suffix.
            if entry["pathSuffix"]
        ]

    def _entries(self, request: str) -> list[dict]:
        def fetch_statuses(name_node: str) -> list[dict]:
            try:
                with urlopen(
                    f"{name_node.rstrip('/')}/{request}", timeout=60
                ) as response:
                    listing = json.load(response)["DirectoryListing"]["partialListing"]
            except HTTPError as error:
                if error.code == HTTPStatus.NOT_FOUND:
                    return []
                raise
            return listing["FileStatuses"]["FileStatus"]

        *other_nodes, last_node = self.name_nodes
        for name_node in other_nodes:
            with suppress(OSError):
                return fetch_statuses(name_node)
        return fetch_statuses(last_node)


def get_page_fetcher(spark: SparkSession, uri: str) -> PageFetcher | None:
    """Return a `PageFetcher` for the URI, or None if paginated listing is not available for it."""
    scheme, bucket, path, *_ = urlsplit(uri)
    root = f"{unquote(path).strip('/')}/".lstrip("/")
    if scheme == "hdfs" and (urls := spark.conf.get(NAME_NODES_SETTING, None)):
        return HdfsPageFetcher(
            urls.replace(",", " ").split(), root, spark.sparkContext.sparkUser()
        )
    fetcher_cls = {
        "s3": S3PageFetcher,
        "s3a": S3PageFetcher,
        "s3n": S3PageFetcher,
        "gs": GcsPageFetcher,
    }.get(scheme)
    return fetcher_cls and fetcher_cls(bucket, root)


def list_files_paginated(pages: PageFetcher, prefixes_df: DataFrame) -> DataFrame:
    """List `file_path` and `size_bytes` under each `prefix`. Prefixes must not overlap."""
    list_fn = partial(list_ranges, pages, PAGES_PER_RANGE)
    max_tasks = get_task_count(prefixes_df.sparkSession)
    ranges_df = prefixes_df.select("prefix", "prefix", F.lit(None).cast("string")).toDF(
        *_KEY_RANGE_FIELDS
    )
    range_count, listing_dfs = max_tasks, []
    while range_count:
        partitioned_df = ranges_df.repartition(min(range_count, max_tasks), "after")
        results_df = partitioned_df.mapInArrow(
            list_fn, from_arrow_schema(_LISTING_RESULT_SCHEMA)
        )
        results_df, range_count = materialize_and_aggregate(
            results_df, "listing", F.count("after")
        )
        listing_dfs.append(results_df.select("file_path", "size_bytes").dropna())
        ranges_df = results_df.select(*_KEY_RANGE_FIELDS).dropna(subset="after")
    return reduce(DataFrame.union, listing_dfs)


def list_ranges(
    pages: PageFetcher, max_pages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List up to `max_pages` pages of each key range.

    Yields the files found, plus new ranges for subdirectories and any unlisted remainder. A range
    runs from `after` (exclusive) to `until` (inclusive), or to the end of its `prefix` if `until`
    is null.
    """

    def to_result_row(key: str, size: int | None) -> dict:
        if size is None:
            return {"prefix": f"{key}/", "after": f"{key}/"}
        return {"file_path": key, "size_bytes": size}

    def list_range(prefix: str, after: str, until: str | None) -> Iterator[list[dict]]:
        first_key = None
        for _ in range(max_pages):
            page = pages(prefix, after)
            in_range = [entry for entry in page if until is None or entry[0] <= until]
            yield [
                to_result_row(key, size)
                for key, size in in_range
                if not key.endswith("/")
            ]
            if not page or len(in_range) < len(page):
                return
            first_key = first_key or page[0][0]
            after = page[-1][0]
        split_keys = _split_points(
            after, range(len(prefix), len(commonprefix([first_key, after])) + 1)
        )
        bounds = [
            after,
            *(
                split_key
                for split_key in split_keys
                if until is None or split_key < until
            ),
            until,
        ]
        yield [
            {"prefix": prefix, "after": start, "until": end}
            for start, end in pairwise(bounds)
        ]

    for batch in batches:
        for key_range in batch.to_pylist():
            yield from (
                pa.RecordBatch.from_pylist(rows, _LISTING_RESULT_SCHEMA)
                for rows in list_range(**key_range)
            )


def _split_points(key: str, positions: range) -> list[str]:
    """Return sorted prefixes of `key` with a higher digit or letter at one of `positions`."""
    return sorted(
        key[:position] + higher_char
        for position, char in enumerate(key)
        if position in positions
        for alphabet in (digits, ascii_uppercase, ascii_lowercase)
        for higher_char in alphabet.partition(char)[2]
    )
