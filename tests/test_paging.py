"""Test paginated listing of remote storage by key range, using fake stores and synthetic keys."""

import json
import sys
from bisect import bisect_right
from collections import defaultdict
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loantape.session import temporary_settings
from loantape.sources import paging
from loantape.sources.folders import Folder
from loantape.sources.inventory import list_raw_files
from tests.builders import make_df
from tests.support import collect_sorted


def store_of(keys, page_keys: int):
    sorted_keys = sorted(keys)

    def fetch_page(prefix: str, after: str) -> list[tuple[str, int]]:
        page = sorted_keys[bisect_right(sorted_keys, after) :][:page_keys]
        return [(key, len(key) % 2) for key in page if key.startswith(prefix)]

    return fetch_page


def folders_of(keys, page_keys: int):
    entries = defaultdict(set)
    for key in keys:
        path, size = key, len(key) % 2
        while path:
            folder, slash, _ = path.rpartition("/")
            entries[folder + slash].add((path, size))
            path, size = folder, None
    sorted_entries = {prefix: sorted(children) for prefix, children in entries.items()}

    def fetch_page(prefix: str, after: str) -> list[tuple[str, int | None]]:
        children = sorted_entries.get(prefix, [])
        return children[bisect_right(children, after, key=lambda entry: entry[0]) :][
            :page_keys
        ]

    return fetch_page


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("019azAZ/-é🏢", min_size=1, max_size=5), max_size=60),
    st.integers(1, 4),
)
def test_range_splitting_lists_each_key_exactly_once(names, page_keys):
    keys = [f"raw/{name}" for name in names]
    fetch_page = store_of([*keys, "raw", "raw/", "raw0"], page_keys)
    ranges = [{"prefix": "raw/", "after": "raw/", "until": None}]
    listed_keys = []
    while ranges:
        batches = paging.list_ranges(
            fetch_page, 2, [pa.RecordBatch.from_pylist(ranges)]
        )
        listing = pa.Table.from_batches(batches)
        listed_keys += listing["file_path"].drop_null().to_pylist()
        ranges = (
            listing.filter(listing["after"].is_valid())
            .select(list(ranges[0]))
            .to_pylist()
        )
    assert sorted(listed_keys) == sorted(key for key in keys if not key.endswith("/"))


@pytest.mark.parametrize("storage", [store_of, folders_of])
def test_skewed_filer_is_listed_by_many_tasks_in_few_passes(spark, tmp_path, storage):
    skewed_keys = [
        f"raw/0000000500/0000000500-{20 + n % 3}-{n:06}.txt" for n in range(20_000)
    ]
    keys = [
        *skewed_keys,
        *(f"raw/{n:010}/a{'b' * (n % 2)}.txt" for n in range(3000)),
        "raw/notes",
    ]
    files_df = list_raw_files(Folder(spark, str(tmp_path), storage([*keys, "zzz"], 50)))
    assert collect_sorted(files_df, "file_path", "size_bytes") == [
        (key, len(key) % 2) for key in sorted(keys)
    ]
    counts_by_kind = dict(files_df.groupBy("kind").count().collect())
    assert counts_by_kind == {"filing": 21_500, "empty": 1500, "stray": 1}

    pass_dirs = {path.split("/")[-2] for path in files_df.inputFiles()}
    task_counts_df = (
        spark.read.parquet(*files_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert (
        len(pass_dirs) <= 8
        and task_counts_df.agg(F.max("count")).first()[0] < len(skewed_keys) / 4
    )


@pytest.mark.parametrize("storage", [store_of, folders_of])
def test_lists_only_selected_subfolders(spark, tmp_path, storage):
    keys = ["raw/1/a", "raw/1/deep/b", "raw/10/c", "raw/2/d", "top"]
    folder = Folder(spark, str(tmp_path), storage(keys, 2))
    subfolders_df = make_df(
        spark, "path string", [("raw/1",), ("raw/1",), ("raw/2",), ("raw/absent",)]
    )
    assert collect_sorted(folder.listing_of(subfolders_df), "file_path") == [
        (keys[n],) for n in (0, 1, 3)
    ]
    assert collect_sorted(folder.listing(), "file_path") == [(key,) for key in keys]


def test_hdfs_fetcher_paginates_from_active_namenode(spark, monkeypatch):
    entries = [("b", "FILE", 3), ("c", "DIRECTORY", 0), ("", "FILE", 9)]
    statuses = [dict(zip(("pathSuffix", "type", "length"), entry)) for entry in entries]
    page = {
        "DirectoryListing": {
            "partialListing": {"FileStatuses": {"FileStatus": statuses}}
        }
    }
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        for marker, status_code in (("standby", 403), ("absent", 404), ("locked", 403)):
            if marker in url:
                raise HTTPError(url, status_code, marker, None, None)
        return BytesIO(json.dumps(page).encode())

    monkeypatch.setattr(paging, "urlopen", fake_urlopen)
    namenode_urls = "http://standby.example, http://active.example/"
    with temporary_settings(spark, {paging.NAME_NODES_SETTING: namenode_urls}):
        fetch_page = paging.get_page_fetcher(spark, "hdfs://example/my%20data")
    assert fetch_page("raw/", "raw/a&") == [("raw/b", 3), ("raw/c", None)]
    path, query = requested_urls[-1].split("?")
    assert path == "http://active.example/webhdfs/v1/my%20data/raw/"
    assert {"op=LISTSTATUS_BATCH", "startAfter=a%26"} < set(query.split("&"))
    assert (
        fetch_page("absent/", "absent/") == []
        and "startAfter" not in requested_urls[-1]
    )
    with pytest.raises(HTTPError, match="locked"):
        fetch_page("locked/", "locked/")


def test_s3_fetcher_returns_first_non_empty_page_after_start_key(spark, monkeypatch):
    requests = []

    def paginate(**request):
        requests.append(request)
        yield {"IsTruncated": True}
        yield {"Contents": [{"Key": "my data/raw/b", "Size": 3}]}
        raise AssertionError("One page is enough.")

    client = SimpleNamespace(
        get_paginator=lambda name: SimpleNamespace(paginate=paginate)
    )
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda service: client)
    )
    assert paging.get_page_fetcher(spark, "s3a://example/my%20data")(
        "raw/", "raw/a"
    ) == [("raw/b", 3)]
    assert requests == [
        {"Bucket": "example", "Prefix": "my data/raw/", "StartAfter": "my data/raw/a"}
    ]


def test_gcs_fetcher_excludes_start_offset_key(spark, monkeypatch):
    def list_blobs(bucket, prefix, start_offset, max_results):
        return [
            SimpleNamespace(name=name, size=0) for name in (start_offset, f"{prefix}b")
        ]

    storage = SimpleNamespace(Client=lambda: SimpleNamespace(list_blobs=list_blobs))
    monkeypatch.setitem(sys.modules, "google.cloud.storage", storage)
    assert paging.get_page_fetcher(spark, "gs://example/")("raw/", "raw/a") == [
        ("raw/b", 0)
    ]
    assert not any(
        paging.get_page_fetcher(spark, uri)
        for uri in ("hdfs://example/data", "file:/data")
    )
