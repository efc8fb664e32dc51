"""Tests for looking up filings in a TextTable or a FilingPack. All filings are synthetic."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import accession_of
from loantape.operators import assets
from loantape.session import temporary_settings
from loantape.sources import pack as packs
from loantape.sources import texts
from loantape.sources.archive import TableArchive
from loantape.sources.folders import Folder
from loantape.sources.outputs import IncompleteOutput
from loantape.sources.pack import FilingPack
from loantape.sources.raw_store import PackedFiles, RawStore
from loantape.sources.scratch import stored_at
from loantape.sources.texts import TextTable
from loantape.sources.waves import process_waves
from tests.builders import dictionary, make_df, write_files
from tests.support import exchanged_columns, final_plan, corrupt_files, collect_sorted

NUM_FILINGS = 1200


def accession(number: int) -> str:
    """Return a synthetic accession number, with 300 filings per year from 2020 to 2023."""
    return f"0000000007-{20 + number // 300}-{number:06}"


def text(number: int) -> str | None:
    return [None, f"<propertyName>{number}", f"car {number}"][number % 3]


def make_lookup_df(spark, numbers):
    rows = [(f"raw/0000000001/{accession(n)}.txt", accession(n)) for n in numbers]
    return make_df(spark, "file_path string, accession string", rows)


@pytest.fixture
def table(spark, tmp_path):
    rows = [(accession(number), text(number)) for number in range(NUM_FILINGS)]
    submissions = make_df(spark, "accession string, body string", rows).coalesce(1)
    return stored_at(submissions, str(tmp_path / "the table"), maxRecordsPerFile=300)


@pytest.fixture
def pack(spark, tmp_path, table, monkeypatch):
    monkeypatch.setattr(packs, "BUCKET_FILINGS", 300)
    pack = FilingPack(spark, str(tmp_path / "the pack's"))
    pack.add_table(table)
    return pack


@pytest.fixture(params=["one wave", "several waves", "pack"])
def source(request, table, monkeypatch):
    if request.param == "several waves":
        monkeypatch.setattr(texts, "WAVE_KEYS", 70)
    return (
        request.getfixturevalue("pack") if request.param == "pack" else TextTable(table)
    )


def test_only_requested_filings_are_parsed_and_bodies_are_not_shuffled(
    spark, tmp_path, source
):
    numbers = [*range(0, 2 * NUM_FILINGS, 5), 10, 10]
    lookup_df = make_lookup_df(spark, numbers)
    raw_store = RawStore(Folder(spark, str(tmp_path)), PackedFiles(lookup_df, source))
    files = lookup_df.withColumns({"size_bytes": F.lit(1), "is_packed": F.lit(True)})

    def parse(wave):
        number = F.regexp_extract("body", r"\d+", 0).cast("int")
        validated_number = F.when(number % 5 == 0, number).otherwise(
            F.raise_error("parsed in vain")
        )
        return wave.select("accession", validated_number.alias("number"))

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        waves = source.waves(lookup_df)
        for result in (
            *waves,
            TableArchive(source).inspect(lookup_df, rules.CMBS_MARKERS),
            raw_store.parsed(
                files, partial(assets.submission_verdicts, dictionary=dictionary())
            ),
        ):
            shuffled_columns = exchanged_columns(result)
            assert "accession" in shuffled_columns and not shuffled_columns & {
                "body",
                "head",
                "block",
            }
        expected = sorted(
            (accession(n), n) for n in numbers if n < NUM_FILINGS and text(n)
        )
        assert collect_sorted(process_waves(waves, parse)) == expected


def test_archive_copies_and_classifies_available_filings(spark, tmp_path, source):
    numbers = [*range(250, 400), NUM_FILINGS + 1]
    archive = TableArchive(source)
    available = {accession(n): text(n) for n in numbers[:-1] if text(n)}
    archive.copy(make_lookup_df(spark, numbers), Folder(spark, str(tmp_path)))
    assert {
        path.stem: path.read_text() for path in tmp_path.glob("raw/*/*")
    } == available
    for markers in (rules.CMBS_MARKERS, ["car"]):
        has_marker = {
            key: any(marker in body for marker in markers)
            for key, body in available.items()
        }
        actual = collect_sorted(
            archive.inspect(make_lookup_df(spark, numbers), markers),
            "accession",
            "has_marker",
        )
        assert actual == [(accession(n), has_marker.get(accession(n))) for n in numbers]


def test_waves_respect_key_limit_and_skip_files_without_matching_keys(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(texts, "WAVE_KEYS", 100)
    waves = TextTable(table).waves(make_lookup_df(spark, [1] * 250 + [901] * 50))
    corrupt_files(sorted(tmp_path.glob("the table/part-*"))[1:3])
    assert [wave.count() for wave in waves] == [100, 100, 100]
    corrupt_files(sorted(tmp_path.glob("the table/part-*"))[3:])
    assert [wave.count() for wave in waves[:2]] == [100, 100]
    assert (
        TextTable(table.filter("false")).waves(make_lookup_df(spark, []))[0].collect()
        == []
    )


def test_pack_prunes_unrequested_year_partitions(spark, pack):
    corrupt_files(Path(pack.folder).glob("*/texts/year=2[012]/part-*"))
    lookup_df = make_lookup_df(spark, [901, 902])
    assert collect_sorted(pack.waves(lookup_df)[0], "body") == [
        (text(901),),
        (text(902),),
    ]
    result = TableArchive(pack).inspect(lookup_df, rules.CMBS_MARKERS)
    assert collect_sorted(result, "has_marker") == [(False,), (True,)]


def test_pack_classification_skips_body_column_for_precomputed_markers(spark, pack):
    def get_scanned_columns(markers):
        plan = final_plan(
            TableArchive(pack).inspect(make_lookup_df(spark, [1, 902]), markers)
        )
        return " ".join(re.findall(r"FileScan parquet \S*\[(.*?)]", plan))

    assert "marker_1" in get_scanned_columns(
        rules.CMBS_MARKERS
    ) and "body" not in get_scanned_columns(rules.CMBS_MARKERS)
    assert "body" in get_scanned_columns(["car"])


def test_reopened_pack_uses_bucketing_without_existing_catalog_tables(spark, pack):
    for catalog_table in spark.catalog.listTables(pattern="loantape_pack_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    (wave,) = FilingPack.open(spark, pack.folder).waves(
        make_lookup_df(spark, range(NUM_FILINGS))
    )
    assert "body" not in exchanged_columns(wave)
    partition_sizes = [
        count for _, count in wave.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 300


def test_listing_includes_packed_files_and_skips_invalid_paths(spark, tmp_path):
    body = "\ufeffé\r\n🏢\r"
    invalid_files = dict.fromkeys(
        ["raw/1/a.txt", "raw/0000000001/a.TXT", "raw/a.txt"], "stray"
    )
    write_files(
        tmp_path,
        {"raw/0000000001/a.txt": body, "raw/0000000001/b.txt": "", **invalid_files},
    )
    folder = Folder(spark, str(tmp_path))
    FilingPack(spark, str(tmp_path / "pack")).add_files(folder)

    write_files(
        tmp_path, {"raw/0000000002/a.txt": body, "raw/0000000002/c.txt": "later"}
    )
    store = RawStore(folder, PackedFiles.from_pack(spark, str(tmp_path / "pack")))
    expected = [(f"{cik:010}", f"edgar/{name}.txt") for cik in (1, 2) for name in "abc"]
    files = store.listing(make_df(spark, "cik string, file_name string", expected))
    files = files.withColumn("accession", accession_of("file_path"))
    assert collect_sorted(files, "accession", "is_packed") == [
        ("a", False),
        ("a", True),
        ("b", True),
        ("c", False),
    ]
    assert collect_sorted(store.parsed(files, lambda wave: wave)) == [
        ("a", body),
        ("c", "later"),
    ]


def test_incremental_packing_deduplicates_filings_and_ignores_incomplete_batch(
    spark, tmp_path
):
    pack = FilingPack(spark, str(tmp_path / "pack"))
    write_files(
        tmp_path, {"pack/batch_000000/texts/year=-1/part-0_00000.parquet": "cut off"}
    )
    with pytest.raises(IncompleteOutput):
        FilingPack.open(spark, pack.folder)
    for cik, names in ((1, "ab"), (2, "bc"), (2, "bc")):
        write_files(
            tmp_path / names, {f"raw/{cik:010}/{name}.txt": name for name in names}
        )
        pack.add_files(Folder(spark, str(tmp_path / names)))
    assert collect_sorted(pack.contents(), "accession", "batch") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]
    assert pack.listing().count() == 4 and len(list(tmp_path.glob("pack/batch_*"))) == 3
    (wave,) = pack.waves(make_df(spark, "accession string", ["a", "c", "d"]))
    assert collect_sorted(wave) == [("a", "a"), ("c", "c")]
