"""Test the number of shuffles needed to pack a table of synthetic filing texts."""

from loantape.sources import pack
from loantape.sources.scratch import materialize
from tests.builders import make_df
from tests.support import final_plan, collect_sorted


def test_packing_table_shuffles_texts_once(spark, tmp_path, monkeypatch):
    def write_spy(batch, texts, listing):
        plans.append(final_plan(texts))
        original_write(batch, texts, listing)

    original_write, plans = pack._Batch.write, []
    monkeypatch.setattr(pack._Batch, "write", write_spy)
    monkeypatch.setattr(pack, "BUCKET_FILINGS", 2)
    rows = [(f"0000000001-20-00000{n}", "text") for n in (1, 2, 3, 4, 4)]
    filing_pack = pack.FilingPack(spark, str(tmp_path))
    filing_pack.add_table(
        materialize(make_df(spark, "accession string, body string", rows), "texts")
    )
    assert collect_sorted(filing_pack.contents(), "accession") == [
        row[:1] for row in rows
    ]
    # Expect one shuffle for the texts and one for the keys.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]
