"""Generate random input tables from small value ranges, so ties, conflicts and errors are common.

All data, including the deliberately corrupted filings, is synthetic test data.
"""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from loantape.analytics.servicing import CODE_FIELDS
from tests import builders as build

_EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -40.0,
    250.0,
    350.0,
    1049.0,
    1051.0,
)
_EDGE_CASE_TEXTS = {
    "float": ("", " 1.5 ", "NaN", ".5", "5.", "+1e3", "-2E-2", "1049", "1051", "250"),
    "int": ("", " 07 ", "+3", "-4"),
    "boolean": ("", "T", "true", "TRUE", "0", "Y", "False"),
    "datetime": (
        *(
            "",
            "3-1-2021",
            "2021-3-01",
            "03/01/2021 10:00",
            "20210301T1",
            "02-30-2021",
            "3-1/2021",
        ),
        *("21-03-01", "2021", "soon", "12-31-9999"),
    ),
    "string": (
        *("", " ", "02", "98", "a  b", "Mill &amp; Yard", "<![CDATA[ <b>&amp; </b>]]>"),
        *(
            "&#8211;&#x41;",
            "x<!-- <Odd> -->y",
            "東京 🏢",
            "<![CDATA[<PropertyName>]]>",
            "a\r\nb",
        ),
    ),
}
_UNPARSEABLE_NUMBERS = ("1,250", "$9", "12d", "Infinity", "1.0.0", "١٢")
_UNEXPECTED_TAGS = (
    *("<note/>", "<note>a</note><note>b</note>", "<LargestTenant>x</LargestTenant>"),
    *(
        "<ORIGINALLOANAMOUNT>bad</ORIGINALLOANAMOUNT>",
        "<Property><deep>1</deep></Property>",
    ),
    *(
        "<box><servicerName>hidden</servicerName></box>",
        '<maturityDate unit="x"/>',
        "<CIK>9</CIK>",
    ),
    *("<propertyCity>Ash</propertyCity>", "<assets>nested</assets>", "<?keep this?>"),
)
_CORRUPTIONS = (
    ("</assetData>", ""),
    ("<assetData", "<otherData"),
    ("</assetNumber>", "</assetnumber>"),
    ("</assets>", " & </assets>"),
    ("</assets>", "<open></assets>"),
    ("</assetData>", "&nbsp;</assetData>"),
    ("<DOCUMENT>", "<assetData><assets>"),
    ("<DOCUMENT>", "</assetData>"),
    ("<DOCUMENT>", "<assetData/></assetData>"),
    ("<DOCUMENT>", "<assetData><Assets/></assetData>"),
    ("</DOCUMENT>", "<assetData><assets/></assetData>"),
)


def _default_or_random(rng: Random, default, alternatives, probability: float = 0.15):
    return rng.choice(alternatives) if rng.random() < probability else default


def _random_tags(rng: Random, sheet: str) -> str:
    excluded_prefixes = ("assetNumber", "Number", "reporting", "originalLoanAmount")
    variables = [
        v
        for v in build.dictionary().tags(sheet)
        if not v.name.startswith(excluded_prefixes)
    ]
    elements = [_default_or_random(rng, "", _UNEXPECTED_TAGS, 0.4)]
    for variable in rng.choices(variables, k=rng.randrange(14)):
        text = _default_or_random(
            rng,
            rng.choice(_EDGE_CASE_TEXTS[variable.data_type]),
            _UNPARSEABLE_NUMBERS,
            0.004,
        )
        elements.append(build.tags(**{variable.name: text}))
    return "".join(rng.sample(elements, len(elements)))


def _random_asset(rng: Random, month: int) -> str:
    properties = (build.tags(property=_random_tags(rng, "property")) for _ in range(2))
    asset_xml = build.make_asset(
        _default_or_random(
            rng, rng.choice(["1", "2", "02", "3", "3-1", "4.1"]), [" ", None], 0.01
        ),
        _default_or_random(rng, 1000, [None, *_EDGE_CASE_TEXTS["float"]], 0.3),
        _default_or_random(rng, month, [1, 13]),
        _random_tags(rng, "loan")
        + "".join(list(properties)[: _default_or_random(rng, 1, [0, 2])]),
        NumberProperties=_default_or_random(
            rng, _default_or_random(rng, None, [1, 1, 0, 2], 0.5), ["", "1.0"], 0.01
        ),
        NumberPropertiesSecuritization=_default_or_random(rng, None, [1, 3, " +01"]),
    )
    return _default_or_random(
        rng, asset_xml, ["<assets/>", f"<group>{asset_xml}</group>"], 0.04
    )


def random_body(rng: Random, month: int = 1) -> str:
    """Generate a submission body that is usually valid and occasionally corrupted."""
    body = build.body(*(_random_asset(rng, month) for _ in range(rng.randrange(1, 7))))
    body = body.replace(*_default_or_random(rng, ("", ""), _CORRUPTIONS), 1)
    return body + _default_or_random(rng, "<propertyName>", [""], 0.1)


def _random_index_line(rng: Random, cik: int, accession: str, month: int) -> str:
    name = _default_or_random(
        rng, f'Trust "{cik}", Ünï', ["", "Hartford Trust", "𝒳" * 62, "New\t"]
    )
    form = _default_or_random(
        rng, "ABS-EE", ["ABS-EE/A", "ABS-EE/A", "abs-ee", "10-D", ""], 0.3
    )
    date_filed = _default_or_random(rng, f"2021-{month:02}-15", [""], 0.03)
    line = build.entry(
        _default_or_random(rng, cik, ["", f"{cik:012}"], 0.01),
        accession,
        date_filed,
        form,
        name,
    )
    return _default_or_random(rng, line, [line + "\r", line[:102], " \t"])


def _random_prospectus(rng: Random, trust: int) -> str:
    date_filed = _default_or_random(rng, f"2021-0{rng.randint(1, 4)}-15", [""])
    form = _default_or_random(rng, "424B2", ["424b2"], 0.05)
    accession = _default_or_random(rng, "p", [""])
    return build.entry(trust, accession, date_filed, form)


def _random_filers(rng: Random, trust: int, month: int) -> list[int]:
    """Return the CIKs of a trust and its co-filers. Every tenth trust changes depositor in July."""
    depositor = 100 + (trust + (trust % 10 == 0 and month > 6)) % 7
    return [
        trust,
        *_default_or_random(
            rng, [depositor], [[], [200, depositor], [trust + 1]], 0.04
        ),
    ]


def _random_filing_tables(rng: Random) -> dict[str, list]:
    index_files = {f"2021Q{quarter}_form.idx": [] for quarter in (1, 2, 4)} | {
        "2021Q4_v002_form.idx": []
    }
    submissions, landed_files = [], {}
    for trust in range(1, 31):
        first_month = rng.choice([1, 1, 1, 10])
        for _ in range(_default_or_random(rng, 1, [0, 2], 0.3)):
            index_files["2021Q1_form.idx"].append(_random_prospectus(rng, trust))
        for filing_no in range(rng.randrange(3, 14)):
            month = rng.randint(first_month, 12)
            accession = f"{trust}-{filing_no}"
            body = _default_or_random(rng, random_body(rng, month), [None, ""], 0.03)
            timestamp = datetime(2021, 12, 31, 20, tzinfo=UTC) + timedelta(
                hours=rng.randrange(12)
            )
            if rng.random() > 0.02:
                submissions.append((accession, str(trust % 3), timestamp, body))
            for cik in _random_filers(rng, trust, month):
                lines = list(index_files.values())[
                    _default_or_random(rng, (month - 1) // 3, [3])
                ]
                lines += [
                    _random_index_line(rng, cik, accession, month)
                ] * _default_or_random(rng, 1, [2])
                if rng.random() > 0.03:
                    path = f"raw/{cik:010}/{accession}.{_default_or_random(rng, 'txt', ['TXT'], 0.01)}"
                    landed_files[path] = (
                        path,
                        _default_or_random(rng, len(body or "x"), [0], 0.04),
                        timestamp,
                    )
    index_files = {
        name: build.INDEX_HEADER + rng.sample(lines, len(lines))
        for name, lines in index_files.items()
    }
    index_files["2021Q3_form.idx.old"] = [
        "  ---",
        "Form Type",
        build.entry(1, "x", "2021-01-01"),
    ]
    index_files["2022Q1_FORM.IDX"] = [
        *build.INDEX_HEADER,
        *[build.entry(1, "x", "2021-02-30")] * 2,
    ]
    archive_files = {
        f"https://archive.example/full-index/{quarter}/form.idx": index_files[
            "2021Q2_form.idx"
        ][:length]
        for quarter, length in (("2021/QTR1", 9), ("2021/QTR3", 60), ("2026/QTR2", 4))
    }
    return {
        "index_lines": build.index_rows(index_files),
        "archive_index_lines": [
            (url, n * n, line) for url, n, line in build.index_rows(archive_files)
        ],
        "submissions": submissions,
        "landed_files": list(landed_files.values()),
        "data_dictionary": build.dictionary_rows(),
    }


def _random_portfolio(rng: Random, entry_no: int) -> dict:
    def random_property() -> str:
        return build.site(
            _default_or_random(
                rng, f"Töwer {rng.randrange(30)}", [None, "VARIOUS", "TÖWER-1"], 0.3
            ),
            propertyAddress=_default_or_random(
                rng, f"{rng.randrange(30)} Elm St.", [None, "--"], 0.3
            ),
            valuationAmount=_default_or_random(rng, 500, ["", 0]),
        )

    assets = (
        build.make_asset(
            asset_number,
            _default_or_random(rng, 1000, [None, "1e3", "1049", "1051"], 0.08),
            _default_or_random(rng, entry_no % 11 + 1, [13]),
            "".join(random_property() for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))),
            NumberProperties=_default_or_random(rng, None, [0, 1, 5], 0.3),
            endingBalanceAmount=_default_or_random(rng, 900, [None]),
        )
        for asset_number in rng.choices(
            ["1", "2", "2-1", "2.2", "3.1", "3.2", "3-1-1", ".5"], k=6
        )
    )
    body = _default_or_random(rng, build.body(*assets), [None, "<assetData>"], 0.05)
    return {
        "entry_no": entry_no << 40,
        "cik": f"P{entry_no % 4}",
        "accession": "p",
        "body": body,
    }


def _random_report(rng: Random, report_id: int) -> dict:
    loan = rng.randrange(60)
    month = rng.randint(13, 42)

    def random_number(default: float) -> float | None:
        return _default_or_random(rng, default, _EDGE_CASE_NUMBERS, 0.2)

    def random_codes() -> str | None:
        return _default_or_random(rng, None, ["", "1", "01, 1,,1", " 98 ", ","], 0.08)

    return build.make_report(
        f"L{loan}",
        _default_or_random(rng, month, [None], 0.02),
        date_filed=date(2024, 12, 30) + timedelta(rng.randrange(4)),
        report_id=report_id,
        cik=f"{_default_or_random(rng, min(loan // 8, 4), [7], 0.02):010}",
        accession=f"A{rng.randrange(12)}",
        form_type=_default_or_random(rng, "ABS-EE", ["ABS-EE/A"], 0.02),
        period_begin=_default_or_random(
            rng, date(2020, 1, 1) + timedelta(month), [None, date(2020, 1, 1)]
        ),
        origination_date=_default_or_random(rng, date(2019 + loan % 3, 6, 30), [None]),
        maturity_date=_default_or_random(rng, date(2030 + loan % 3, 1, 1), [None]),
        original_amount=(
            rng.choice(_EDGE_CASE_NUMBERS[: 3 + 2 * loan])
            if loan < 6
            else random_number(1000.0)
        ),
        interest_rate=random_number(0.05),
        scheduled_payment=random_number(10.0),
        prepaid_principal=random_number(0.0),
        ending_balance=random_number(1000.0 - month * (loan % 4)),
        realized_loss=random_number(0.0),
        payment_status=rng.choice(
            ["0", "0", "0", "B", "1", "2", "X", None] + ["3"] * (loan % 3)
        ),
        servicer_name=_default_or_random(
            rng, "Oak Bank", [" oak  bank ", "Ash", " ", None], 0.4
        ),
        **{field: random_codes() for field in CODE_FIELDS},
        property_name=_default_or_random(
            rng, f"Tower {loan // 2}", ["--", None, f"TÖWER-{loan // 3}"]
        ),
        street_address=_default_or_random(
            rng, f"{(loan + 1) // 2} Elm St.", ["", None]
        ),
        zip_code=_default_or_random(
            rng, f"0100{loan // 20}", [None, "", f"0100{loan // 20}-77"]
        ),
        state_code=rng.choice(["NY", "ny", "CA", None]),
        property_type=rng.choice(["OF", "RT", None]),
        valuation=random_number(2000.0),
        occupancy=random_number(0.9),
        noi=random_number(float(rng.randrange(90, 110))),
        revenue=random_number(300.0),
        expenses=random_number(200.0),
        square_feet=rng.choice([None, 0, 5000, 9000]),
        financials_end=_default_or_random(
            rng, date(2019 + month // 8, 12, 31), [None, date(2020, 6, 30)]
        ),
        largest_tenant=rng.choice(
            ["Acorn", " acorn ", "", None, f"Shop {report_id % 9}"]
        ),
        stored_at=datetime(2025, 1, 2, tzinfo=UTC) + timedelta(hours=rng.randrange(72)),
    )


def _random_report_tables(rng: Random) -> dict[str, list]:
    reports = [
        _random_report(rng, report_id) for report_id in rng.sample(range(10**6), 3000)
    ]
    failure_fields = {"file_name": "f", "reason_failed": 'bad "x"\n'}
    failures = [row | failure_fields for row in rng.choices(reports, k=60)]
    return {
        "loan_reports": reports[40:] + rng.choices(reports[40:], k=200),
        "property_reports": reports[:-80] + rng.choices(reports[:-80], k=200),
        "failed_reports": failures + failures[:5],
    }


def write_tables(output_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to `output_dir`."""
    rng = Random(seed)
    tables = _random_filing_tables(rng) | _random_report_tables(rng)
    tables["portfolio_filings"] = [
        _random_portfolio(rng, entry_no) for entry_no in range(80)
    ]
    for name, rows in tables.items():
        build.write_tables(output_dir, **{name: rng.sample(rows, len(rows))})
