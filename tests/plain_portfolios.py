"""Pure-Python reference for loan roll-up, property matching and report classification."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from xml.etree.ElementTree import Element, fromstring

from loantape import rules

Filing = tuple[str, int]


def text(parent: Element, tag: str) -> str | None:
    matches = parent.findall(f"{{*}}{tag}")
    return (matches[-1].text or "").strip() if matches else None


def amount(parent: Element, tag: str) -> float | None:
    raw_value = text(parent, tag) or ""
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw_value, re.ASCII
    )
    return float(raw_value) if is_number else None


def day(parent: Element, tag: str) -> date | None:
    raw_date = re.split("[T ]", text(parent, tag) or "")[0]
    for date_format in ("%m-%d-%Y", "%Y-%m-%d", "%m/%d/%Y", "%Y%m%d"):
        with suppress(ValueError):
            return datetime.strptime(raw_date, date_format).date()
    return None


class Asset:
    def __init__(self, position: int, element: Element):
        self.position = position
        self.number = text(element, "assetNumber") or ""
        self.stem = re.split("[.-]", self.number)[0]
        self.is_part = self.stem != self.number
        self.sites = element.findall("{*}property")
        reported_counts = [text(element, tag) for tag in rules.PROPERTY_COUNT_TAGS]
        has_loan_marker = any(
            text(element, tag) is not None for tag in rules.LOAN_MARKER_TAGS
        )
        self.is_loan = has_loan_marker and bool(self.sites)
        self.count = (
            int(reported_counts[0] or reported_counts[1] or len(self.sites))
            if self.is_loan
            else None
        )
        self.is_kept = self.count == 1 and not self.is_part
        self.amount = amount(element, "originalLoanAmount")
        self.period = tuple(
            day(element, f"reportingPeriod{e}Date") for e in ("Beginning", "End")
        )


@dataclass(eq=False)
class Report:
    filing: Filing
    loan_id: str
    layout: str
    head: Asset
    sites: list[Element]


def parse_numbered_assets(body: str) -> list[Asset]:
    xml_fragment = body.partition("</assetData>")[0].rpartition("<assetData")[2]
    elements = fromstring(f"<assetData{xml_fragment}</assetData>").findall("{*}assets")
    assets = (
        Asset(*indexed_element) for indexed_element in enumerate(elements, start=1)
    )
    return [asset for asset in assets if asset.number]


def _deduplicate_assets(assets: list[Asset]) -> list[Asset]:
    last_by_number = {asset.number: asset for asset in assets}
    return [asset for asset in assets if last_by_number[asset.number] is asset]


def folded(filings: dict[Filing, list[Asset]]) -> Iterator[Report]:
    filings = {
        filing: _deduplicate_assets(assets) for filing, assets in filings.items()
    }
    part_amounts = defaultdict(set)
    for filing, assets in filings.items():
        for part in (
            asset for asset in assets if asset.is_part and asset.amount is not None
        ):
            part_amounts[*filing, part.stem].add(part.amount)
    separate_loan_stems = {
        (cik, stem)
        for (cik, _, stem), amounts in part_amounts.items()
        if len(amounts) > 1
    }
    for filing, assets in filings.items():
        for head in assets:
            parts = [
                asset for asset in assets if asset.is_part and asset.stem == head.stem
            ]
            if not head.is_part and parts:
                layout = "parent"
            elif (
                not head.is_loan
                or head.is_part
                and any(a.number == head.stem for a in assets)
            ):
                continue
            elif not head.is_part:
                layout = "nested" if head.count > 1 else "plain"
            elif (filing[0], head.stem) in separate_loan_stems:
                layout, parts = "separate", []
            elif head is next(part for part in parts if part.is_loan):
                layout = "parts"
            else:
                continue
            loan_id = f"{filing[0]}-{head.stem if layout == 'parts' else head.number}"
            sites = [site for part in parts for site in part.sites] or head.sites
            yield Report(filing, loan_id, layout, head, sites)


def get_portfolio_histories(reports: Iterable[Report]) -> list[list[Report]]:
    histories = defaultdict(list)
    for report in sorted(reports, key=lambda report: report.filing):
        histories[report.loan_id].append(report)
    return [
        history
        for history in histories.values()
        if any(report.layout != "plain" for report in history)
    ]


def _match_keys(site: Element) -> set[tuple[str, str]]:
    lowercased = {
        tag: (text(site, tag) or "").lower()
        for tag in ("propertyName", "propertyAddress")
    }
    normalized = {tag: re.sub(r"[\W_]", "", value) for tag, value in lowercased.items()}
    return {
        key for key in normalized.items() if key[1] not in ("", "various", "defeased")
    }


def assign_property_numbers(history: list[Report]) -> Iterator[tuple]:
    """Yield the filing, loan ID, position and property number for each listing of one loan."""
    key_counts = Counter(
        (r.filing, key)
        for r in history
        for site in r.sites
        for key in _match_keys(site)
    )
    ambiguous_keys = {key for (_, key), count in key_counts.items() if count > 1}
    listings = [
        (r, n, _match_keys(s) - ambiguous_keys)
        for r in history
        for n, s in enumerate(r.sites, start=1)
    ]
    components, property_numbers = {}, {}
    for *_, keys in listings:
        merged = frozenset(keys).union(*(components.get(key, ()) for key in keys))
        components.update(dict.fromkeys(merged, merged))
    for report, position, keys in listings:
        number = (
            property_numbers.setdefault(
                components[min(keys)], len(property_numbers) + 1
            )
            if keys
            else None
        )
        yield *report.filing, report.loan_id, position, number


def _clean_head_assets(reports: Iterable[Report]) -> set[Asset]:
    sorted_reports = sorted(
        reports, key=lambda report: (report.filing, report.head.position)
    )
    latest_reports = {
        (report.loan_id, report.head.period): report for report in sorted_reports
    }
    heads_by_loan = defaultdict(lambda: defaultdict(list))
    for report in latest_reports.values():
        if report.head.amount is not None:
            heads_by_loan[report.loan_id][round(report.head.amount, -2)].append(
                report.head
            )
    modal_groups = (
        max((by_amount[key] for key in sorted(by_amount)), key=len)
        for by_amount in heads_by_loan.values()
    )
    return {head for heads in modal_groups for head in heads}


def classify_reports(
    filings: dict[Filing, list[Asset]],
) -> Iterator[tuple[Report, str]]:
    reports = sorted(folded(filings), key=lambda report: report.filing)
    portfolio_reports = {
        report for history in get_portfolio_histories(reports) for report in history
    }
    portfolio_panel_heads = _clean_head_assets(portfolio_reports)
    single_panel_heads = _clean_head_assets(
        Report(filing, f"{filing[0]}-{asset.number}", "plain", asset, [])
        for filing, assets in filings.items()
        for asset in assets
        if asset.is_kept
    )
    latest_reports = {
        (report.loan_id, report.head.period): report for report in reports
    }
    for report in reports:
        conditions = {
            "in_portfolio_panel": report.head in portfolio_panel_heads,
            "in_single_panel": report.head in single_panel_heads,
            "superseded": report
            is not latest_reports[report.loan_id, report.head.period],
            "without_property": not report.head.is_kept
            and report not in portfolio_reports,
            "bad_amount": True,
        }
        yield report, next(name for name in conditions if conditions[name])
