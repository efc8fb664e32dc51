"""Builders for small test inputs. All names, filings and errors built here are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loantape import rules
from loantape.sources.dictionary import DataDictionary, Variable
from loantape.sources.tables import SCHEMAS

INDEX_HEADER = [
    "Listing of filings --- by form",
    "",
    "Form Type       Company Name",
    "-" * 120,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_METADATA_FIELDS = "CIK trustName prospectusDate:datetime formType dateFiled:datetime accessionNumber loanID"
_SHEETS = {
    "loan": f"""
        {_METADATA_FIELDS} assetNumber reportingPeriodBeginningDate:datetime reportingPeriodEndDate:datetime
        originationDate:datetime maturityDate:datetime originalLoanAmount:float
        originalInterestRatePercentage:float interestRateSecuritizationPercentage:float
        NumberProperties:int NumberPropertiesSecuritization:int interestOnlyIndicator:boolean
        modifiedIndicator:boolean scheduledPaymentAmount:float unscheduledPrincipalAmount:float
        endingBalanceAmount:float realizedLossAmount:float deferredInterestAmount:float
        paymentStatusCode servicerName {" ".join(rules.CODE_LIST_TAGS)}
    """,
    "property": f"""
        {_METADATA_FIELDS} propertyID assetNumber propertyName propertyAddress propertyCity propertyState
        propertyZip propertyTypeCode squareFeetNumber:int unitsNumber:int yearBuiltNumber:int
        valuationAmount:float occupancyPercentage:float financialsEndDate:datetime
        revenueAmount:float operatingExpensesAmount:float netOperatingIncomeAmount:float
        largestTenant
    """,
}


def dictionary(**sheets: str) -> DataDictionary:
    """Build a data dictionary from whitespace-separated `name` or `name:type` field specs."""
    return DataDictionary(
        {
            sheet: tuple(
                Variable(*f"{spec}:string".split(":")[:2])
                for spec in field_specs.split()
            )
            for sheet, field_specs in (_SHEETS | sheets).items()
        }
    )


def dictionary_rows() -> list[tuple]:
    """Return the default data dictionary as `data_dictionary` rows."""
    return [
        (sheet, row_no, variable.name, variable.data_type)
        for sheet, variables in dictionary().sheets.items()
        for row_no, variable in enumerate(variables, start=1)
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table. `schema` is DDL or an input table name. Missing values are null."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    arrow_types = {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
    return pa.Table.from_pylist(records, pa.schema(arrow_types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: Iterable[tuple | Mapping]) -> None:
    """Write each named input table as a Parquet file."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def write_files(root: Path, files: Mapping[str, str]) -> None:
    """Write text files to paths relative to `root`, without newline translation."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


def entry(
    cik, accession: str, day: str, form: str = "ABS-EE", name: str = "Elm Trust"
) -> str:
    """Build a fixed-width index line."""
    file_name = f"edgar/data/{cik}/{accession}.txt" if accession else ""
    return f"{form:16}{name:62}{cik:<12}{day:12}{file_name}"


def index_rows(files: Mapping[str, list[str]]) -> list[tuple]:
    """Convert index file contents to `index_lines` rows."""
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def tags(**values) -> str:
    """Render keyword arguments as XML elements, omitting None values."""
    return "".join(
        f"<{tag}>{value}</{tag}>" for tag, value in values.items() if value is not None
    )


def site(name: str = "Elm Plaza", **values) -> str:
    """Build a `property` XML element."""
    return tags(property=tags(propertyName=name, **values))


def make_asset(
    number="1", amount=1000, month: int = 1, inner: str | None = None, **values
) -> str:
    """Build an `assets` element for a loan with one property, or with `inner` XML in its place."""
    defaults = {
        "assetNumber": number,
        "reportingPeriodBeginningDate": f"{month}-01-2021",
        "reportingPeriodEndDate": f"{month}-28-2021",
        "originalLoanAmount": amount,
    }
    return tags(assets=tags(**defaults | values) + (site() if inner is None else inner))


def body(*assets: str) -> str:
    """Build a complete submission body containing the given assets."""
    asset_data = (
        '<assetData xmlns="urn:example">\n' + "\n".join(assets) + "\n</assetData>"
    )
    return f"<DOCUMENT>\nCover & notes<br>\n{asset_data}\n</DOCUMENT>\n"


_report_ids = count(1)


def make_report(
    loan: str = "a", month: int | None = 1, filed: int = 1, **values
) -> dict:
    """Build a loan or property report row. Month 1 is January 2021, and IDs auto-increment."""
    period_end = month and date(2021 + (month - 1) // 12, (month - 1) % 12 + 1, 28)
    defaults = {
        "report_id": next(_report_ids),
        "cik": "0000000001",
        "prospectus_date": date(2020, 1, 1),
        "form_type": "ABS-EE",
        "date_filed": date(2025, 1, filed),
        "accession": f"{month}-{filed}",
        "loan_id": loan,
        "property_id": loan,
        "asset_number": loan,
        "period_begin": period_end and period_end.replace(day=1),
        "period_end": period_end,
        "original_amount": 1000.0,
        "ending_balance": 1000.0,
        "payment_status": "0",
        "stored_at": datetime(2025, 2, 1, tzinfo=UTC),
    }
    return defaults | values
