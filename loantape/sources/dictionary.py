"""The data dictionary, which declares the columns, order and types of the two panels."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from loantape import rules
from loantape.functions import values
from loantape.sources.tables import SCHEMAS

SHEETS = ("loan", "property")

# Each dictionary row becomes a schema field, so a larger table is rejected as a likely mistake.
MAX_VARIABLES = 10_000

_TYPES = {
    "string": (StringType(), values.as_string),
    "float": (DoubleType(), values.as_float),
    "float32": (FloatType(), lambda text: values.as_float(text).cast("float")),
    "int": (LongType(), values.as_int),
    "boolean": (BooleanType(), values.as_boolean),
    "datetime": (DateType(), values.as_date),
}


@dataclass(frozen=True)
class Variable:
    """A column definition. Unknown type labels fall back to string."""

    name: str
    data_type: str

    @property
    def spark_type(self) -> DataType:
        return _TYPES.get(self.data_type, _TYPES["string"])[0]

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.spark_type, NumericType)

    @property
    def is_stamped(self) -> bool:
        return self.name in rules.METADATA_VARIABLES

    def typed(self, text: Column) -> Column:
        """Cast a tag's text to this variable's type, returning null if empty or unparseable."""
        return _TYPES.get(self.data_type, _TYPES["string"])[1](text)

    def is_empty(self, text: Column) -> Column:
        """Return whether a tag is empty. For floating-point types, `NaN` also counts as empty."""
        return (
            text.isin("", "NaN")
            if isinstance(self.spark_type, FractionalType)
            else text == ""
        )

    def is_unreadable(self, text: Column) -> Column:
        """Return whether a non-empty tag fails to parse as this type, or null if it is missing."""
        return ~self.is_empty(text) & self.typed(text).isNull()


class DictionaryChange(NamedTuple):
    """A schema change in which a sheet's variable was `added`, `dropped` or `retyped`."""

    sheet: str
    name: str
    kind: str

    @property
    def needs_parsing(self) -> bool:
        """Whether this change requires reparsing the raw filings."""
        return self.kind != "dropped" and self.name not in rules.METADATA_VARIABLES


@dataclass(frozen=True)
class DataDictionary:
    """The variables of the `loan` and `property` sheets, each in column order."""

    sheets: dict[str, tuple[Variable, ...]]

    def __post_init__(self):
        canonical_names = {
            tag.lower(): tag for tag in ("assetNumber", *rules.LOAN_MARKER_TAGS)
        }
        for variables in self.sheets.values():
            for name in (variable.name for variable in variables):
                canonical_name = canonical_names.setdefault(name.lower(), name)
                if canonical_name != name:
                    raise ValueError(
                        f"The names {canonical_name} and {name} differ only in case."
                    )

    @classmethod
    def from_table(cls, df: DataFrame) -> "DataDictionary":
        """Load a DataFrame with `sheet`, `row_no`, `variable_name` and `data_type` columns."""
        rows = df.take(MAX_VARIABLES + 1)
        if len(rows) > MAX_VARIABLES:
            raise ValueError(
                f"A data dictionary may declare at most {MAX_VARIABLES} variables."
            )
        sheets = {sheet: {} for sheet in SHEETS}
        for row in sorted(rows, key=lambda row: (row.row_no, row.variable_name)):
            if row.sheet in sheets:
                sheets[row.sheet][row.variable_name] = Variable(
                    row.variable_name, row.data_type
                )
        return cls(
            {sheet: tuple(variables.values()) for sheet, variables in sheets.items()}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DataDictionary":
        """Load a Parquet table or, if the path ends in `.csv`, a CSV file with a header."""
        reader = spark.read.schema(SCHEMAS["data_dictionary"])
        if path.endswith(".csv"):
            return cls.from_table(
                reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
            )
        return cls.from_table(reader.parquet(path))

    @classmethod
    def from_schemas(
        cls, loan_schema: StructType, property_schema: StructType
    ) -> "DataDictionary":
        """Reconstruct the dictionary from the schemas of the loan and property panels."""
        type_labels = {spark_type: label for label, (spark_type, _) in _TYPES.items()}
        return cls(
            {
                sheet: tuple(
                    Variable(field.name, type_labels[field.dataType])
                    for field in schema
                )
                for sheet, schema in zip(SHEETS, (loan_schema, property_schema))
            }
        )

    def changes_since(self, previous: "DataDictionary") -> list[DictionaryChange]:
        """Return the schema changes since a previous dictionary, ignoring column order."""
        changes = []
        for sheet in SHEETS:
            old_types, new_types = (
                {v.name: v.spark_type for v in d.sheets[sheet]}
                for d in (previous, self)
            )
            for name in (
                name
                for name in old_types | new_types
                if old_types.get(name) != new_types.get(name)
            ):
                kind = (
                    "added"
                    if name not in old_types
                    else "retyped" if name in new_types else "dropped"
                )
                changes.append(DictionaryChange(sheet, name, kind))
        return changes

    def tags(self, sheet: str) -> list[Variable]:
        """Return the variables of a sheet that are parsed from the XML."""
        return [variable for variable in self.sheets[sheet] if not variable.is_stamped]

    def schema(self, sheet: str) -> StructType:
        """Return the Spark schema of a sheet's panel."""
        return StructType(
            [StructField(v.name, v.spark_type) for v in self.sheets[sheet]]
        )
