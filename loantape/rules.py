"""Domain constants for the filings: form types, keywords, tags and file layouts."""

from datetime import date

# The monthly asset report, its amendment, and the final prospectus.
ASSET_FORMS = ("ABS-EE", "ABS-EE/A")
AMENDMENT_FORM = "ABS-EE/A"
PROSPECTUS_FORM = "424B2"

# The date on which asset-level reporting became mandatory.
REPORTING_START = date(2016, 11, 23)

# Quarterly index files: the file name suffix and the prefixes of the two header lines.
INDEX_FILE_SUFFIX = "form.idx"
INDEX_HEADER_PREFIX = "Form Type"
INDEX_SEPARATOR_PREFIX = "---"

# The five fixed-width fields of an index line: column name, source header and zero-based offset.
INDEX_FIELDS = (
    ("form_type", "Form Type", 0),
    ("company_name", "Company Name", 16),
    ("cik", "CIK", 78),
    ("date_filed", "Date Filed", 90),
    ("file_name", "File Name", 102),
)
CIK_WIDTH = 10

# Keywords in a filer's name that identify a vehicle loan or lease deal.
VEHICLE_KEYWORDS = (
    "AUTO",
    "VEHICLE",
    "CARMAX",
    "TOYOTA",
    "FORD",
    "HYUNDAI",
    "HONDA",
    "NISSAN",
    "DAIMLER",
    "MERCEDES",
    "HARLEY-DAVIDSON",
    "VOLKSWAGEN",
)

# Substrings that appear only in submissions for commercial mortgage deals.
CMBS_MARKERS = ("<NumberProperties>", "<propertyName>", "<propertyAddress>")

# Tags that distinguish a loan from a property-only asset record.
LOAN_MARKER_TAGS = (
    "originalLoanAmount",
    "originationDate",
    "maturityDate",
    "originalInterestRatePercentage",
    "interestRateSecuritizationPercentage",
    "NumberProperties",
    "NumberPropertiesSecuritization",
)

# Tags that hold the number of properties securing a loan, in order of precedence.
PROPERTY_COUNT_TAGS = ("NumberProperties", "NumberPropertiesSecuritization")

# Tags that can repeat within a loan, once per code.
CODE_LIST_TAGS = (
    "repurchaseReplacementReasonCode",
    "liquidationPrepaymentCode",
    "workoutStrategyCode",
    "modificationCode",
)

# Delimiters between a loan number and its part number, as in 3.1 or 3-001.
PART_SEPARATORS = ".-"

# Placeholder values for property names and addresses, in lowercase.
PROPERTY_PLACEHOLDERS = ("various", "defeased")

# Panel columns populated from the filing's index entry rather than from an XML tag.
METADATA_VARIABLES = (
    "CIK",
    "trustName",
    "prospectusDate",
    "formType",
    "dateFiled",
    "accessionNumber",
    "loanID",
    "propertyID",
)

# Accepted string representations of booleans.
TRUE_VALUES = ("True", "true", "T", "1")
FALSE_VALUES = ("False", "false", "F", "0")

# Original amounts match if they round to the same multiple of this many dollars.
AMOUNT_STEP = 100

# Payment statuses: current or under 30 days late; 30, 60 and 90 or more days late.
PERFORMING_STATUSES = ("0", "B")
DELINQUENT_STATUSES = ("1", "2", "3")
DEFAULT_STATUS = "3"
