"""Column names and declared schemas of the register's tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

YEAR = "grant_year"
NAME_COLUMNS = ("entityname", "contractors", "service", "servicegroup")
DATE_COLUMNS = (
    "dateofgrant",
    "effectivedatefrom",
    "effectivedateto",
    "cancellationdate",
)
DIMENSIONS = ("contractors", "service", "entityname")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns. A redefined column keeps its position and takes the new type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`{}`".format(name.replace("`", "``"))


def key_column(name_column: str) -> str:
    """Return the name of the match key column for ``name_column``."""
    return f"normalized_{name_column}"


RAW_CONTRACTS = struct_of(
    contractid=LONG,
    contractnumber=TEXT,
    entityid=LONG,
    **dict.fromkeys(NAME_COLUMNS + DATE_COLUMNS, TEXT),
    amounttopay=MONEY,
    grant_year=INT,
)
EARLY_CONTRACTS = struct_of(
    RAW_CONTRACTS,
    dateofgrant=LONG,
    effectivedatefrom=LONG,
    effectivedateto=LONG,
    cancellationdate=DOUBLE,
    amounttopay=TEXT,
    pconumber=TEXT,
)
CONTRACTS = struct_of(RAW_CONTRACTS, **dict.fromkeys(DATE_COLUMNS, TIMESTAMP))
KEYED_CONTRACTS = struct_of(
    CONTRACTS, **dict.fromkeys(map(key_column, NAME_COLUMNS), TEXT)
)

# The source of a stored row: a download or a yearly file. Downloads never overwrite rows with EARLY_ORIGIN.
PROVENANCE = struct_of(
    fetch_id=LONG, started_at=TIMESTAMP, page_no=INT, item_no=INT, origin=TEXT
)
EARLY_ORIGIN = "early"
# Record fields that are not mapped to a column, keyed by field name.
EXTRA = MapType(TEXT, TEXT)
# Optional columns present in every store. The types of any other new columns are inferred from their values.
OPTIONAL_COLUMNS = struct_of(pconumber=TEXT, fundid=LONG, contractingformid=LONG)

FETCH_RUNS = struct_of(
    fetch_id=LONG,
    entityid=LONG,
    grant_year=INT,
    date_from=TEXT,
    date_to=TEXT,
    scheduled=BOOLEAN,
    page_length=INT,
    started_at=TIMESTAMP,
)
FETCH_PAGES = struct_of(fetch_id=LONG, page_no=INT, landed_at=TIMESTAMP, body=TEXT)
REVIEW_DECISIONS = struct_of(
    review_id=LONG,
    contractid=LONG,
    normalized_contractors=TEXT,
    amounttopay=MONEY,
    verdict=TEXT,
    amounttopay_new=MONEY,
    reviewed_at=TIMESTAMP,
)
RULE_FILES = struct_of(file_no=LONG, body=TEXT)
OFFICE_TERMS = struct_of(term_name=TEXT, date_from=DATE, date_to=DATE)
SEARCH_REQUESTS = struct_of(
    request_id=LONG,
    entityid=LONG,
    contractnumber=TEXT,
    contractorname=TEXT,
    service=TEXT,
    servicegroup=TEXT,
    dateofgrantfrom=DATE,
    dateofgrantto=DATE,
    effectivedatefrom=DATE,
    effectivedateto=DATE,
    amountfrom=MONEY,
    amountto=MONEY,
    start_row=INT,
    page_length=INT,
)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, ignoring case as Spark does."""
    present = {name.lower() for name in df.columns}
    return [name for name in required if name.lower() not in present]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``KeyError`` listing any required columns missing from ``df``."""
    if missing := missing_columns(df, required):
        raise KeyError(f"The table lacks the columns {', '.join(missing)}")
