"""Explicit schemas for the raw sources and output tables. Column types are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


MARKET_MONTHLY_SCHEMA = make_schema(
    permno=BIGINT,
    mthcaldt=DATE,
    shrout=DOUBLE,
    mthprc=DOUBLE,
    mthcumfacpr=DOUBLE,
    mthcumfacshr=DOUBLE,
    sharetype=STRING,
    securitytype=STRING,
    securitysubtype=STRING,
    usincflg=STRING,
    issuertype=STRING,
)
FILINGS_SCHEMA = make_schema(mgrno=BIGINT, rdate=DATE, fdate=DATE, mgrname=STRING)
POSITIONS_SCHEMA = make_schema(mgrno=BIGINT, fdate=DATE, cusip=STRING, shares=DOUBLE)
ID_HISTORY_SCHEMA = make_schema(
    permno=BIGINT, ncusip=STRING, namedt=DATE, nameendt=DATE
)

# Fields of the published classification in file order: four numeric fields, then nine traits.
MANAGER_TRAIT_COLUMNS = (
    "type",
    "tqi",
    "p_tqi",
    "isc",
    "p_isc",
    "gsc",
    "p_gsc",
    "tax",
    "p_tax",
)
MANAGER_CLASSES_SCHEMA = make_schema(
    mgrno=BIGINT,
    mgrver=INT,
    permkey=BIGINT,
    year=INT,
    **dict.fromkeys(MANAGER_TRAIT_COLUMNS, STRING)
)
CLASS_FILE_LINES_SCHEMA = make_schema(line_no=BIGINT, raw_line=STRING)

SOURCE_SCHEMAS = {
    "market_monthly": MARKET_MONTHLY_SCHEMA,
    "filings": FILINGS_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "id_history": ID_HISTORY_SCHEMA,
    "manager_classes": MANAGER_CLASSES_SCHEMA,
    "class_file_lines": CLASS_FILE_LINES_SCHEMA,
}

MARKET_QUARTERLY_SCHEMA = make_schema(
    permno=BIGINT, qdate=DATE, cfacshr=DOUBLE, p=DOUBLE, tso=DOUBLE, me=DOUBLE
)
REPORTS_SCHEMA = make_schema(mgrno=BIGINT, rdate=DATE, fdate=DATE)
CALENDAR_SCHEMA = make_schema(
    mgrno=BIGINT,
    rdate=DATE,
    fdate=DATE,
    first_report=INT,
    last_report=INT,
    num_inst=BIGINT,
)
HOLDINGS_SCHEMA = make_schema(
    permno=BIGINT,
    rdate=DATE,
    mgrno=BIGINT,
    fdate=DATE,
    first_report=INT,
    last_report=INT,
    num_inst=BIGINT,
    shares=DOUBLE,
    cfacshr=DOUBLE,
    p=DOUBLE,
    tso=DOUBLE,
    me=DOUBLE,
    shares_adj=DOUBLE,
)
PANEL_SCHEMA = make_schema(
    permno=BIGINT,
    rdate=DATE,
    numowners=BIGINT,
    io_total=DOUBLE,
    ioc_hhi=DOUBLE,
    dbreadth=DOUBLE,
    cfacshr=DOUBLE,
    p=DOUBLE,
    tso=DOUBLE,
    me=DOUBLE,
    io_missing=INT,
    ior=DOUBLE,
    io_g1=INT,
    io_ded=DOUBLE,
    io_qix=DOUBLE,
    io_tra=DOUBLE,
)
