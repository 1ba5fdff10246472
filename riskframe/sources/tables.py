"""Declared schemas and typed reads of the eight credit tables.

Every table is one Parquet (or CSV) dataset named after the table inside a
tables folder. Reads keep the stored column order, turn floating NaN into SQL
NULL (Spark aggregates skip NULL but not NaN) and leave key columns untouched,
so that filters on keys still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Housing-block columns of the application tables, in stored order.
_HOUSING = (
    "COMMONAREA_MODE double, ELEVATORS_MODE double, ENTRANCES_MODE double, "
    "FLOORSMIN_MODE double, LANDAREA_MODE double, LIVINGAPARTMENTS_MODE double, "
    "LIVINGAREA_MODE double, NONLIVINGAPARTMENTS_MODE double, ENTRANCES_AVG double, "
    "NONLIVINGAREA_MODE double, COMMONAREA_MEDI double, ELEVATORS_MEDI double, "
    "ENTRANCES_MEDI double, FLOORSMAX_MEDI double, LANDAREA_MEDI double, "
    "LIVINGAPARTMENTS_MEDI double, LIVINGAREA_MEDI double, NONLIVINGAPARTMENTS_MEDI double, "
    "NONLIVINGAREA_MEDI double, NONLIVINGAREA_AVG double, COMMONAREA_AVG double, "
    "LIVINGAPARTMENTS_AVG double, NONLIVINGAPARTMENTS_AVG double, BASEMENTAREA_AVG double, "
    "BASEMENTAREA_MEDI double, BASEMENTAREA_MODE double, ELEVATORS_AVG double, "
    "FONDKAPREMONT_MODE string, HOUSETYPE_MODE string, WALLSMATERIAL_MODE string, "
    "EMERGENCYSTATE_MODE string"
)

_APPLICATION_BODY = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
    "FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
    "AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, "
    "DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, FLAG_MOBIL int, "
    "FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_CONT_MOBILE int, FLAG_PHONE int, "
    "FLAG_EMAIL int, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, "
    "ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, "
    "EXT_SOURCE_3 double, " + _HOUSING + ", DAYS_LAST_PHONE_CHANGE bigint, "
    "AMT_REQ_CREDIT_BUREAU_YEAR double"
)

# Column names and types of each source table, in stored order (DDL).
SCHEMAS_DDL: dict[str, str] = {
    "application_train": "SK_ID_CURR bigint, TARGET int, " + _APPLICATION_BODY,
    "application_test": "SK_ID_CURR bigint, " + _APPLICATION_BODY,
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, "
        "AMT_ANNUITY double"),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
        "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START bigint, FLAG_LAST_APPL_PER_CONTRACT string, "
        "NFLAG_LAST_APPL_IN_DAY bigint, RATE_DOWN_PAYMENT double, "
        "NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, "
        "NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, "
        "NAME_PRODUCT_TYPE string, CHANNEL_TYPE string, SELLERPLACE_AREA bigint, "
        "CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DRAWING double, "
        "DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, "
        "DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, "
        "AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double, "
        "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
        "AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double, "
        "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, "
        "CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, "
        "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
        "SK_DPD_DEF bigint"),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
        "SK_DPD_DEF bigint"),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS_DDL)

# Identifying keys; a row without any of them cannot be attached to an applicant.
KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "bureau": ("SK_ID_BUREAU", "SK_ID_CURR"),
    "bureau_balance": ("SK_ID_BUREAU",),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR"),
    "credit_card_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "pos_cash_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "installments_payments": ("SK_ID_PREV", "SK_ID_CURR"),
}

# Text tokens that mean "missing" in delimited files; 'XNA' and 'XAP' are values.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null", "nan")


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType()}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a source table (flat ``name type`` pairs)."""
    fields = []
    for item in SCHEMAS_DDL[name].split(","):
        column, type_name = item.split()
        fields.append(T.StructField(column, _TYPES[type_name], True))
    return T.StructType(fields)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float/double column, one projection."""
    cols: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{name}`")
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table from Parquet with NaN turned into NULL."""
    return nan_to_null(spark.read.parquet(table_path(tables_dir, name)))


def read_tables(spark: SparkSession, tables_dir: str,
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or cannot be read as its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    bad = []
    for f in declared.fields:
        have = found[f.name]
        if have == f.dataType:
            continue
        numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
        widening = isinstance(have, numeric) and isinstance(f.dataType, numeric)
        if not widening:
            bad.append((f.name, have.simpleString(), f.dataType.simpleString()))
    if bad:
        raise ValueError(f"{name}: columns with types that cannot be cast {bad}")


# Digits with an optional sign, fraction and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _value_of(name: str, data_type: T.DataType) -> Column:
    """A text column as values of a type: null tokens are NULL, and text that is no such
    value fails the job. Whole numbers may carry a zero fraction (``3.0``)."""
    text = F.col(f"`{name}`")
    if isinstance(data_type, T.StringType):
        return F.when(~text.isin(*NULL_TOKENS), text).alias(name)
    text = F.when(~text.isin(*NULL_TOKENS, "NaN"), text)
    whole = isinstance(data_type, (T.IntegerType, T.LongType))
    # A cast alone would also take Java's notation, such as 5d or 0x1p3.
    number = F.when(text.rlike(NUMBER), text) if isinstance(data_type, T.NumericType) else text
    value = (F.regexp_replace(number, r"\.0+$", "") if whole else number).try_cast(data_type)
    message = F.concat(F.lit(f"{name} is no {data_type.simpleString()}: "), text)
    # Named once, so that each text is matched and converted once.
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message).cast(data_type))).alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited files with a header row as the columns of ``schema``, found by name."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[_value_of(f.name, f.dataType) for f in schema.fields])


def read_declared(spark: SparkSession, tables_dir: str, name: str,
                  fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema.

    Parquet input is checked against the declaration and cast to it; CSV input
    is read as text and converted. Missing columns, incompatible types and CSV text
    that is no value of its type raise. NaN and the text null tokens become NULL.
    """
    declared = schema_of(name)
    path = table_path(tables_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, declared)
    raw = spark.read.parquet(path)
    check_schema(raw.schema, declared, name)
    cols = []
    for f in declared.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c.cast(f.dataType)
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write (replacing) a table as CSV files with a header row each. Quotes inside a value or a
    column name are doubled, as most readers expect."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that an earlier job wrote; nothing if there is none or its write was stopped."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        return None
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replacing) a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
