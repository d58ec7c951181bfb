"""Header CSV files, as assignment feeds are delivered.

Values are written verbatim (no white space trimming, doubles in full
precision, null as an empty field) and read back with a declared schema.
Dates are read as text and parsed by the strict day rule, so an impossible
date becomes null rather than failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.parsing import parse_day

ASSIGNMENT_SCHEMA = "vin string, driver_id string, daily_rate double, assignment_date date"

_VERBATIM = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "", "quoteAll": "false", "escapeQuotes": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_VERBATIM).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read header CSV. With ``schema`` (DDL or StructType) date columns are
    parsed strictly and empty text reads as null; without it types are
    inferred."""
    reader = spark.read.options(**_VERBATIM)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    as_text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType)
                                          else f.dataType, True) for f in st.fields])
    raw = reader.option("enforceSchema", "false").schema(as_text).csv(path)
    cols = []
    for f in st.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = parse_day(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
