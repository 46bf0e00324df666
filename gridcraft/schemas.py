"""Explicit schemas of the raw feeds and master data.

Raw feeds arrive as text; readers never infer types, so numeric-looking ids such as
GSRN stay text and a bad value cannot change a column's type.
"""

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


PRODUCTION_FEED_COLUMNS = [
    "UTC_HOUR_TEXT_FULL", "TYPE_OF_MP", "CHILD_TYPE_OF_MP", "PROD_POWER_TYPE",
    "CURRENT_MERGE_MUNICIPALITY_CODE", "PRICE_AREA_CODE", "PROD_HOVED_ENERGI",
    "PROD_GSRN", "PROD_VRK_TYPE", "PROD_EFF_CAT", "OFFSHORE", "READING_VALUE",
]

PRODUCTION_FEED = T.StructType(
    _text(*PRODUCTION_FEED_COLUMNS)
    + [T.StructField("ingested_at", T.TimestampType(), True)])

FLOW_FEED_COLUMNS = [
    "UTC_HOUR_TEXT_FULL", "FOREIGN_CONNECTION", "FOREIGN_IMPORT_EKSPORT",
    "FOREIGN_PRICE_AREA", "FOREIGN_CONNECTED_AREA", "FOREIGN_PLACEMENT", "NETTO_VALUE",
]

FLOW_FEED = T.StructType(
    _text(*FLOW_FEED_COLUMNS) + [T.StructField("ingested_at", T.TimestampType(), True)])

CONSUMPTION_FEED_COLUMNS = ["UTC_HOUR_TEXT_FULL", "PRICE_AREA_CODE", "READING_VALUE"]

CONSUMPTION_FEED = T.StructType(
    _text(*CONSUMPTION_FEED_COLUMNS)
    + [T.StructField("ingested_at", T.TimestampType(), True)])

#: Yearly plant declaration as delivered: every column is text, numbers use a
#: decimal comma.
DECLARATION_TEXT_COLUMNS = [
    "aar", "VrkGsrn", "Kilde", "vrk_ID", "Vrkkortnavn", "Prisomraade", "Vaerkstype",
    "Bkode", "RapGrp", "SNAP", "SCADA",
]
DECLARATION_NUMBER_COLUMNS = [
    "ElBrMWhLev", "GJialtPerMWh", "ElBrMWh", "AndelElProd", "CO2KWh", "SO2KWh",
    "NOxKWh", "NmvocKWh", "CH4KWh", "COKWh", "N2OKWh", "PartiklerKWh", "FlyveaskeKWh",
    "SlaggeKWh", "AfsvovlKWh", "AffaldKWh", "Faktor200", "Faktor125", "CO2oprKWh",
]
PLANT_DECLARATION = T.StructType(_text(*DECLARATION_TEXT_COLUMNS, *DECLARATION_NUMBER_COLUMNS))

SENSOR_READINGS = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("Timestamp", T.TimestampType(), True),
    T.StructField("Tag", T.StringType(), True),
    T.StructField("Value", T.DoubleType(), True),
    T.StructField("Inserted", T.TimestampType(), True),
])

GAS_ALLOCATIONS = T.StructType([
    T.StructField("GASDAY", T.StringType(), True),
    T.StructField("GASMONTH", T.StringType(), True),
    T.StructField("REV_DATE", T.TimestampType(), True),
    T.StructField("POINT_ID", T.LongType(), True),
    T.StructField("DIRECTION", T.StringType(), True),
    T.StructField("QUANTITY_KWH", T.DoubleType(), True),
])

TAG_MASTER = T.StructType(_text(
    "b1T", "b2T", "b3T", "b4T", "b5T", "tw123T", "InfoPunkt", "kBereichT", "twAKST", "twDimT"))

EVENT_TIME_PARTS = ["year", "month", "day", "hour"]


def with_text_columns(schema: T.StructType, names: list[str]) -> T.StructType:
    """``schema`` plus trailing text columns (used for partition columns)."""
    return T.StructType(list(schema.fields) + _text(*names))
