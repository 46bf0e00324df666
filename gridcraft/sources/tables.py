"""Loading the published tables (one Parquet dataset per table name)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcraft import schemas

#: Tables whose raw schema is fixed; they are read with it instead of trusting
#: whatever a file claims.
KNOWN_SCHEMAS: dict[str, StructType] = {
    "production_feed": schemas.PRODUCTION_FEED,
    "flow_feed": schemas.FLOW_FEED,
    "consumption_feed": schemas.CONSUMPTION_FEED,
    "plant_declaration": schemas.PLANT_DECLARATION,
    "sensor_readings": schemas.SENSOR_READINGS,
    "gas_allocations": schemas.GAS_ALLOCATIONS,
    "tag_master": schemas.TAG_MASTER,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its explicit schema when known."""
    schema = schema or KNOWN_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def query_tables(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                 params: dict | None = None) -> DataFrame:
    """Run parameterized SQL over DataFrames, which the text names in braces:
    ``SELECT ... FROM {flows} WHERE area = :area``.

    Parameters are bound by Spark, never pasted into the text, no views are left behind,
    and the plan is the same one the DataFrame API would give: filters and columns still
    reach the scans.
    """
    return spark.sql(sql, args=params or {}, **tables)


def select_range(spark: SparkSession, table: DataFrame, columns: list[str], time_col: str, start: date | datetime, end: date | datetime,
                 newest_first: bool = False) -> DataFrame:
    """Columns of a table's rows with ``start <= time_col < end``, in order of time.  Names are
    bound as identifiers, so they may come from a user."""
    chosen = ", ".join(f"IDENTIFIER(:c{n})" for n in range(len(columns)))
    sql = (f"SELECT {chosen} FROM {{source}} WHERE IDENTIFIER(:time) >= :start AND IDENTIFIER(:time) < :end "
           f"ORDER BY IDENTIFIER(:time) {'DESC' if newest_first else 'ASC'}")
    quoted = {f"c{n}": f"`{c}`" for n, c in enumerate(columns)}
    return query_tables(spark, sql, {"source": table}, {**quoted, "time": f"`{time_col}`", "start": start, "end": end})
