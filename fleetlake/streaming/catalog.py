"""The four tables of an environment by name, in a database of its own.

The named tables lie in the environment's folders.  Bronze and Silver grow in
place; Gold and the dimension are replaced by a new snapshot at each change, and
their names are then pointed at it.  Spark's built-in catalog lasts as long as
the application: ``create_tables`` finds the data of earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.sources import snapshots
from fleetlake.sources.tables import TRUCK_COLUMNS
from fleetlake.streaming.bronze import BRONZE_SCHEMA
from fleetlake.streaming.dimension import init_dimension
from fleetlake.streaming.gold import GOLD_BASE_SCHEMA, POSITION_UPDATED_AT, add_position_updated_at, create_gold
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SILVER_ROWS

DIMENSION_SCHEMA = T.StructType([GOLD_BASE_SCHEMA[c] for c in TRUCK_COLUMNS])
#: Tables that grow in place, and tables replaced by snapshots, with their columns when new.
GROWING = {"bronze_pings": BRONZE_SCHEMA, "silver_pings": SILVER_ROWS}
REPLACED = {"truck_details": DIMENSION_SCHEMA, "gold_truck_positions": GOLD_BASE_SCHEMA}


def _folder(env: Environment, table: str) -> str:
    return {"bronze_pings": env.bronze, "silver_pings": env.silver, "truck_details": env.dimension, "gold_truck_positions": env.gold}[table]


def _create(spark: SparkSession, env: Environment, table: str, schema: T.StructType, location: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {env.database}.{table} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
    )
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {env.database}.{table}").where("col_name = 'Location'").first()["data_type"]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if path(_folder(env, table)).toUri().getPath() not in path(found).toUri().getPath():
        raise ValueError(f"{env.database}.{table} belongs to another environment: it lies in {found}")


def create_tables(spark: SparkSession, env: Environment) -> None:
    """Create the environment's database and the tables that it lacks; what is there stays as it is."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {env.database}")
    create_gold(spark, env)
    init_dimension(spark, env, spark.createDataFrame([], DIMENSION_SCHEMA))
    for table, schema in GROWING.items():
        _create(spark, env, table, schema, _folder(env, table))
    for table in REPLACED:
        newest = snapshots.read_latest(spark, _folder(env, table))
        _create(spark, env, table, newest.schema, snapshots.latest_path(spark, _folder(env, table)))
    refresh_tables(spark, env)


def refresh_tables(spark: SparkSession, env: Environment) -> None:
    """Let the names show what the stages have written since."""
    for table in REPLACED:
        spark.sql(f"ALTER TABLE {env.database}.{table} SET LOCATION '{snapshots.latest_path(spark, _folder(env, table))}'")
    for table in [*GROWING, *REPLACED]:
        spark.catalog.refreshTable(f"{env.database}.{table}")


def migrate_gold(spark: SparkSession, env: Environment) -> bool:
    """Add ``position_updated_at`` to Gold as its last column if it is missing; old rows read NULL in it."""
    added = add_position_updated_at(spark, env)
    name = f"{env.database}.gold_truck_positions"
    if POSITION_UPDATED_AT.name not in spark.table(name).columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({POSITION_UPDATED_AT.name} timestamp)")
    refresh_tables(spark, env)
    return added


def open_table(spark: SparkSession, env: Environment, table: str) -> DataFrame:
    """A table of the environment by its name, as of now."""
    return spark.table(f"{env.database}.{table}")
