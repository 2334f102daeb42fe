"""Flight files: headerless CSV with 20 positional fields, historic and scheduled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.sources.lines import read_delimited

FLIGHT_SCHEMA = StructType([
    StructField("flight_id", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("dom", IntegerType()),
    StructField("dow", IntegerType()),
    StructField("sched_dep_time", IntegerType()),
    StructField("sched_arr_time", IntegerType()),
    StructField("airline", StringType()),
    StructField("flight_no", StringType()),
    StructField("tail_no", StringType()),
    StructField("plane_model", StringType()),
    StructField("seat_configuration", StringType()),
    StructField("dep_delay", StringType()),
    StructField("origin", StringType()),
    StructField("dest", StringType()),
    StructField("distance", DoubleType()),
    StructField("taxi_time_in", StringType()),
    StructField("taxi_time_out", StringType()),
    StructField("cancelled", StringType()),
    StructField("cancelled_code", StringType()),
])

FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]

# CSV options shared by reader and writer: an empty field is null, a quoted
# empty field is the empty string, and white space inside fields is data.
_CSV = {
    "header": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_flights(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read one file or a folder of flight CSV with the declared schema; a
    malformed line stops the job rather than being dropped, whatever columns are used."""
    return read_delimited(spark, paths, FLIGHT_SCHEMA, **_CSV)


def write_flights(flights: DataFrame, path: str) -> None:
    """Write flights as headerless 20-field CSV that ``read_flights`` reads back unchanged."""
    flights.select(*FLIGHT_COLUMNS).write.options(**_CSV).option("quoteAll", "false").csv(path)


def union_flights(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Historic and scheduled flights in one table, ``scheduled`` telling which file each row came from."""
    return (history.select(*FLIGHT_COLUMNS, F.lit(False).alias("scheduled"))
            .unionByName(schedule.select(*FLIGHT_COLUMNS, F.lit(True).alias("scheduled"))))


def load_flights(spark: SparkSession, history_paths, schedule_paths) -> DataFrame:
    """Both flight files read from CSV and stacked, repeated rows kept."""
    return union_flights(read_flights(spark, history_paths), read_flights(spark, schedule_paths))
