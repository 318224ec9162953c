"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

KEY = ("time", "city")
MEASURES = ("temperature_2m", "relativehumidity_2m")
HOURLY_VARIABLES = ("temperature_2m", "relativehumidity_2m", "weathercode")

# Landed CSV header, in the order extraction writes it.
CSV_COLUMNS = ("city", "time", "temperature_2m", "relativehumidity_2m", "weathercode")

STAGING = T.StructType(
    [
        T.StructField("time", T.StringType(), False),
        T.StructField("temperature_2m", T.FloatType(), True),
        T.StructField("relativehumidity_2m", T.FloatType(), True),
        T.StructField("city", T.StringType(), False),
    ]
)

DAILY_SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("avg_temperature", T.DoubleType(), True),
        T.StructField("min_temperature", T.FloatType(), True),
        T.StructField("max_temperature", T.FloatType(), True),
        T.StructField("avg_humidity", T.DoubleType(), True),
    ]
)

OBJECTS = T.StructType(
    [
        T.StructField("bucket", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("last_modified", T.TimestampNTZType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

# The part of a forecast payload the pipeline reads.
PAYLOAD = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType()), True),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType()), True),
                    T.StructField("relativehumidity_2m", T.ArrayType(T.DoubleType()), True),
                    T.StructField("weathercode", T.ArrayType(T.StringType()), True),
                ]
            ),
            True,
        )
    ]
)
