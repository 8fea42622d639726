"""How often the appending stream reads a batch."""

import datetime as dt

from pyspark.sql import functions as F

from civicbeat.sources.landing import INCIDENT_RECORDS_SCHEMA
from civicbeat.streaming.incidents import apply_fact_batch


def test_a_batch_is_merged_once(spark, scratch_dir):
    read, day = spark.sparkContext.accumulator(0), dt.datetime(2015, 5, 5, 12)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    kinds = {"string": "x", "bigint": 1, "double": 1.5, "boolean": True, "timestamp": day}
    row = {f.name: kinds[f.dataType.simpleString()] for f in INCIDENT_RECORDS_SCHEMA.fields}
    batch = spark.createDataFrame([tuple((row | {"unique_key": i}).values()) for i in range(50)], INCIDENT_RECORDS_SCHEMA)
    apply_fact_batch(spark, scratch_dir, batch.withColumn("description", seen("description")), 0)
    assert spark.read.parquet(f"{scratch_dir}/fact").count() == 50
    assert read.value <= 100
