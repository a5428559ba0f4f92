"""County desert counts and rates maintained over a stream of tract files.

Each tract code is kept once in the de-duplication state, so exact repeats
count once even when they arrive in different micro-batches. County counts
are streaming aggregation state. Both live in the query's checkpoint, which
also records the files already read, so a restarted query neither counts a
tract twice nor misses one. Every micro-batch writes the whole county table anew
(complete mode), which makes a replayed batch harmless; results of earlier runs
stay readable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlab import presets
from tractlab.functions.columns import desert_rule
from tractlab.operators.compare import with_rate
from tractlab.session import lasting_path
from tractlab.sources.versions import current_table, replace_table

KEY = presets.KEY
COUNTY = presets.COUNTY


def county_counts(stream: DataFrame) -> DataFrame:
    """Streaming (County, desert_yes, desert_no) over distinct tracts."""
    needed = [KEY, COUNTY, *presets.DESERT_ACCESS_FLAGS, presets.DESERT_VEHICLE_FLAG]
    tracts = stream.select(*needed).dropDuplicates([KEY])
    labelled = tracts.withColumn(presets.LABEL, desert_rule())
    return (labelled.where(F.col(COUNTY).isNotNull())
            .groupBy(COUNTY)
            .agg(F.count_if(F.col(presets.LABEL) == 1).alias("desert_yes"),
                 F.count_if(F.col(presets.LABEL) == 0).alias("desert_no")))


def run_county_rates(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file now available under ``source``; return the county table.

    ``source`` is a folder or glob of Parquet files. The query stops when
    the available files are processed; running it again later picks up only
    the files that arrived since.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = county_counts(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return with_rate(current_table(spark, table))


def county_desert_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """County desert counts and rates, with the tract table read as a stream.

    Progress is kept per source folder and survives the session: a later run
    reads only files that arrived since.
    """
    source = f"{folder.rstrip('/')}/tract_atlas*.parquet"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/tract_atlas.parquet").schema
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = lasting_path(spark, f"county_rates_{tag}")
    return run_county_rates(spark, source, schema, f"{base}/checkpoint", f"{base}/table")
