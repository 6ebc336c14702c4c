"""Partner CSV files picked up as they land.

Each new file under the landing folder is read whole (one partner file is a
few hundred lines), split into numbered lines and parsed with the same line
rules as the batch job. The file source records every file it has processed in
the checkpoint, so a file seen again after a restart is not parsed twice, and
the Parquet sink commits each micro-batch exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from medallion.plans.partner import PARSED_COLUMNS, parse_lines

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?"

PARSED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PARSED_COLUMNS[2:]]
)


def partner_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 20) -> DataFrame:
    """(path, line_no, line) of every newly landed file, path relative to the landing folder."""
    root = re.sub(_SCHEME, "", landing_dir.rstrip("/"))
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select(F.col("_metadata.file_path").alias("_file"), F.col("value"))
    )
    rel = F.regexp_replace(F.regexp_replace("_file", _SCHEME, ""), r"^\Q" + root + r"\E/", "")
    # A final line feed ends the last line; it does not start an empty one.
    text = F.regexp_replace("value", r"\n\z", "")
    return files.select(rel.alias("path"), F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line")).select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def start_partner_stream(spark: SparkSession, landing_dir: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    parsed = parse_lines(partner_lines_stream(spark, landing_dir))
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/partner")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(f"{out_dir}/partner")


def read_partner_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PARSED_SCHEMA).parquet(f"{out_dir}/partner").select(*PARSED_COLUMNS)
