"""Read CSV exports as numbered text lines, so that malformed records can be traced to a file and line."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardtide.sources.schemas import ENTITIES
from cardtide.sources.workspace import materialize


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read a directory's *.csv files as text lines, each with its file name and block start offset."""
    return reader.text(directory, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a line ID, a per-file line number and the target entity, taken from the file name prefix.

    ``lines`` must be the unshuffled output of ``read_lines``. Large files are split across tasks, so lines
    are numbered within each block and then offset by the line count of the preceding blocks.
    """
    indexed_df = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id())
    )
    blocks_df = indexed_df.groupBy("file_name", "block").agg(
        F.min("serial").alias("first"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    offsets_df = blocks_df.select(
        "file_name", "block", (preceding_line_count + 1 - F.col("first")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).cast("int")
    target_pattern = "|".join(entity.name for entity in ENTITIES)
    return indexed_df.join(offsets_df, ["file_name", "block"]).select(
        F.xxhash64("file_name", line_no).alias("line_id"),
        F.regexp_extract("file_name", f"^({target_pattern})", 1).alias("target"),
        "file_name",
        line_no.alias("line_no"),
        "line",
    )
