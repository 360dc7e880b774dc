"""Per-line document counts, stored as LSM-style levels of sorted runs to support incremental batches::

    <folder>/runs/<id>/*.parquet        line_hash, documents; one sorted file per hash bucket
    <folder>/versions/0000000003.json   manifest of the runs in each level and the batches they cover

Each batch is merge-joined with the existing runs, and its updated totals are written as one level-0 run. A full
level is compacted into one run in the next level, keeping each line's latest total. A total is therefore rewritten
once per level, and the number of runs grows logarithmically with the number of batches. All runs use the same
bucketing, so they are not shuffled when joined to a batch. Runs are immutable and versions are committed
atomically, so an interrupted job leaves the last committed state intact.
"""

import json
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators.relational import union_all
from cardtide.session import get_shuffle_partitions
from cardtide.sources.files import Folder

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "line_hash binary, documents bigint"


class LineRuns:
    """Single-writer store for the sorted runs in ``folder``.

    A line is common once it appears in at least ``min_documents`` documents. Counts for common lines are no
    longer updated, so a folder cannot be reopened with a different ``min_documents``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("a level must take at least two runs")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._runs_per_level = runs_per_level
        if version := self._folder.last_name("versions/*.json"):
            self._state = json.loads(self._folder.read_text(f"versions/{version}"))
        else:
            num_buckets = get_shuffle_partitions(spark)
            self._state = {
                "min_documents": min_documents,
                "buckets": num_buckets,
                "batches": [],
                "levels": [],
            }
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {self._state['min_documents']} documents, not {min_documents}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """The run ids in each level, lowest level first."""
        return [list(run_ids) for run_ids in self._state["levels"]]

    def common(self) -> DataFrame:
        """Return the ``line_hash`` of every common line.

        The result has no duplicates because a line is never added again once it is common.
        """
        run_dfs = self._newest_first() or [
            self._spark.read.schema(_RUN_SCHEMA).parquet()
        ]
        return union_all(map(self._common_in, run_dfs))

    def new_totals(self, counts_df: DataFrame) -> DataFrame:
        """Return the batch's ``documents`` counts plus the stored totals, excluding lines that are already common."""
        df = counts_df.repartition(self._state["buckets"], "line_hash").withColumn(
            "before", F.lit(None).cast("bigint")
        )
        for run_df in self._newest_first():
            df = df.join(
                self._common_in(run_df).hint("merge"), "line_hash", "left_anti"
            )
            df = df.join(
                run_df.withColumnRenamed("documents", "stored").hint("merge"),
                "line_hash",
                "left",
            )
            df = df.withColumn("before", F.coalesce("before", "stored")).drop("stored")
        return df.select(
            "line_hash",
            (F.col("documents") + F.coalesce("before", F.lit(0))).alias("documents"),
        )

    def add(self, batch_id: str, counts_df: DataFrame) -> None:
        """Commit a new batch's ``documents`` counts per ``line_hash``. No-op if ``batch_id`` is already committed."""
        if batch_id in self._state["batches"]:
            return
        run_id = self._write(self.new_totals(counts_df))
        levels = self.levels
        for run_ids in levels:
            run_ids.append(run_id)
            if len(run_ids) < self._runs_per_level:
                break
            run_id = self._write(self._compacted(run_ids))
            run_ids.clear()
        else:
            levels.append([run_id])
        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "levels": levels,
        }
        self._folder.create_text(
            f"versions/{len(state['batches']):010d}.json", json.dumps(state)
        )
        self._state = state

    def _newest_first(self) -> list[DataFrame]:
        return [
            self._read(run_id)
            for run_ids in self.levels
            for run_id in reversed(run_ids)
        ]

    def _common_in(self, run_df: DataFrame) -> DataFrame:
        return run_df.filter(F.col("documents") >= self._state["min_documents"]).select(
            "line_hash"
        )

    def _compacted(self, run_ids_oldest_first: list[str]) -> DataFrame:
        # Avoid aggregating over a union: Spark 4.1 treats a union of bucketed scans as bucketed and miscounts.
        def merge_runs(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
            joined_df = older_df.withColumnRenamed("documents", "outdated").join(
                newer_df.hint("merge"), "line_hash", "full"
            )
            return joined_df.select(
                "line_hash", F.coalesce("documents", "outdated").alias("documents")
            )

        return reduce(merge_runs, map(self._read, run_ids_oldest_first))

    # Spark only tracks bucketing in the catalog, so each run is temporarily registered as an external table.
    # Dropping the table leaves its files in place.
    def _write(self, counts_df: DataFrame) -> str:
        run_id = uuid4().hex
        num_buckets = self._state["buckets"]
        writer = (
            counts_df.repartition(num_buckets, "line_hash")
            .write.bucketBy(num_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(
            f"line_run_{run_id}",
            format="parquet",
            path=f"{self._folder.path}/runs/{run_id}",
        )
        self._spark.sql(f"DROP TABLE line_run_{run_id}")
        return run_id

    def _read(self, run_id: str) -> DataFrame:
        table_name = f"line_run_{uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._state['buckets']} BUCKETS LOCATION {{location}}",
            location=f"{self._folder.path}/runs/{run_id}",
        )
        run_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run_df
