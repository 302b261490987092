"""Reading the service's tables from a folder of Parquet files.

The lake files (movies, users, ratings) arrive as all-text columns plus the
line's position ``line_no``; the request tables carry the arrival order
``_seq`` and the client send time ``sent_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAKE_TABLES = ("lake_movies", "lake_users", "lake_ratings")
REQUEST_TABLES = ("movie_requests", "user_requests", "rating_requests")

MOVIE_FIELDS = ("id", "title", "genre", "year")
USER_FIELDS = ("id", "name", "age", "country")
RATING_FIELDS = ("id", "user_id", "movie_id", "score")


#: Bytes of stored lake files for each partition that a shuffle starts with, and
#: Spark's setting for their number.
SHUFFLE_BYTES = 4 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: The most bytes of files that a task scans, and of shuffled rows that adaptive
#: execution joins for one. Sorting or grouping lines takes over ten times as
#: much memory as their compressed bytes.
TASK_BYTES = 16 << 20
TASK_LIMITS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")

# Stored schemas of the service's tables. Giving them to the reader skips the
# footer-inference job a schema-less Parquet read starts.
SCHEMAS = {
    "lake_movies": "id STRING, title STRING, genre STRING, year STRING, line_no BIGINT",
    "lake_users": "id STRING, name STRING, age STRING, country STRING, line_no BIGINT",
    "lake_ratings": "id STRING, user_id STRING, movie_id STRING, score STRING, comment STRING, line_no BIGINT",
    "movie_requests": "_seq BIGINT, sent_at TIMESTAMP, title STRING, genre STRING, year STRING, description STRING",
    "user_requests": "_seq BIGINT, sent_at TIMESTAMP, id STRING, name STRING, age STRING, country STRING",
    "rating_requests": "_seq BIGINT, sent_at TIMESTAMP, movie_id STRING, user_name STRING, score STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` stored as ``<folder>/<name>.parquet``.

    A table stored as one file (often a single row group, hence one scan
    task) is spread over the cores, so the per-line parsing that follows
    runs in parallel.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df, "_seq" if "_seq" in df.columns else "line_no")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute a scan of a single file over all cores, and over more
    partitions if the file is large.

    Hashing on the unique order key is deterministic on retry and, unlike a
    round-robin repartition, needs no local sort first. A table stored as
    several files is left as scanned.
    """
    cores, files = df.sparkSession.sparkContext.defaultParallelism, df.inputFiles()
    if len(files) < 2 and key in df.columns:
        return df.repartition(max(cores, -(-stored_bytes(df.sparkSession, files) // TASK_BYTES)), key)
    return df


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """The size of all files at or under ``paths``; missing ones have none."""
    jvm, conf, stored = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration(), 0
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        files = path.getFileSystem(conf)
        stored += files.getContentSummary(path).getLength() if files.exists(path) else 0
    return stored


def deal_shuffles(spark: SparkSession, paths: list[str]) -> None:
    """Let shuffles start with a partition for each SHUFFLE_BYTES of the files
    in ``paths``, and tasks take TASK_BYTES at most, so that a task's share
    doesn't grow with the lake. Adaptive execution joins small partitions; what
    the session has stays where it deals the rows more finely."""
    for limit in TASK_LIMITS:
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(limit)) > TASK_BYTES:
            spark.conf.set(limit, str(TASK_BYTES))
    wanted = -(-stored_bytes(spark, paths) // SHUFFLE_BYTES)
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


@dataclass(frozen=True)
class Lake:
    """The three raw lake datasets, all fields as text plus ``line_no``."""

    movies: DataFrame
    users: DataFrame
    ratings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, name: str = "lake") -> "Lake":
        """The lake stored as ``<name>_movies``, ``<name>_users`` and ``<name>_ratings``."""
        deal_shuffles(spark, [f"{folder.rstrip('/')}/{name}_{table}.parquet" for table in ("movies", "users", "ratings")])
        return cls(
            movies=read_table(spark, folder, f"{name}_movies"),
            users=read_table(spark, folder, f"{name}_users"),
            ratings=read_table(spark, folder, f"{name}_ratings"),
        )

    def table(self, name: str) -> DataFrame:
        return {"movies": self.movies, "users": self.users, "ratings": self.ratings}[name]
