"""How many task attempts run at once on each worker host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.paths import log_path_ids
from lakeload.plans.task_logs import PATH_IDS_SQL, TS_SQL, with_times
from lakeload.sources.files import TableFolder


def peak_concurrency(spans: DataFrame) -> DataFrame:
    """The most spans of a host that overlap at one instant of each day.

    ``spans`` has ``host_name``, ``first_ts`` and ``last_ts``, both ends
    included. Starts and ends are summed up in the order of time, hour by hour:
    each hour begins with the spans that earlier hours left open, so no task
    needs all of a host's spans. Returns ``host_name``, ``day``, ``n_started``,
    ``peak`` and ``peak_at`` (its first instant) for days on which a span starts.
    """
    def events(at: Column | str, change: int) -> DataFrame:
        return spans.select("host_name", F.col(at).alias("at"), F.lit(change).alias("change"))

    days = spans.select("host_name", F.date_trunc("day", "first_ts").cast("timestamp_ntz").alias("at")).distinct()
    steps = (events("first_ts", 1).union(events("last_ts", -1)).union(days.withColumn("change", F.lit(0)))
             .groupBy("host_name", "at", F.signum("change").alias("sign")).agg(F.sum("change").alias("change"))
             .withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz")))
    by_host = Window.partitionBy("host_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (steps.groupBy("host_name", "hour").agg(F.sum("change").alias("change"))
             .select(F.col("host_name").alias("host"), F.col("hour").alias("hour_"),
                     F.coalesce(F.sum("change").over(by_host), F.lit(0)).alias("open")))
    # what ends at an instant still runs then, so that starts come first
    in_hour = Window.partitionBy("host_name", "hour").orderBy("at", F.desc("sign")).rowsBetween(Window.unboundedPreceding, 0)
    running = (steps.withColumn("sum", F.sum("change").over(in_hour))
               .join(hours, F.col("host_name").eqNullSafe(F.col("host")) & (F.col("hour") == F.col("hour_")))
               .where("sign >= 0").withColumn("running", F.col("open") + F.col("sum")))
    started = F.sum(F.when(F.col("sign") > 0, F.col("change")).otherwise(0))
    peak = F.min(F.struct((-F.col("running")).alias("less"), "at"))
    return (running.groupBy("host_name", F.to_date("at").alias("day"))
            .agg(started.alias("n_started"), peak.alias("peak"))
            .select("host_name", "day", "n_started", (-F.col("peak.less")).alias("peak"), F.col("peak.at").alias("peak_at")))


def host_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The peak of every host and day, an attempt lasting from its log's first to its last time."""
    lines = TableFolder(spark, tables_dir).read("task_log_lines").select("log_file", "timestamp")
    spans = (with_times(lines).groupBy("log_file").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
             .where(F.col("first_ts").isNotNull()))
    return peak_concurrency(spans.select(log_path_ids(F.col("log_file"))["host_name"].alias("host_name"), "first_ts", "last_ts"))


#: Counts the attempts that run at each start and at midnight.
HOST_PEAK_CONCURRENCY_SQL = f"""
WITH a AS (SELECT host_name, first_ts, last_ts FROM (SELECT *, {PATH_IDS_SQL} FROM (
             SELECT log_file, min(ts) AS first_ts, max(ts) AS last_ts
             FROM (SELECT log_file, {TS_SQL} AS ts FROM task_log_lines) GROUP BY log_file)) WHERE first_ts IS NOT NULL),
d AS (SELECT host_name, CAST(first_ts AS DATE) AS day, count(*) AS n_started FROM a GROUP BY ALL),
i AS (SELECT host_name, CAST(first_ts AS DATE) AS day, first_ts AS at FROM a
      UNION SELECT host_name, day, CAST(day AS TIMESTAMP) FROM d),
n AS (SELECT i.host_name, i.day, i.at, count(*) AS running FROM i JOIN a
      ON a.host_name IS NOT DISTINCT FROM i.host_name AND a.first_ts <= i.at AND i.at <= a.last_ts GROUP BY ALL)
SELECT d.host_name, d.day, d.n_started, n.running AS peak, n.at AS peak_at
FROM d JOIN n ON n.host_name IS NOT DISTINCT FROM d.host_name AND n.day = d.day
QUALIFY row_number() OVER (PARTITION BY d.host_name, d.day ORDER BY n.running DESC, n.at) = 1
"""
