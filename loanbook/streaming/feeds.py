"""Live figures over daily landing folders of status events and contacts.

Each job reads a landing folder of Parquet files as a file stream and keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any point (or
run with `trigger(availableNow=True)` as a daily batch) without loss or double
counting. Results are the same however files are grouped into micro-batches, so by
default each takes every file that has arrived (`max_files` caps it, e.g. to
work through a large backlog in steps).

* Daily counts (`stream_portfolio_health`, `stream_contact_kpis`) keep what they count
  in parts by day. A micro-batch adds to the days it touches and counts only those
  again, so a day is revised as late files arrive and older days are never read.
* `stream_watermarked_health` gives the same counts once per day, when the day can no
  longer change: Spark closes it as event time moves on, and rows later than that are lost.
* Alerts (`stream_dpd_alerts`) are a streaming minimum per loan and threshold in
  update mode; each emitted update is logged under its batch id and the alert table
  is the minimum per key, so an alert moves when an earlier event arrives in a
  later file and a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import canonical
from loanbook.schemas import DOMAINS
from loanbook.sources.versions import KeyedTable
from loanbook.streaming.sources import landed, run

DPD_THRESHOLDS = (30, 60, 90)
STATUSES = "day date, loan_id long, event_time timestamp_ntz, event_id long, dpd int, batch_date date"
HEALTH = "day date, loans long, delinquent long, clean long, clean_pct double"
CONTACT_FACTS = "day date, agent_id long, contact_id long, connected boolean, promised boolean"
AGENT_DAYS = "agent_id long, day date, attempts long, connected long, promised long, connect_rate double"


def _same_days_anew(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.join(new.select("day").distinct(), "day", "left_anti").unionByName(new)


def _day_status(events: DataFrame) -> DataFrame:
    """Last status of each loan per event day (latest event_time, then event_id;
    of the copies of one event, the earliest file's)."""
    first_copy = F.datediff(F.lit("1970-01-01"), F.col("batch_date"))
    last = F.max_by(F.struct("event_time", "event_id", "dpd"), F.struct("event_time", "event_id", first_copy))
    return (
        events.withColumn("day", F.to_date("event_time"))
        .groupBy("day", "loan_id")
        .agg(last.alias("s"), F.min("batch_date").alias("batch_date"))
        .select("day", "loan_id", "s.event_time", "s.event_id", "s.dpd", "batch_date")
    )


def _health_counts() -> list[Column]:
    delinquent, clean = F.count_if(F.col("dpd") > 0), F.count_if(F.col("dpd") == 0)
    return [F.count(F.lit(1)).alias("loans"), delinquent.alias("delinquent"), clean.alias("clean")]


def daily_health(day_status: DataFrame) -> DataFrame:
    """Loans reporting, delinquent and clean per day from each loan's last status."""
    out = day_status.groupBy("day").agg(*_health_counts())
    known = F.col("clean") + F.col("delinquent")
    return out.withColumn("clean_pct", F.when(known > 0, F.col("clean") / known))


def _health_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/daily", HEALTH, F.year("day"), "day", files=1)


def stream_portfolio_health(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files: int | None = None, available_now: bool = True
) -> None:
    """Maintain daily loan, delinquent and clean counts from the status stream."""
    statuses = KeyedTable(spark, f"{out_dir}/statuses", STATUSES, F.col("day"), "loan_id")
    daily = _health_table(spark, out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = statuses.merge(_day_status(batch), lambda stored, new: _day_status(stored.unionByName(new)), batch_id)
        daily.merge(daily_health(statuses.read(days)), _same_days_anew, batch_id)

    run(landed(spark, landing_dir, "status_feed", max_files).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir), available_now)


def read_portfolio_health(spark: SparkSession, out_dir: str) -> DataFrame:
    return _health_table(spark, out_dir).read()


def stream_watermarked_health(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    delay: str = "7 days",
    max_files: int | None = None,
    available_now: bool = True,
) -> None:
    """Append each day's loan, delinquent and clean counts once, `delay` after the day ended.

    Two aggregates follow one another in the stream: the last status of each loan and day,
    then the counts of the day. Their state holds only days that are still open."""
    events = landed(spark, landing_dir, "status_feed", max_files).withColumn("at", F.col("event_time").cast("timestamp"))
    first_copy = F.datediff(F.lit("1970-01-01"), F.col("batch_date"))
    last = (
        events.withWatermark("at", delay)
        .groupBy(F.window("at", "1 day").alias("span"), "loan_id")
        .agg(F.max_by("dpd", F.struct("event_time", "event_id", first_copy)).alias("dpd"))
    )
    counts = last.groupBy(F.window(F.window_time("span"), "1 day").alias("span")).agg(*_health_counts())
    days = counts.select(F.to_date("span.start").alias("day"), "loans", "delinquent", "clean")
    run(days.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir), available_now)


def _contact_facts(contacts: DataFrame) -> DataFrame:
    dom = DOMAINS["contacts"]
    return contacts.where(F.col("agent_id").isNotNull()).select(
        F.to_date("contact_ts").alias("day"),
        "agent_id",
        "contact_id",
        F.coalesce(canonical("outcome", dom["outcome"]) == "Connected", F.lit(False)).alias("connected"),
        F.coalesce(canonical("result", dom["result"]) == "PTP", F.lit(False)).alias("promised"),
    )


def daily_agent_kpis(facts: DataFrame) -> DataFrame:
    """Counts per agent and day over facts that hold each contact once."""
    out = facts.groupBy("agent_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("connected").alias("connected"),
        F.count_if("promised").alias("promised"),
    )
    return out.withColumn("connect_rate", F.col("connected") / F.col("attempts"))


def _agent_days(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/daily", AGENT_DAYS, F.year("day"), "agent_id")


def stream_contact_kpis(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files: int | None = None, available_now: bool = True
) -> None:
    """Maintain per-agent daily attempts, connects and promises from the contact stream."""
    facts = KeyedTable(spark, f"{out_dir}/facts", CONTACT_FACTS, F.col("day"), "contact_id")
    daily = _agent_days(spark, out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = facts.append_new(_contact_facts(batch).dropDuplicates(["day", "contact_id"]), "contact_id", batch_id)
        daily.merge(daily_agent_kpis(facts.read(days)), _same_days_anew, batch_id)

    run(landed(spark, landing_dir, "contacts", max_files).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir), available_now)


def read_contact_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    return _agent_days(spark, out_dir).read()


def stream_dpd_alerts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    thresholds=DPD_THRESHOLDS,
    max_files: int | None = None,
    available_now: bool = True,
) -> None:
    """Alert per loan and threshold on the first event (by event_time, then
    event_id) whose DPD reaches the threshold."""
    events = landed(spark, landing_dir, "status_feed", max_files).where(F.col("dpd").isNotNull())
    crossed = events.select(
        "loan_id",
        F.explode(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: F.col("dpd") >= t)).alias("threshold"),
        F.struct("event_time", "event_id", "dpd").alias("e"),
    )
    first = crossed.groupBy("loan_id", "threshold").agg(F.min("e").alias("e"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(f"{out_dir}/log")

    writer = first.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    run(writer, available_now)


def read_dpd_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/log")
    return log.groupBy("loan_id", "threshold").agg(F.min("e").alias("e")).select(
        "loan_id", F.col("threshold").cast("int"), "e.event_id", "e.event_time", "e.dpd"
    )
