"""Streaming jobs: tables that arrive as files, folded into results that stay current.

Each job reads its growing table as a file stream and everything else as static tables,
processes whatever has arrived in micro-batches, and stops when it has caught up.  Progress
lives in a checkpoint folder inside the run folder: calling a job again with the same
``out`` resumes after the last committed micro-batch, and a micro-batch that is replayed
finds its output already written (:class:`tessera.streaming.BatchFolders`), so no row is
lost or counted twice.  The returned DataFrame is the result after every arrived row.

Counting jobs keep their distinct sets in Structured Streaming state (RocksDB), keyed by
the counted pair, so a hot conference spreads over all state partitions.  No watermark is
set: rows arriving late or out of time order are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ingest as G
from tessera.operators.prefix import prefix_by_key
from tessera.operators.reports import spread
from tessera.plans._run import Run, tables
from tessera.plans.conferences import Stored, guard_conferences
from tessera.plans.ingest import judge_admissions, typed_admissions
from tessera.session import checkpoint_dir
from tessera.streaming import BatchFolders, run_until_caught_up, table_stream, use_rocksdb_state


SALTS = 16
COMPACT_EVERY = 10


def _complete_to_folders(run: Run, name: str, frame: DataFrame, transform=None) -> BatchFolders:
    """Run ``frame`` (an aggregation) in complete mode; each micro-batch writes the whole result."""
    folders = BatchFolders(run.spark, f"{run.dir}/{name}")

    def sink(df: DataFrame, batch_id: int) -> None:
        folders.write(transform(df) if transform else df, batch_id)

    writer = frame.writeStream.outputMode("complete").foreachBatch(sink)
    run_until_caught_up(writer, f"{run.dir}/checkpoint/{name}")
    return folders


def _with_session(admissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join arriving admissions to their sessions, spreading each session over ``SALTS`` partitions.

    Skewed joins are not split at run time in a stream, so every session is there once per salt, and
    an admission takes its salt from its participant.  Spark's size estimate does not count those copies,
    so without the hint it would send them all through the driver to every task.
    """
    salted = sessions.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
    salt = F.pmod(F.xxhash64("participant_id"), F.lit(SALTS)).cast("int")
    return admissions.withColumn("_salt", salt).join(salted, ["session_id", "_salt"]).drop("_salt")


def stream_distinct_participants(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct participants per conference, maintained while admissions arrive."""
    use_rocksdb_state(spark)
    t = tables(spark, root, "conference", "conf_session")
    run = Run(spark, "stream_distinct_participants", out)
    admissions = table_stream(spark, root, "admission", max_files_per_trigger)
    pairs = (
        _with_session(admissions.select("session_id", "participant_id"), t["conf_session"].select("session_id", "conference_id"))
        .select("conference_id", "participant_id")
        .dropDuplicates(["conference_id", "participant_id"])
    )
    counts = pairs.groupBy("conference_id").agg(F.count(F.lit(1)).alias("participants"))
    folders = _complete_to_folders(run, "counts", counts)
    schema = "conference_id bigint, participants bigint"
    latest = spark.read.parquet(folders.latest()) if folders.latest() else spark.createDataFrame([], schema)
    result = t["conference"].select("conference_id").join(latest, "conference_id", "left").select(
        "conference_id", F.coalesce(F.col("participants"), F.lit(0)).cast("bigint").alias("participants")
    )
    return run.result(fresh=True, df=result)


def stream_daily_attendance(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct participants and sessions per conference and day, maintained while admissions arrive.

    Each admission contributes two facts to one keyed distinct set, the participant and the
    session on that (conference, day); one deduplication then one count serve both measures.
    """
    use_rocksdb_state(spark)
    t = tables(spark, root, "conf_session")
    run = Run(spark, "stream_daily_attendance", out)
    admissions = table_stream(spark, root, "admission", max_files_per_trigger)
    sessions = t["conf_session"].select("session_id", "conference_id", F.col("session_date").alias("day"))
    facts = (
        _with_session(admissions.select("session_id", "participant_id"), sessions)
        .select(
            "conference_id",
            "day",
            F.explode(
                F.array(
                    F.struct(F.lit("p").alias("kind"), F.col("participant_id").alias("id")),
                    F.struct(F.lit("s").alias("kind"), F.col("session_id").alias("id")),
                )
            ).alias("f"),
        )
        .select("conference_id", "day", "f.kind", "f.id")
        .dropDuplicates(["conference_id", "day", "kind", "id"])
    )
    counts = facts.groupBy("conference_id", "day").agg(
        F.count(F.when(F.col("kind") == "p", 1)).cast("bigint").alias("participants"),
        F.count(F.when(F.col("kind") == "s", 1)).cast("bigint").alias("sessions"),
    )
    folders = _complete_to_folders(run, "counts", counts)
    schema = "conference_id bigint, day date, participants bigint, sessions bigint"
    latest = spark.read.parquet(folders.latest()) if folders.latest() else spark.createDataFrame([], schema)
    return run.result(fresh=True, df=latest.select("conference_id", "day", "participants", "sessions"))


def stream_talk_cost_rollup(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Conference costs kept current while talks arrive; each micro-batch writes a conference snapshot."""
    use_rocksdb_state(spark)
    t = tables(spark, root, "conference", "conf_session")
    run = Run(spark, "stream_talk_cost_rollup", out)
    talks = table_stream(spark, root, "talk", max_files_per_trigger)
    sums = (
        talks.select("session_id", F.coalesce(F.col("cost"), F.lit(0)).alias("cost"))
        .join(t["conf_session"].select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.sum("cost").cast("bigint").alias("talk_cost"))
    )
    conference = t["conference"]

    def snapshot(df: DataFrame) -> DataFrame:
        joined = conference.join(df, "conference_id", "left")
        return joined.withColumn("new_cost", (F.col("cost") + F.coalesce(F.col("talk_cost"), F.lit(0))).cast("bigint")).drop(
            "talk_cost"
        )

    folders = _complete_to_folders(run, "conference", sums, snapshot)
    latest = spark.read.parquet(folders.latest()) if folders.latest() else snapshot(
        spark.createDataFrame([], "conference_id bigint, talk_cost bigint")
    )
    return run.result(fresh=True, df=latest.select("conference_id", "cost", "new_cost"))


def stream_waiting_lists(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Seats and waiting lists of all sessions, kept current while admissions arrive.

    Every participant asks for one seat per session, at the earliest admission to it.  Seats go by that
    time (unknown ones last, then by participant), as many as the conference's main venue can hold, or
    to all if that is unknown; the others wait.  Each micro-batch writes the lists as they are then, and
    the requests for sessions or conferences that do not exist.
    """
    use_rocksdb_state(spark)
    t = tables(spark, root, "conf_session", "conference", "venue_capacity")
    run = Run(spark, "stream_waiting_lists", out)
    asked = table_stream(spark, root, "admission", max_files_per_trigger).groupBy("session_id", "participant_id").agg(F.min("admitted_at").alias("since"))
    seats = t["conference"].select("conference_id", "venue_id").join(t["venue_capacity"], "venue_id", "left")
    seats = t["conf_session"].select("session_id", "conference_id").join(seats, "conference_id").select("session_id", "capacity")
    lists, unknown = (BatchFolders(spark, f"{run.dir}/{name}") for name in ("lists", "quarantine"))

    def ranked(requests: DataFrame) -> DataFrame:
        queue = requests.join(seats, "session_id").withColumn("late", F.col("since").isNull()).withColumn("one", F.lit(1).cast("bigint"))
        queue = prefix_by_key(queue, "session_id", ["late", "since", "participant_id"], "one", "sum", "ahead")
        position = F.coalesce("ahead", F.lit(0)) + 1 - F.col("capacity")
        seated = F.coalesce(position <= 0, F.lit(True))
        return queue.select("session_id", "participant_id", seated.alias("seated"), F.when(~seated, position).cast("bigint").alias("waiting_position"))

    def sink(df: DataFrame, batch_id: int) -> None:
        requests = df.checkpoint()
        if not unknown.done(batch_id):
            unknown.write(requests.join(seats, "session_id", "left_anti").withColumn(G.RULE, F.lit("foreign_key")), batch_id)
        if not lists.done(batch_id):
            lists.write(ranked(requests), batch_id)

    checkpoint_dir(spark)
    run_until_caught_up(asked.writeStream.outputMode("complete").foreachBatch(sink), f"{run.dir}/checkpoint/lists")
    schema = "session_id bigint, participant_id bigint, seated boolean, waiting_position bigint"
    return run.result(fresh=True, df=spark.read.parquet(lists.latest()) if lists.latest() else spark.createDataFrame([], schema))


_ADMISSION_ORDER = ("admitted_at", "is_special", "is_keynote")
_ADMISSION = "session_id bigint, participant_id bigint, is_special string, is_keynote string, admitted_at timestamp_ntz"


def stream_admission_ingest(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Guarded admission ingest over admissions arriving as files.

    Per micro-batch: rows failing the row rules go to the quarantine; the valid rows compete
    with the current holders of their keys (read from the earlier batches' accepted changes),
    and the first in (admitted_at, flags) order holds the key.  A late row with an older time
    displaces the holder, which is quarantined then.  Each batch writes the changed holders
    as its snapshot delta; the accepted table is the last holder of every key.  Every
    ``COMPACT_EVERY`` batches the holders are written as one table, from which later batches go on.
    """
    t = tables(spark, root, "conf_session", "participant")
    run = Run(spark, "stream_admission_ingest", out)
    accepted, quarantine, compacted = (BatchFolders(spark, f"{run.dir}/{name}") for name in ("accepted", "quarantine", "compacted"))
    key = ["session_id", "participant_id"]
    checkpoint_dir(spark)

    def holders(before: int | None = None) -> DataFrame:
        """Rows that held their key after some earlier batch, the last holders among them."""
        base = compacted.finished(before)
        changes = accepted.read_all(_ADMISSION, before, after=base[-1][0] if base else -1)
        return changes.unionByName(spark.read.schema(_ADMISSION).parquet(base[-1][1])) if base else changes

    def sink(df: DataFrame, batch_id: int) -> None:
        if not (accepted.done(batch_id) and quarantine.done(batch_id)):
            valid, failed = G.split_by_rule(judge_admissions(df, t["conf_session"], t["participant"]).checkpoint())
            current = holders(batch_id).join(valid.select(key).distinct(), key, "left_semi")
            current = G.keep_first(current, key, _ADMISSION_ORDER)[0].checkpoint()
            # Of equal rows the stored one stays, so that only changed holders are written.
            rows = current.withColumn("_new", F.lit(False)).unionByName(valid.withColumn("_new", F.lit(True)))
            winners, losers = G.keep_first(spread(rows, valid.count(), *key), key, (*_ADMISSION_ORDER, "_new"))
            quarantine.write(failed.unionByName(losers.drop("_new").withColumn(G.RULE, F.lit("primary_key"))), batch_id)
            accepted.write(winners.filter("_new").drop("_new"), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1 and not compacted.done(batch_id):
            compacted.write(G.keep_first(holders(batch_id + 1), key, _ADMISSION_ORDER)[0], batch_id)

    writer = table_stream(spark, root, "admission", max_files_per_trigger).writeStream.foreachBatch(sink)
    run_until_caught_up(writer, f"{run.dir}/checkpoint/admission")
    # The rows of a single batch have one holder for each key already.
    final = holders() if len(accepted.finished()) == 1 else G.keep_first(holders(), key, _ADMISSION_ORDER)[0]
    return run.result(fresh=True, df=typed_admissions(final))


_CONFERENCE = (
    "conference_id bigint, sponsor string, description string, funder string, cost bigint, start_date date, end_date date, "
    "venue_id bigint, requested_at timestamp_ntz"
)
_DECISION = f"accepted boolean, rule string, linked boolean, {_CONFERENCE}"
_DECISION_COLUMNS = [column.split()[0] for column in _DECISION.split(", ")]
_CALENDAR = "conference_id bigint, venue_id bigint, start_date date, end_date date, month int"
_ID_RANGE = 100_000


def _months(df: DataFrame) -> DataFrame:
    """One row per row of ``df`` and month that its dates touch."""
    first, last = (F.year(c) * 12 + F.month(c) for c in ("start_date", "end_date"))
    return df.where("end_date >= start_date").withColumn("month", F.explode(F.sequence(first, last)))


def stream_conference_ingest(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Guarded conference ingest over requests arriving as files; returns the decisions.

    Requests arrive in the order of their files' modification times, and within a micro-batch in id
    order.  Each micro-batch writes its decisions once, and from them the accepted conferences, the
    quarantine and the hosting links.  What later ones need is kept so that they read no more of it as
    batches go by: the money spent per funder and the latest linked end per venue as whole small tables,
    bookings by month and ids by range, of which a batch reads only those that its requests touch.  A
    replayed micro-batch finds what is written and adds the rest.
    """
    t = tables(spark, root, "funder", "venue")
    run = Run(spark, "stream_conference_ingest", out)
    names = ("decisions", "conference", "quarantine", "hosting", "spent", "latest", "calendar", "ids")
    folders = {name: BatchFolders(spark, f"{run.dir}/{name}") for name in names}

    def newest(name: str, schema: str, batch_id: int) -> DataFrame:
        earlier = folders[name].finished(before=batch_id)
        return spark.read.schema(schema).parquet(earlier[-1][1]) if earlier else spark.createDataFrame([], schema)

    def touched(name: str, schema: str, column: str, wanted: DataFrame, batch_id: int) -> DataFrame:
        values = [row[0] for row in wanted.select(column).distinct().collect()]
        return folders[name].read_all(schema, before=batch_id).where(F.col(column).isin(values)).drop(column)

    def sink(df: DataFrame, batch_id: int) -> None:
        spent = newest("spent", "funder string, spent bigint", batch_id)
        latest = newest("latest", "venue_id bigint, latest_end date", batch_id)
        if not folders["decisions"].done(batch_id):
            id_range = F.floor(F.col("conference_id") / _ID_RANGE).alias("id_range")
            ids = touched("ids", "conference_id bigint, id_range bigint", "id_range", df.select(id_range), batch_id)
            bookings = touched("calendar", _CALENDAR, "month", _months(df), batch_id).distinct()
            decided = guard_conferences(df, t["funder"], t["venue"], Stored(ids, spent, bookings, latest))
            folders["decisions"].write(decided.select(*_DECISION_COLUMNS), batch_id)
        decided = spark.read.schema(_DECISION).parquet(folders["decisions"].done(batch_id))
        accepted = decided.where("accepted").drop("accepted", "rule", "linked")
        linked = decided.where("linked")
        costs = accepted.where("funder IS NOT NULL").select("funder", F.col("cost").alias("spent"))
        ends = linked.select("venue_id", F.col("end_date").alias("latest_end"))
        ranged = accepted.select("conference_id", F.floor(F.col("conference_id") / _ID_RANGE).alias("id_range"))
        outputs = {
            "conference": (accepted, ()),
            "quarantine": (decided.where("NOT accepted").drop("accepted", "linked"), ("rule",)),
            "hosting": (linked.select("conference_id", "venue_id"), ()),
            "spent": (spent.union(costs).groupBy("funder").agg(F.sum("spent").alias("spent")), ()),
            "latest": (latest.union(ends).groupBy("venue_id").agg(F.max("latest_end").alias("latest_end")), ()),
            "calendar": (_months(accepted).select("conference_id", "venue_id", "start_date", "end_date", "month"), ("month",)),
            "ids": (ranged, ("id_range",)),
        }
        for name, (rows, partitions) in outputs.items():
            if not folders[name].done(batch_id):
                folders[name].write(rows, batch_id, partitions)

    writer = table_stream(spark, root, "conference", max_files_per_trigger).writeStream.foreachBatch(sink)
    run_until_caught_up(writer, f"{run.dir}/checkpoint/conference")
    return run.result(fresh=True, df=folders["decisions"].read_all(_DECISION).select("conference_id", "accepted", "rule", "linked"))
