"""Report clients who stay away too long, and their returns, from the sales tabs read as streams.

A micro-batch is merged into the stored sales versions, and the lapses of the clients it touched
are worked out again: those it names, and those whose rows it edits. What differs from the
reported lapses is appended to a log of events:

* ``lapsed``: a visit that nothing followed in time, reported once;
* ``returned``: the next visit after a reported lapse, again when an edit moves it;
* ``return_withdrawn`` and ``withdrawn``: later rows disproved the return or the lapse.

A lapse also falls due by time alone. A run with another ``as_of`` than the last one therefore
begins with the clients whose visits let that matter, so quiet clients are reported without new
rows. Events commit once for each micro-batch, so a replay after a failure reports nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.operators.merge import KIND, append_and_compact, read_latest
from libreta.plans import staging
from libreta.plans.clients import CLIENT_KEY, client_lapses
from libreta.plans.ledgers import SALES_SCHEMA
from libreta.plans.pipeline import live_ledger
from libreta.sources import lake
from libreta.sources.tabs import ART, MAKEUP, TATTOOS, TabSpec
from libreta.streaming.ledgers import SALES_KEY, SALES_STATE, read_tab_stream, sales_versions

EVENTS = "lapse_events"
CLOCK = "lapse_clock"
LAPSE_KEY = [*CLIENT_KEY, "last_visit"]
LAPSE_COLUMNS = [*LAPSE_KEY, "lapsed_on", "returned_on"]
LAPSE_SCHEMA = ("workbook string, client_name string, last_visit date, lapsed_on date, "
                "returned_on date, event string, reported_at string")


def _of_clients(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """The rows of the given clients; a missing name is a client too."""
    wanted = clients.select(*[F.col(c).alias(f"_{c}") for c in CLIENT_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CLIENT_KEY]
    return rows.join(wanted, same[0] & same[1], "left_semi")


def lapse_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event in the log, in the order of ``reported_at``."""
    versions = lake.committed_versions(spark, root, EVENTS)
    if not versions:
        return spark.createDataFrame([], LAPSE_SCHEMA)
    return spark.read.schema(LAPSE_SCHEMA).parquet(
        *[f"{lake.table_path(root, EVENTS)}/v={v}" for v in versions])


def reported_lapses(spark: SparkSession, root: str) -> DataFrame:
    """The lapses that stand: each one's last event, unless it was withdrawn."""
    last = read_latest(spark, root, EVENTS, LAPSE_KEY, order="reported_at")
    events = lapse_events(spark, root) if last is None else last
    return events.filter(F.col("event") != "withdrawn").select(*LAPSE_COLUMNS)


def changes(reported: DataFrame, found: DataFrame) -> DataFrame:
    """The events that turn the reported lapses into the ones found now."""
    both = (reported.withColumn("_now", F.lit(False))
            .unionByName(found.withColumn("_now", F.lit(True))))
    back = [F.max(F.when(F.col("_now") == now, F.col("returned_on"))) for now in (False, True)]
    met = both.groupBy(*LAPSE_KEY, "lapsed_on").agg(
        F.bool_or(~F.col("_now")).alias("_was"), F.bool_or("_now").alias("_is"),
        back[0].alias("_before"), back[1].alias("returned_on"))
    event = (F.when(~F.col("_is"), "withdrawn").when(~F.col("_was"), "lapsed")
             .when(F.col("_before").eqNullSafe(F.col("returned_on")), None)
             .when(F.col("returned_on").isNull(), "return_withdrawn").otherwise("returned"))
    return met.withColumn("event", event).filter("event IS NOT NULL").select(*LAPSE_COLUMNS, "event")


class LapseReporter:
    """``foreachBatch`` handler that appends a micro-batch's lapse events to the log."""

    def __init__(self, root: str, as_of: dt.date, inactive_days: int = 180):
        self.root, self.as_of, self.inactive_days = root, as_of, inactive_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self._last_epoch(spark) >= epoch_id:
            return
        rows = batch.select(*SALES_SCHEMA.fieldNames(), *staging.VERSION_COLUMNS).persist()
        old = read_latest(spark, self.root, SALES_STATE, SALES_KEY, before_epoch=epoch_id)
        state = append_and_compact(rows, self.root, SALES_STATE, SALES_KEY, {"epoch": epoch_id})
        touched = rows.select(*CLIENT_KEY)
        if old is not None:
            edited = old.join(rows.select(*SALES_KEY).distinct(), SALES_KEY, "left_semi")
            touched = touched.unionByName(edited.select(*CLIENT_KEY))
        self._report(state, touched, epoch_id)
        rows.unpersist()

    def _last_epoch(self, spark: SparkSession) -> int:
        record = lake.latest_commit(spark, self.root, EVENTS)
        return int(record["epoch"]) if record else -1

    def _report(self, state: DataFrame, clients: DataFrame, epoch_id: int) -> None:
        sales = live_ledger(state, SALES_SCHEMA, "price_clp", strict=False)
        found = client_lapses(_of_clients(sales, clients), self.as_of, self.inactive_days)
        known = _of_clients(reported_lapses(state.sparkSession, self.root), clients)
        version = lake.new_version()
        lake.write_version(changes(known, found).withColumn("reported_at", F.lit(version)), self.root,
                           EVENTS, version=version, extra={"epoch": epoch_id, KIND: "delta"})

    def move_clock(self, spark: SparkSession) -> None:
        """Report what falls due, or no longer does, because ``as_of`` differs from the last run's."""
        setting = {"as_of": self.as_of.isoformat(), "inactive_days": str(self.inactive_days)}
        last = lake.latest_commit(spark, self.root, CLOCK, tuple(setting))
        if last and {k: last[k] for k in setting} == setting:
            return
        state = read_latest(spark, self.root, SALES_STATE, SALES_KEY)
        if last and state is not None:
            clients = state
            if last["inactive_days"] == setting["inactive_days"]:
                low, high = sorted((dt.date.fromisoformat(last["as_of"]), self.as_of))
                clients = state.filter(F.col("transaction_date").between(
                    F.date_sub(F.lit(low), self.inactive_days + 1), F.lit(high)))
            self._report(state, clients.select(*CLIENT_KEY), self._last_epoch(spark))
        lake.append_commit(spark, self.root, CLOCK, lake.new_version(), setting)


def run_lapses(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str, checkpoint: str,
               as_of: str | dt.date, inactive_days: int = 180,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Report lapses up to ``as_of`` from every file available now; return those that stand.

    ``sources`` maps tab names to (folder, file name pattern). A rerun with the same ``root`` and
    ``checkpoint`` continues after the files it has processed.
    """
    def tab(spec: TabSpec) -> DataFrame:
        folder, pattern = sources[spec.tab]
        return read_tab_stream(spark, folder, spec, pattern, max_files_per_trigger)

    reporter = LapseReporter(root, dt.date.fromisoformat(str(as_of)), inactive_days)
    reporter.move_clock(spark)
    query = (sales_versions(tab(TATTOOS), tab(ART), tab(MAKEUP)).writeStream.foreachBatch(reporter)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return reported_lapses(spark, root)
