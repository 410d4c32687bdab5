"""Continuous ingestion of the fact streams and the tables kept current from them.

Views, orders and order lines land as Parquet files, one folder per upload,
under ``<landing>/<table>/``.  One Structured Streaming query reads the three
folders as file streams, unions them into one envelope and hands each
micro-batch to ``foreachBatch``, which

1. stores the batch's new rows (rows already stored are dropped) in
   ``store/<table>``, partitioned by ``event_date`` and ``batch_id``;
2. recomputes the daily KPI rows of every day the batch touched and fills the
   days between the first and last event date that have no data;
3. evaluates the alert floors of every day that has closed (a row loaded
   more than ``grace`` days after it arrived) and logs each alert once;
4. stores the weekly report of every Monday-to-Sunday week that has closed,
   computed only from rows loaded by its Sunday, and logs it once;
5. stores the batch's most viewed products of each day, which together answer
   for any range of days.

Steps 2 to 5 each keep one output current and can be left out.  Copies of a row
share its load date, so only earlier batches with the same load dates are
searched for them.  Lines find their order's date in an index kept by ranges of
order ids.  So the work of a batch doesn't grow with the rows stored before it.

No streaming state is held: watermarks do not accept zone-less timestamps
and streams cannot count distinct values exactly.  Instead every write of a
batch is keyed by its batch id (dynamic partition overwrite) or by a natural
key (the logs), so a batch replayed after a failure produces the same tables,
and the checkpoint lets a stopped query resume where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import EPOCH
from shoplens.operators import alerts as a
from shoplens.operators import metrics as m
from shoplens.operators import sketches
from shoplens.operators.spreading import ROWS_PER_TASK
from shoplens.plans.alerting import append_alerts, append_digests
from shoplens.plans.reporting import append_report_log, store_reports
from shoplens.sources.sinks import read_parquet_or_empty, write_partitioned
from shoplens.sources.store import FACT_TABLES, SCHEMAS, Store

ENVELOPE = (
    "table_name STRING, id BIGINT, customer_id BIGINT, product_id BIGINT, order_id BIGINT, "
    "quantity INT, price_at_purchase DECIMAL(10,2), ts TIMESTAMP_NTZ, load_date DATE"
)
TIMESTAMPS = {"product_views": "view_timestamp", "shop_orders": "order_timestamp"}
PROGRESS = "batch_id BIGINT, min_load_date DATE, max_load_date DATE, first_date DATE, last_date DATE"
KPIS = "date DATE, dau BIGINT, views BIGINT, orders BIGINT, conversion_rate DOUBLE, revenue DECIMAL(38,2), month DATE"
#: What a stream can keep current beside the stored facts.
OUTPUTS = ("kpis", "alerts", "reports", "products")
DAYS = "date DATE, batch_id BIGINT"
WEEKS = "start_date DATE, end_date DATE, batch_id BIGINT"
VIEWED = "date DATE, product_id BIGINT, views BIGINT, batch_id BIGINT"
ORDER_DATES = "order_id BIGINT, event_date DATE"
#: Orders of this many successive ids share a folder of the index of order dates.
ORDERS_PER_FOLDER = 1 << 20


def _order_folder(order_id: Column) -> Column:
    return F.floor(order_id / ORDERS_PER_FOLDER)


def _envelope(df: DataFrame, table: str) -> DataFrame:
    present = set(df.columns)
    out = []
    for spec in ENVELOPE.split(", "):
        name, kind = spec.split(" ", 1)
        if name == "table_name":
            out.append(F.lit(table).alias(name))
        elif name == "ts":
            ts = TIMESTAMPS.get(table)
            out.append((F.col(ts) if ts else F.lit(None)).cast(kind).alias(name))
        elif name in present:
            out.append(F.col(name).cast(kind).alias(name))
        else:
            out.append(F.lit(None).cast(kind).alias(name))
    return df.select(*out)


def _from_envelope(df: DataFrame, table: str) -> DataFrame:
    """Back to a fact table's own columns."""
    names = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    ts = TIMESTAMPS.get(table)
    return df.select(*[F.col("ts").alias(n) if n == ts else F.col(n) for n in names])


class StreamStore:
    """The folders one streaming pipeline writes below ``target``."""

    def __init__(self, spark: SparkSession, target: str, products: DataFrame, customers: DataFrame,
                 grace: int = 0, epoch: dt.date = EPOCH, now: dt.datetime | None = None,
                 outputs: tuple[str, ...] = OUTPUTS):
        self.spark = spark
        self.target = target.rstrip("/")
        self.products = products
        self.customers = customers
        self.grace = grace
        self.epoch = epoch
        self.now = now or dt.datetime.now()
        self.outputs = outputs
        self._reads: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    # ------------------------------------------------------------------ stored facts

    def _read(self, name: str, schema: str) -> DataFrame:
        if name not in self._reads:
            self._reads[name] = read_parquet_or_empty(self.spark, self.path(name), schema)
        return self._reads[name]

    def stored(self, table: str) -> DataFrame:
        """Stored rows of a fact table with ``event_date`` and ``batch_id``."""
        return self._read(f"store/{table}", SCHEMAS[table] + ", event_date DATE, batch_id BIGINT")

    def progress(self) -> DataFrame:
        """The load dates and event dates of every batch."""
        return self._read("progress", PROGRESS)

    def undated_items(self, before: int | None = None) -> DataFrame:
        """Lines whose order has no known date yet; every batch stores all that are left after it."""
        batches = self.progress() if before is None else self.progress().where(F.col("batch_id") < before)
        last = batches.agg(F.max("batch_id")).first()[0]
        waiting = self._read("store/order_items_undated", SCHEMAS["order_items"] + ", batch_id BIGINT")
        return waiting.where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def _facts(self, frames: dict[str, DataFrame]) -> Store:
        cols = {t: [c.split()[0] for c in SCHEMAS[t].split(", ")] for t in FACT_TABLES}
        return Store(
            self.spark,
            dict(
                {t: frames[t].select(*cols[t]) for t in FACT_TABLES},
                products=self.products,
                customers=self.customers,
            ),
        )

    def store_for(self, dates: list[dt.date]) -> Store:
        """The stored facts of the given event dates only (partition pruning)."""
        keep = F.col("event_date").isin(dates)
        return self._facts({t: self.stored(t).where(keep) for t in FACT_TABLES})

    def _write(self, df: DataFrame, name: str, *partitions: str, rebalance: bool = True) -> None:
        write_partitioned(df, self.path(name), partitions, rebalance=rebalance)
        # A table's file listing is read once and reused until the table changes.
        self._reads.pop(name, None)

    # ------------------------------------------------------------------ one micro-batch

    def _stage(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Materialise an intermediate result of one batch and read it back."""
        path = self.path(f"work/{name}/batch_id={batch_id}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._stage(batch, "batch", batch_id)
        touched = self._ingest(batch, batch_id)
        if "products" in self.outputs:
            new_views = self.stored("product_views").where(F.col("batch_id") == batch_id)
            viewed = sketches.viewed_products(new_views.select(F.col("event_date").alias("date"), "product_id"))
            self._write(viewed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "viewed_products", "batch_id")
        seen = self.progress().agg(
            F.max("max_load_date").alias("max_load"), F.min("first_date").alias("first"), F.max("last_date").alias("last")
        ).first()
        if seen["first"] is None:
            return
        calendar = [seen["first"] + dt.timedelta(days=k) for k in range((seen["last"] - seen["first"]).days + 1)]
        if "kpis" in self.outputs:
            self._refresh_kpis(touched, calendar, batch_id)
        if "alerts" in self.outputs:
            self._alert(calendar, seen["max_load"], batch_id)
        if "reports" in self.outputs:
            self._report(seen["max_load"], batch_id)

    def _ingest(self, batch: DataFrame, batch_id: int) -> set[dt.date]:
        """Store the batch's new rows by event date; return the days they touch."""
        bid = F.lit(batch_id).cast("bigint")
        incoming = {t: _from_envelope(batch.where(F.col("table_name") == t), t) for t in FACT_TABLES}
        days = batch.groupBy("table_name", F.to_date("ts").alias("day")).agg(
            F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load"), F.count("*").alias("n")
        )
        span = days.agg(
            F.min("first_load").alias("min_load_date"), F.max("last_load").alias("max_load_date"),
            F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.collect_set("day").alias("days"),
            F.max(F.when(F.col("table_name") != "order_items", F.col("n"))).alias("largest"),
        ).first()
        loads = F.lit(span["min_load_date"]), F.lit(span["max_load_date"])
        same_loads = (F.col("batch_id") < batch_id) & (F.col("max_load_date") >= loads[0]) & (F.col("min_load_date") <= loads[1])
        rivals = [r["batch_id"] for r in self.progress().where(same_loads).select("batch_id").collect()]

        def earlier(table: str) -> DataFrame:
            return self.stored(table).where(F.col("batch_id").isin(rivals) & F.col("load_date").between(*loads)).select("id")

        # Copies share their day and id, so they meet in the task that writes this part of the day.
        part = F.pmod("id", F.lit(-(-(span["largest"] or 1) // ROWS_PER_TASK)))
        for table in ("product_views", "shop_orders"):
            dated = incoming[table].join(earlier(table), "id", "left_anti").withColumn("event_date", F.to_date(TIMESTAMPS[table]))
            dated = dated.withColumn("part", part).repartition("event_date", "part").dropDuplicates().drop("part")
            self._write(dated.withColumn("batch_id", bid), f"store/{table}", "event_date", "batch_id", rebalance=False)

            if table == "shop_orders":
                self._index_orders(dated, bid)

        # Lines take their order's date, or wait for it.
        waiting = self.undated_items(before=batch_id)
        new_items = incoming["order_items"].dropDuplicates().join(earlier("order_items").union(waiting.select("id")), "id", "left_anti")
        lines = self._stage(new_items.unionByName(waiting), "lines", batch_id)
        order_dates = self.order_dates(lines).dropDuplicates(["order_id"])
        dated = self._stage(lines.join(order_dates, "order_id", "left").withColumn("batch_id", bid), "dated", batch_id)
        columns = [c.split()[0] for c in SCHEMAS["order_items"].split(", ")]
        resolved = dated.where(F.col("event_date").isNotNull())
        self._write(resolved.select(*columns, "event_date", "batch_id"), "store/order_items", "event_date", "batch_id")
        self._write(dated.where(F.col("event_date").isNull()).select(*columns, "batch_id"), "store/order_items_undated", "batch_id")

        # Copies never widen the range, so the batch's own dates give the span.
        row = (batch_id, *span[:4])
        self._write(self.spark.createDataFrame([row], PROGRESS), "progress", "batch_id")
        return {*span["days"], *(r["event_date"] for r in resolved.select("event_date").distinct().collect())}

    def _index_orders(self, orders: DataFrame, batch_id: Column) -> None:
        """Add the batch's dated orders to the index, an id and a date each, in folders by range of ids."""
        dates = orders.where(F.col("event_date").isNotNull()).select(
            F.col("id").alias("order_id"), "event_date", _order_folder(F.col("id")).alias("orders"), batch_id.alias("batch_id")
        )
        write_partitioned(dates, self.path("order_dates"), ("orders", "batch_id"))

    def order_dates(self, lines: DataFrame) -> DataFrame:
        """``(order_id, event_date)`` from the index folders that hold the orders of ``lines``.

        Successive orders arrive within a few batches, so a folder stays small and
        new lines need few of them, however many orders are stored.
        """
        folders = lines.select(_order_folder(F.col("order_id")).alias("orders")).distinct().where("orders is not null").collect()
        wanted = ",".join(str(r["orders"]) for r in folders)
        return read_parquet_or_empty(self.spark, f"{self.path('order_dates')}/orders={{{wanted}}}/*", ORDER_DATES)

    def _refresh_kpis(self, touched: set[dt.date], calendar: list[dt.date], batch_id: int) -> None:
        """Recompute the KPI rows of touched days and of days without a row; their months keep all other rows."""
        known = self._read("kpis", KPIS)
        refresh = sorted(touched | set(calendar) - {r["date"] for r in known.select("date").collect()})
        if not refresh:
            return
        days = self.spark.createDataFrame([(day,) for day in refresh], "date DATE")
        fresh = m.kpis_for_days(days, m.daily_facts(self.store_for(refresh), stored_once=True)).withColumn("month", F.trunc("date", "month"))
        months = list({day.replace(day=1) for day in refresh})
        others = known.where(F.col("month").isin(months) & ~F.col("date").isin(refresh))
        self._write(self._stage(fresh.unionByName(others), "kpis", batch_id), "kpis", "month")

    def _alert(self, calendar: list[dt.date], max_load: dt.date, batch_id: int) -> None:
        """Log the alerts of days that have closed: a row was loaded after the day plus ``grace``.

        Only earlier batches' records count as done, so a replayed batch
        evaluates and records exactly what its first attempt did.
        """
        done = self._read("alerted_days", DAYS).where(F.col("batch_id") < batch_id)
        done_days = {r["date"] for r in done.select("date").collect()}
        closed_days = [
            day for day in calendar if day + dt.timedelta(days=self.grace) < max_load and day not in done_days
        ]
        if closed_days:
            closed = self.spark.createDataFrame([(day, batch_id) for day in closed_days], DAYS)
            kpis = m.kpis_for_days(closed.select("date"), m.daily_facts(self.store_for(closed_days), grace=self.grace, stored_once=True))
            fired = self._stage(a.evaluate_alerts(kpis), "alerts", batch_id)
            append_alerts(self.spark, fired, self.path("alert_logs"), self.now)
            append_digests(self.spark, self.path("alert_logs"), self.path("digests"))
            self._write(closed, "alerted_days", "batch_id")

    def _report(self, max_load: dt.date, batch_id: int) -> None:
        """Store and log the reports of weeks whose Sunday is before the newest load date."""
        first_sunday = self.epoch + dt.timedelta(days=6)
        sundays = [first_sunday + dt.timedelta(days=7 * k) for k in range(max(0, (max_load - first_sunday).days + 6) // 7)]
        done = self._read("reported_weeks", WEEKS).where(F.col("batch_id") < batch_id)
        done_weeks = {r["end_date"] for r in done.select("end_date").collect()}
        ends = [e for e in sundays if e < max_load and e not in done_weeks]
        if ends:
            weeks = self.spark.createDataFrame([(e - dt.timedelta(days=6), e, batch_id) for e in ends], WEEKS)
            span = sorted({e - dt.timedelta(days=k) for e in ends for k in range(14)})
            store = self.store_for(span)
            periods = weeks.select("start_date", "end_date")
            store_reports(self.spark, store, periods, self.path("reports"), as_of_end=True)
            empty_log = store.replace(report_logs=store.empty("report_logs"))
            append_report_log(self.spark, empty_log, periods, self.path("report_logs"), self.path("reports"), self.now)
            self._write(weeks, "reported_weeks", "batch_id")


def fact_streams(spark: SparkSession, landing: str) -> DataFrame:
    """The three landing folders as one streaming DataFrame of envelopes."""
    parts = [
        _envelope(spark.readStream.schema(SCHEMAS[t]).parquet(f"{landing.rstrip('/')}/{t}/*"), t)
        for t in FACT_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run(
    spark: SparkSession,
    landing: str,
    target: str,
    products: DataFrame,
    customers: DataFrame,
    checkpoint: str | None = None,
    grace: int = 0,
    now: dt.datetime | None = None,
    outputs: tuple[str, ...] = OUTPUTS,
) -> None:
    """Process every file landed so far, then stop (``availableNow``).

    ``outputs`` names the tables to keep current beside the stored facts.

    Calling it again later resumes from ``checkpoint`` and processes only the
    files landed since; a query killed part-way replays its last batch.
    """
    sink = StreamStore(spark, target, products, customers, grace=grace, now=now, outputs=outputs)
    query = (
        fact_streams(spark, landing)
        .writeStream.foreachBatch(sink.process)
        .option("checkpointLocation", checkpoint or f"{target.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_kpis_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/kpis").select(
        "date", "dau", "views", "orders", "conversion_rate", "revenue"
    )


def top_products_table(spark: SparkSession, target: str, ranges: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each range (``start_date``, ``end_date``), by default of each month with views.

    Only the summaries that the stream keeps are read.  No count lacks more than 0.1 % of the range's views.
    """
    viewed = read_parquet_or_empty(spark, f"{target.rstrip('/')}/viewed_products", VIEWED)
    if ranges is None:
        ranges = viewed.select(F.trunc("date", "month").alias("start_date"), F.last_day("date").alias("end_date"))
    return sketches.top_products(viewed, ranges, k)


def alert_log_table(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{target.rstrip('/')}/alert_logs", SCHEMAS["alert_logs"])


def fired_alerts_table(spark: SparkSession, target: str) -> DataFrame:
    """Every logged alert, with its value and floor as they were computed; the log itself keeps six decimals."""
    computed = read_parquet_or_empty(
        spark, f"{target.rstrip('/')}/work/alerts", "alert_date DATE, alert_type STRING, value DOUBLE, threshold DOUBLE"
    )
    logged = alert_log_table(spark, target).select("alert_date", "alert_type", "alert_message")
    rows = logged.join(computed, ["alert_date", "alert_type"], "left")
    return rows.select("alert_date", "alert_type", "value", "threshold", "alert_message")


def weekly_reports_table(spark: SparkSession, target: str) -> DataFrame:
    from shoplens.plans.reporting import SUMMARY_COLUMNS

    return spark.read.parquet(f"{target.rstrip('/')}/reports/summary").select(*SUMMARY_COLUMNS)


def store_summary(spark: SparkSession, target: str) -> DataFrame:
    """Stored rows per fact table and event date (lines not yet dated count under NULL)."""
    sink = StreamStore(spark, target, spark.createDataFrame([], SCHEMAS["products"]),
                       spark.createDataFrame([], SCHEMAS["customers"]))
    parts = [
        sink.stored(t).groupBy("event_date").agg(F.count("*").alias("rows")).select(
            F.lit(t).alias("table_name"), "event_date", "rows"
        )
        for t in ("product_views", "shop_orders", "order_items")
    ]
    undated = sink.undated_items().agg(F.count("*").alias("rows")).where(F.col("rows") > 0).select(
        F.lit("order_items").alias("table_name"), F.lit(None).cast("date").alias("event_date"), "rows"
    )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(undated)
    return out.groupBy("table_name", "event_date").agg(F.sum("rows").cast("bigint").alias("rows"))


def load_freshness(spark: SparkSession, target: str) -> DataFrame:
    """Per load batch: its rows, how many are late, and which earlier days they reopened.

    The greatest ``max_days_back`` is how long a window for late rows must be to
    miss none.  Lines have their order's day; rows without a day are never late.
    """
    sink = StreamStore(spark, target, spark.createDataFrame([], SCHEMAS["products"]),
                       spark.createDataFrame([], SCHEMAS["customers"]))
    rows = sink.undated_items().select("load_date", F.lit(None).cast("date").alias("event_date"))
    for table in FACT_TABLES:
        rows = rows.union(sink.stored(table).select("load_date", "event_date"))
    days = rows.groupBy("load_date", "event_date").agg(F.count("*").alias("n"))
    late = F.col("event_date") < F.col("load_date")
    oldest = F.min(F.when(late, F.col("event_date")))
    return days.groupBy("load_date").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.count(F.when(late, 1)).alias("reopened_days"),
        oldest.alias("oldest_day"),
        F.coalesce(F.date_diff("load_date", oldest), F.lit(0)).alias("max_days_back"),
    )
