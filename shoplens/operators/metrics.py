"""Core shop metrics: activity, order lines, daily KPIs and weekly figures.

Conventions shared by every operator here:

* A fact row's day is the date of its own timestamp, whatever its load batch;
  rows with a NULL timestamp count nowhere.
* Rows sharing an id are copies of one row and count once.
* Money stays decimal: a line amount is ``price * quantity`` as
  ``decimal(21,2)`` and sums are returned as ``decimal(38,2)``.
* Every operator takes an optional *cutoff* so that the same code answers
  "as finally known" and "as known on some day": a row only counts when its
  ``load_date`` is on or before the cutoff.  ``grace`` makes the cutoff the
  row's own event day plus ``grace`` days; ``as_of_end`` makes it the last day
  of the report period.  A line counts only when its order counts as well.

Days and periods are DataFrames, so a backfill over the whole history is a
single job.  Only the first and the last requested date reach the driver: as
constants they become filters of the scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import day_sequence, spine
from shoplens.functions.text import change_label
from shoplens.operators.spreading import spread
from shoplens.sources.store import Store

MONEY = "decimal(38,2)"


def _load_ok(load: Column, event: Column, grace: int | None) -> Column:
    return F.lit(True) if grace is None else load <= F.date_add(event, grace)


def within(store: Store, span: DataFrame) -> Store:
    """``store`` with only the facts of the days from ``first`` to ``last``, a row that ``span`` holds.

    Scans then skip all other days: by the statistics of the timestamps, and by
    folder where a loaded store keeps its facts by ``event_date``.
    """
    first, last = span.select("first", "last").first()
    nothing = F.lit(False)
    kept = {}
    for table, column in (("product_views", "view_timestamp"), ("shop_orders", "order_timestamp"), ("order_items", None)):
        rows = store[table]
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date").between(F.lit(first), F.lit(last)) if first else nothing)
        if column:
            begin, end = (F.lit(str(day)).cast("date") for day in (first, last))
            inside = (F.col(column) >= begin.cast("timestamp_ntz")) & (F.col(column) < F.date_add(end, 1).cast("timestamp_ntz"))
            rows = rows.where(inside if first else nothing)
        kept[table] = rows
    return store.replace(**kept)


def _within_periods(store: Store, periods: DataFrame, back: int = 0) -> Store:
    return within(store, periods.agg(F.date_sub(F.min("start_date"), back).alias("first"), F.max("end_date").alias("last")))


# --------------------------------------------------------------------------- events


def view_events(store: Store) -> DataFrame:
    """Views with a timestamp, as ``(id, customer_id, product_id, date, load_date)``."""
    v = store["product_views"]
    return v.where(v.view_timestamp.isNotNull()).select(
        "id", "customer_id", "product_id", F.to_date("view_timestamp").alias("date"), "load_date"
    )


def order_events(store: Store) -> DataFrame:
    """Orders with a timestamp, as ``(id, customer_id, date, load_date)``."""
    o = store["shop_orders"]
    return o.where(o.order_timestamp.isNotNull()).select(
        "id", "customer_id", F.to_date("order_timestamp").alias("date"), "load_date"
    )


def activity_loads(store: Store) -> DataFrame:
    """``(customer_id, activity_date, first_load)``: one row per customer and day
    with a view or an order, and the earliest load batch that showed it.

    A NULL customer is kept as one value.  The earliest load date lets callers
    ask whether the customer was known to be active on that day as of a cutoff.
    """
    pairs = view_events(store).select("customer_id", "date", "load_date").unionByName(
        order_events(store).select("customer_id", "date", "load_date")
    )
    return pairs.groupBy("customer_id", F.col("date").alias("activity_date")).agg(
        F.min("load_date").alias("first_load")
    )


def activity_events(store: Store) -> DataFrame:
    """``(customer_id, activity_date)`` of every view and order, repeats included."""
    return view_events(store).select("customer_id", F.col("date").alias("activity_date")).unionByName(
        order_events(store).select("customer_id", F.col("date").alias("activity_date"))
    )


def all_activity(store: Store) -> DataFrame:
    """Distinct ``(customer_id, activity_date)`` over views and orders.

    One row per customer and day however many events produced it; anonymous
    activity gives one row with a NULL customer per day.  The union is
    de-duplicated with a partial (map-side) aggregation, so a customer active
    all day long costs one row per task before the shuffle.
    """
    return activity_events(store).distinct()


def latest_activity_date(store: Store) -> DataFrame:
    """One row: ``latest_date``, the newest day with any view or order (NULL if none)."""
    v = store["product_views"].select(F.max("view_timestamp").alias("ts"))
    o = store["shop_orders"].select(F.max("order_timestamp").alias("ts"))
    return v.unionByName(o).agg(F.to_date(F.max("ts")).alias("latest_date"))


# --------------------------------------------------------------------------- order lines


def order_line_facts(store: Store, price: str = "catalog") -> DataFrame:
    """Order lines joined to their order and product, with ``available_date``,
    the later of the line's and the order's load dates.

    Orders are de-duplicated on their id before the join, and items on
    ``(order_id, id)`` after it: copies of an item share its order id, so the
    join's own partitioning serves, and items of orders outside the wanted days
    are gone by then.  ``products`` (a small dimension) is joined by broadcast
    when the planner finds it under the broadcast threshold.
    """
    if price not in ("catalog", "purchase"):
        raise ValueError("price must be 'catalog' or 'purchase'")
    orders = (
        store["shop_orders"]
        .select(
            F.col("id").alias("order_id"),
            "customer_id",
            F.to_date("order_timestamp").alias("order_date"),
            F.col("load_date").alias("order_load_date"),
        )
        .dropDuplicates(["order_id"])
    )
    items = (
        store["order_items"]
        .select(
            F.col("id").alias("item_id"),
            "order_id",
            "product_id",
            "quantity",
            "price_at_purchase",
            F.col("load_date").alias("item_load_date"),
        )
        .where(F.col("order_id").isNotNull())
    )
    products = store["products"].select(
        F.col("id").alias("product_id"), "category_id", "brand_id", F.col("price").alias("catalog_price")
    )
    unit = F.col("catalog_price") if price == "catalog" else F.col("price_at_purchase")
    return (
        items.join(orders, "order_id")
        .dropDuplicates(["order_id", "item_id"])
        .join(products, "product_id")
        .select(
            "item_id",
            "order_id",
            "customer_id",
            "order_date",
            "product_id",
            "category_id",
            "brand_id",
            "quantity",
            unit.alias("unit_price"),
            (unit * F.col("quantity")).alias("amount"),
            "catalog_price",
            "price_at_purchase",
            F.greatest("item_load_date", "order_load_date").alias("available_date"),
        )
    )


def order_lines(store: Store, price: str = "catalog") -> DataFrame:
    """One row per order line whose order and product exist: the order's
    customer and date, the product's category and brand, the unit price
    (catalogue or paid) and the line amount."""
    return order_line_facts(store, price).select(
        "item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "category_id",
        "brand_id",
        "quantity",
        "unit_price",
        "amount",
    )


# --------------------------------------------------------------------------- daily KPIs


def count_by_day(events: DataFrame, name: str) -> DataFrame:
    """``(date, name)``: distinct event ids of each day."""
    return events.groupBy("date").agg(F.count_distinct("id").alias(name))


def revenue_by_day(lines: DataFrame) -> DataFrame:
    """``(date, revenue)`` of order lines."""
    return lines.groupBy(F.col("order_date").alias("date")).agg(F.sum("amount").alias("revenue"))


def daily_facts(store: Store, grace: int | None = None, stored_once: bool = False) -> DataFrame:
    """``(date, dau, views, orders, revenue)`` for every day with data.

    Views and orders are first reduced to one row per day and customer (with
    their distinct event counts), so the only full-size shuffle is the one that
    de-duplicates event ids; the daily active users are then counted from those
    small per-customer rows.  With ``grace`` set, a row counts only when its
    load batch came at most ``grace`` days after its event day.  A store that
    holds no copies says so with ``stored_once``: events are then counted where
    they are read, and only the sums are shuffled.
    """
    views = view_events(store)
    orders = order_events(store)
    lines = order_line_facts(store).where(F.col("order_date").isNotNull())
    if grace is not None:
        views = views.where(_load_ok(F.col("load_date"), F.col("date"), grace))
        orders = orders.where(_load_ok(F.col("load_date"), F.col("date"), grace))
        lines = lines.where(_load_ok(F.col("available_date"), F.col("order_date"), grace))
    if stored_once:
        events = views.select("date", "customer_id", F.col("id").alias("view")).unionByName(
            orders.select("date", "customer_id", F.col("id").alias("order")), allowMissingColumns=True
        )
        per_customer = events.groupBy("date", "customer_id").agg(F.count("view").alias("views"), F.count("order").alias("orders"))
    else:
        per_customer = (
            views.groupBy("date", "customer_id")
            .agg(F.count_distinct("id").alias("views"))
            .unionByName(
                orders.groupBy("date", "customer_id").agg(F.count_distinct("id").alias("orders")),
                allowMissingColumns=True,
            )
        )
    activity = per_customer.groupBy("date").agg(
        F.count_distinct("customer_id").alias("dau"),
        F.sum("views").alias("views"),
        F.sum("orders").alias("orders"),
    )
    revenue = revenue_by_day(lines)
    return (
        activity.unionByName(revenue, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("dau"), F.lit(0)).cast("bigint").alias("dau"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def first_and_final_facts(store: Store) -> DataFrame:
    """``dau``, ``views``, ``orders`` and ``revenue`` of every day with data, each as ``_first`` and ``_final``.

    The first figures count only rows loaded by the day itself.  All events of a
    customer's day meet in one task, which counts both kinds in one pass.
    """
    views = view_events(store).select("date", "customer_id", "id", "load_date", F.lit(False).alias("ordered"))
    orders = order_events(store).select("date", "customer_id", "id", "load_date", F.lit(True).alias("ordered"))
    rows = store["product_views"].count() + store["shop_orders"].count()
    events = spread(views.union(orders), rows, "date", "customer_id")
    events = events.groupBy("date", "customer_id", "ordered", "id").agg(F.min("load_date").alias("load_date"))
    known = F.coalesce(_load_ok(F.col("load_date"), F.col("date"), 0), F.lit(False))
    customers = events.groupBy("date", "customer_id").agg(
        F.max(known).alias("known"),
        F.count(F.when(~F.col("ordered") & known, F.col("id"))).alias("views_first"),
        F.count(F.when(~F.col("ordered"), F.col("id"))).alias("views_final"),
        F.count(F.when(F.col("ordered") & known, F.col("id"))).alias("orders_first"),
        F.count(F.when(F.col("ordered"), F.col("id"))).alias("orders_final"),
    )
    counts = ("views_first", "views_final", "orders_first", "orders_final")
    activity = customers.groupBy("date").agg(
        F.count(F.when(F.col("known"), F.col("customer_id"))).alias("dau_first"),
        F.count("customer_id").alias("dau_final"),
        *[F.sum(c).alias(c) for c in counts],
    )
    lines = order_line_facts(store).where(F.col("order_date").isNotNull())
    in_time = _load_ok(F.col("available_date"), F.col("order_date"), 0)
    revenue = lines.groupBy(F.col("order_date").alias("date")).agg(
        F.sum(F.when(in_time, F.col("amount"))).alias("revenue_first"), F.sum("amount").alias("revenue_final")
    )
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return activity.unionByName(revenue, allowMissingColumns=True).groupBy("date").agg(
        *[total(c, "bigint") for c in ("dau_first", "dau_final", *counts)],
        *[total(c, MONEY) for c in ("revenue_first", "revenue_final")],
    )


def with_gaps(facts: DataFrame) -> DataFrame:
    """``facts`` with a row for every day between its first and last, holding nulls where there was none.

    Each day is spread over the days up to the next one, so the facts are
    computed once.  The window sees one row for each day of history.
    """
    following = F.lead("date").over(Window.orderBy("date"))
    facts = facts.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("date")))
    days = facts.withColumn("_day", F.explode(day_sequence(F.col("date"), F.col("_until"))))
    own = F.col("_day") == F.col("date")
    return days.select(F.col("_day").alias("date"), *[F.when(own, F.col(c)).alias(c) for c in ("dau", "views", "orders", "revenue")])


def conversion_rate(orders: Column, views: Column) -> Column:
    """Orders per view in percent, as a double; 0 when there are no views."""
    return F.when(views > 0, orders.cast("double") / views.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def kpis_for_days(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Daily KPI rows for each requested day, zeros where a day has no data."""
    return kpi_rows(days.select("date").distinct().join(facts, "date", "left"))


def kpi_rows(facts: DataFrame) -> DataFrame:
    """Daily KPI rows of ``facts``, with zeros for nulls."""
    views = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return facts.select(
        "date",
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        views.alias("views"),
        orders.alias("orders"),
        conversion_rate(orders, views).alias("conversion_rate"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def daily_kpis(store: Store, days: DataFrame | None = None, grace: int | None = None) -> DataFrame:
    """DAU, views, orders, conversion rate and revenue for every requested day.

    ``days`` is a DataFrame with a ``date`` column; by default every date from
    the first to the last view or order.  Days without data give zeros (and so
    a conversion rate of 0).
    """
    if days is not None:
        narrowed = within(store, days.agg(F.min("date").alias("first"), F.max("date").alias("last")))
        return kpis_for_days(days, daily_facts(narrowed, grace))
    if grace is None:
        return kpi_rows(with_gaps(daily_facts(store)))
    activity = activity_events(store).agg(F.min("activity_date").alias("start"), F.max("activity_date").alias("end"))
    return kpis_for_days(spine(activity), daily_facts(store, grace))


# --------------------------------------------------------------------------- weekly figures


def default_periods(store: Store) -> DataFrame:
    """The seven-day period ending on the latest activity date (none without data)."""
    latest = latest_activity_date(store).where(F.col("latest_date").isNotNull())
    return latest.select(
        F.date_sub("latest_date", 6).alias("start_date"), F.col("latest_date").alias("end_date")
    )


def _period_days(periods: DataFrame, back: int = 0) -> DataFrame:
    """One row per period and date from ``start_date - back`` to ``end_date``.

    The result has at most ``7 + back`` rows per requested period, a bound
    that does not grow with the fact tables, so it is broadcast: joining it
    to activity or revenue never shuffles the facts by date, and a day that
    holds a large share of all rows never lands in a single task.
    """
    return F.broadcast(
        periods.select(
            "start_date",
            "end_date",
            F.explode(day_sequence(F.date_sub("start_date", back), F.col("end_date"))).alias("date"),
        )
    )


def _revenue_by_day_and_load(store: Store) -> DataFrame:
    """Catalogue revenue per order day and availability day: a small table that
    answers revenue questions for any cutoff."""
    return (
        order_line_facts(store)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"), "available_date")
        .agg(F.sum("amount").alias("revenue"))
    )


def weekly_summary(store: Store, periods: DataFrame | None = None, as_of_end: bool = False) -> DataFrame:
    """Per period: WAU, the previous seven days' WAU, the change and total revenue.

    Periods are expanded to their fourteen days (this week and the one before)
    and equi-joined to the activity table, so many periods run as one job.
    Distinct customers are counted by de-duplicating ``(period, week, customer)``
    first, which the planner pre-aggregates on the map side.  With
    ``as_of_end``, only rows loaded by the period's last day count.
    """
    if periods is None:
        periods = default_periods(store)
    periods = periods.select("start_date", "end_date").distinct()
    store = _within_periods(store, periods, back=7)
    days = _period_days(periods, back=7).withColumn("this_week", F.col("date") >= F.col("start_date"))
    activity = activity_loads(store).where(F.col("customer_id").isNotNull())
    active = days.join(activity, days.date == activity.activity_date)
    if as_of_end:
        active = active.where(F.col("first_load") <= F.col("end_date"))
    weekly = (
        active.select("start_date", "end_date", "this_week", "customer_id")
        .distinct()
        .groupBy("start_date", "end_date")
        .agg(
            F.count(F.when(F.col("this_week"), 1)).alias("wau"),
            F.count(F.when(~F.col("this_week"), 1)).alias("previous_wau"),
        )
    )
    revenue_days = _revenue_by_day_and_load(store)
    sold = days.where(F.col("this_week")).join(revenue_days, "date")
    if as_of_end:
        sold = sold.where(F.col("available_date") <= F.col("end_date"))
    revenue = sold.groupBy("start_date", "end_date").agg(F.sum("revenue").alias("total_revenue"))
    wau = F.coalesce(F.col("wau"), F.lit(0)).cast("bigint")
    prev = F.coalesce(F.col("previous_wau"), F.lit(0)).cast("bigint")
    pct = F.when(prev > 0, (wau - prev).cast("double") / prev.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )
    return (
        periods.join(weekly, ["start_date", "end_date"], "left")
        .join(revenue, ["start_date", "end_date"], "left")
        .select(
            "start_date",
            "end_date",
            wau.alias("wau"),
            prev.alias("previous_wau"),
            pct.alias("wau_change_pct"),
            change_label(pct).alias("change_label"),
            F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
    )


def _facts_by_day_and_load(store: Store) -> DataFrame:
    """Orders, DAU and revenue per day, split by the load date that made them known."""
    orders = order_events(store).groupBy("date", F.col("load_date").alias("known")).agg(F.count_distinct("id").alias("orders"))
    active = activity_loads(store).where(F.col("customer_id").isNotNull())
    active = active.groupBy(F.col("activity_date").alias("date"), F.col("first_load").alias("known")).agg(F.count("*").alias("dau"))
    revenue = _revenue_by_day_and_load(store).withColumnRenamed("available_date", "known")
    return orders.unionByName(active, allowMissingColumns=True).unionByName(revenue, allowMissingColumns=True)


def weekly_series(
    store: Store, periods: DataFrame | None = None, facts: DataFrame | None = None, as_of_end: bool = False
) -> DataFrame:
    """Seven rows per period, one per date: orders, revenue and DAU, zero-filled.

    With ``as_of_end``, only rows loaded by the period's last day count.
    """
    if periods is None:
        periods = default_periods(store)
    if as_of_end or facts is None:
        store = _within_periods(store, periods)
    days = _period_days(periods.select("start_date", "end_date").distinct())
    keys = ["start_date", "end_date", "date"]
    if as_of_end:
        known = days.join(_facts_by_day_and_load(store), "date").where(F.col("known") <= F.col("end_date"))
        facts = known.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("orders", "dau", "revenue")])
    elif facts is None:
        facts = daily_facts(store)
    return days.join(facts, keys if as_of_end else "date", "left").select(
        "start_date",
        "end_date",
        "date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
    )


def buyer_revenue(store: Store, by_load: bool = False) -> DataFrame:
    """Catalogue revenue per order day and known customer: ``(date, customer_id, revenue)``.

    With ``by_load``, it is split by the date on which the lines became available.

    Lines are reduced to one row per day and customer *before* the customers
    join, so a customer with a huge share of the lines costs one row per day.
    """
    lines = order_line_facts(store).where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return lines.groupBy(F.col("order_date").alias("date"), "customer_id", *["available_date"] * by_load).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")
    )


def city_stats(store: Store, periods: DataFrame | None = None, as_of_end: bool = False) -> DataFrame:
    """Per period and stored city value: distinct buyers and their revenue.

    Guest orders and customers missing from ``customers`` drop out, so city
    revenue can sum to less than the period's total revenue.  Cities with no
    line in the period are absent.  With ``as_of_end``, only rows loaded by the
    period's last day count.
    """
    if periods is None:
        periods = default_periods(store)
    store = _within_periods(store, periods)
    days = _period_days(periods.select("start_date", "end_date").distinct())
    bought = days.join(buyer_revenue(store, by_load=as_of_end), "date")
    if as_of_end:
        bought = bought.where(F.col("available_date") <= F.col("end_date"))
    per_buyer = bought.groupBy("start_date", "end_date", "customer_id").agg(F.sum("revenue").alias("revenue"))
    customers = store["customers"].select(F.col("id").alias("customer_id"), "city")
    return (
        per_buyer.join(customers, "customer_id")
        .groupBy("start_date", "end_date", "city")
        .agg(
            F.count("*").cast("bigint").alias("active_users"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )
