"""How customers shop: visits, baskets, the way from view to purchase, their value to the shop, and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.keys import assign_keys
from shoplens.operators.metrics import MONEY, conversion_rate, latest_activity_date, order_events, order_line_facts, view_events
from shoplens.sources.store import Store


def basket_size(store: Store) -> DataFrame:
    """Per Monday week: how many orders have each number of lines, and of units.

    Lines are reduced to one row per order before they meet the orders.
    Missing quantities add nothing; an order without lines has size 0.
    """
    orders = order_events(store).select("id", F.trunc("date", "week").alias("week_start")).dropDuplicates(["id"])
    items = store["order_items"].select("id", "order_id", "quantity").dropDuplicates(["order_id", "id"])
    sums = items.groupBy(F.col("order_id").alias("id")).agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    measures = [F.struct(F.lit(c).alias("measure"), F.coalesce(c, F.lit(0)).cast("bigint").alias("size")) for c in ("lines", "units")]
    sizes = orders.join(sums, "id", "left").select("week_start", F.inline(F.array(*measures)))
    return sizes.groupBy("week_start", "measure", "size").agg(F.count("*").alias("orders"))


def bought_together(store: Store, k: int = 5) -> DataFrame:
    """Per product: the ``k`` products that share most baskets with it, ties to the lower id.

    A basket is the set of known products on a known order.  Each pair is
    counted once, from its lower id, and mirrored after the counting, when no
    more rows are left than there are pairs of products.
    """
    orders = store["shop_orders"].select(F.col("id").alias("order_id")).distinct()
    products = store["products"].select(F.col("id").alias("product_id")).distinct()
    lines = store["order_items"].select("order_id", "product_id").distinct()
    baskets = lines.join(orders, "order_id", "left_semi").join(products, "product_id", "left_semi").repartition("order_id")
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    all_baskets = baskets.select("order_id").distinct().count()

    others = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = baskets.join(others, "order_id").where("product_id < companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("shared_orders"))
    pairs = pairs.union(pairs.select("companion_id", "product_id", "shared_orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    kept = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    companions = sizes.select(F.col("product_id").alias("companion_id"), F.col("baskets").alias("companion_baskets"))
    kept = kept.join(sizes, "product_id").join(companions, "companion_id")
    confidence = F.col("shared_orders") / F.col("baskets")
    lift = confidence / (F.col("companion_baskets") / F.lit(all_baskets))
    return kept.select("product_id", "companion_id", "rank", "shared_orders", confidence.alias("confidence"), lift.alias("lift"))


def fifths(df: DataFrame, value: str, key: str) -> Column:
    """A score from 1 to 5: 1 + the whole part of 5 * (rows with a lower ``value``) / (all rows).

    The score rises just above four values: those at the end of each fifth in
    ascending order.  Only these four leave the distributed sort.
    """
    rows = df.count()
    ends = [-(-rows * i // 5) for i in range(1, 5)]
    ordered = assign_keys(df.select(value, key), [F.col(value), F.col(key)], 0, "position")
    bounds = {r["position"]: r[value] for r in ordered.where(F.col("position").isin(ends)).collect()}
    return sum(((F.col(value) > F.lit(bounds[e])).cast("int") for e in ends if rows), F.lit(1))


def customer_scores(buyers: DataFrame) -> DataFrame:
    """``buyers`` with a score from 1 to 5 for how recently, how often and for how much they ordered."""
    scored = buyers.withColumn("_recent", -F.col("recency_days"))
    scores = {"recency_score": "_recent", "frequency_score": "orders", "monetary_score": "revenue"}
    return scored.select(*buyers.columns, *[fifths(scored, value, "customer_id").alias(name) for name, value in scores.items()])


def buyers(store: Store) -> DataFrame:
    """Per known customer with a dated order: days since the last one, their number, and revenue at catalogue prices.

    Orders and lines shrink to one row per customer before they meet.
    """
    orders = order_events(store).select("id", "customer_id", "date").where("customer_id is not null").dropDuplicates(["id"])
    orders = orders.groupBy("customer_id").agg(F.max("date").alias("last"), F.count("*").alias("orders"))
    lines = order_line_facts(store).where("order_date is not null and customer_id is not null")
    spent = lines.groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    known = store["customers"].select(F.col("id").alias("customer_id"))
    latest = latest_activity_date(store).first()["latest_date"]
    found = orders.join(known, "customer_id", "left_semi").join(spent, "customer_id", "left")
    return found.select(
        "customer_id",
        F.date_diff(F.lit(latest), "last").alias("recency_days"),
        "orders",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def product_funnel(store: Store) -> DataFrame:
    """Per product: days on which a customer viewed it, bought it, and did both.

    Views and purchases first shrink to one row per product, customer and day,
    so that a product with most of the views is spread over many tasks.
    """
    keys = ["product_id", "customer_id", "date"]
    viewed = view_events(store).select(*keys, F.lit(1).alias("viewed"), F.lit(0).alias("bought"))
    lines = store["order_items"].select("order_id", "product_id")
    orders = order_events(store).select(F.col("id").alias("order_id"), "customer_id", "date")
    bought = lines.join(orders.where("customer_id is not null"), "order_id").select(*keys, F.lit(0).alias("viewed"), F.lit(1).alias("bought"))
    days = viewed.union(bought).where("customer_id is not null").groupBy(*keys).agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    sums = days.groupBy("product_id").agg(
        F.sum("viewed").alias("viewer_days"), F.sum("bought").alias("buyer_days"), F.sum(F.col("viewed") * F.col("bought")).alias("converted_days")
    )
    products = store["products"].select(F.col("id").alias("product_id")).where("product_id is not null").distinct()
    counts = products.join(sums, "product_id", "left").na.fill(0)
    return counts.withColumn("conversion_rate", conversion_rate(F.col("converted_days"), F.col("viewer_days")))


def visit_conversion(store: Store, gap_minutes: int = 30) -> DataFrame:
    """Per day: visits that began then, those of a single event, and those with an order.

    A visit ends when a customer does nothing for more than ``gap_minutes``.
    Events are compared within each customer's hour, with the last event before
    that hour at hand; visits are then joined across hours.  So no task needs
    all events of a customer.
    """
    hour = ["customer_id", "date", "hour"]
    events = None
    for table, column, ordered in (("product_views", "view_timestamp", 0), ("shop_orders", "order_timestamp", 1)):
        rows = store[table].select("id", "customer_id", F.col(column).alias("at")).where("customer_id is not null and at is not null")
        rows = rows.dropDuplicates(["id"]).select("customer_id", F.to_date("at").alias("date"), F.hour("at").alias("hour"), "at", F.lit(ordered).alias("ordered"))
        events = rows if events is None else events.union(rows)

    in_order = Window.partitionBy("customer_id").orderBy("date", "hour")
    earlier = events.groupBy(*hour).agg(F.max("at").alias("last")).select(*hour, F.lag("last").over(in_order).alias("earlier"))
    within_hour = Window.partitionBy(*hour).orderBy("at")
    events = events.join(earlier, hour).withColumn("before", F.coalesce(F.lag("at").over(within_hour), "earlier"))
    starts = F.col("before").isNull() | (F.col("at") > F.col("before") + F.make_dt_interval(mins=F.lit(gap_minutes)))
    # Part 0 of an hour goes on with the visit of an earlier one.
    parts = events.withColumn("starts", starts.cast("int")).withColumn("part", F.sum("starts").over(within_hour))
    parts = parts.groupBy(*hour, "part").agg(F.count("*").alias("events"), F.sum("ordered").alias("orders"))
    number = F.count(F.when(F.col("part") > 0, 1)).over(Window.partitionBy("customer_id").orderBy("date", "hour", "part"))
    visits = parts.withColumn("visit", number).groupBy("customer_id", "visit")
    visits = visits.agg(F.min("date").alias("date"), F.sum("events").alias("events"), F.sum("orders").alias("orders"))
    counts = visits.groupBy("date").agg(
        F.count("*").alias("visits"),
        F.count(F.when(F.col("events") == 1, 1)).alias("single_event_visits"),
        F.count(F.when(F.col("orders") > 0, 1)).alias("order_visits"),
    )
    return counts.withColumn("conversion_rate", conversion_rate(F.col("order_visits"), F.col("visits")))


def _median(ordered: Column, size: int) -> Column:
    return (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / 2


def _kpi_values(kpis: DataFrame) -> DataFrame:
    """``(date, metric, value)``: a row for each day and KPI."""
    metrics = {"DAU": "dau", "Conversion Rate": "conversion_rate", "Orders": "orders", "Revenue": "revenue"}
    values = [F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value")) for name, c in metrics.items()]
    return kpis.select("date", F.inline(F.array(*values)))


def kpi_anomalies(kpis: DataFrame, window: int = 28, factor: float = 3.0) -> DataFrame:
    """Days whose KPI is further from the median of the ``window`` days before than ``factor`` times their spread.

    The spread is the median distance from that median.  ``kpis`` has a row for
    every day, so each metric's window is as long as the calendar at most.
    """
    before = Window.partitionBy("metric").orderBy("date").rowsBetween(-window, -1)
    days = _kpi_values(kpis).withColumn("history", F.sort_array(F.collect_list("value").over(before)))
    days = days.where(F.size("history") == window).withColumn("baseline", _median(F.col("history"), window))
    distances = F.sort_array(F.transform("history", lambda v: F.abs(v - F.col("baseline"))))
    days = days.withColumn("spread", _median(distances, window))
    direction = F.when(F.col("value") < F.col("baseline"), "low").otherwise("high")
    far = F.abs(F.col("value") - F.col("baseline")) > factor * F.col("spread")
    return days.where(far).select("date", "metric", "value", "baseline", "spread", direction.alias("direction"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def kpi_shifts(kpis: DataFrame, weeks: int = 4, factor: float = 1.0) -> DataFrame:
    """Days from which a KPI stays at another level: its mean over ``weeks`` weeks differs from that of the weeks before.

    The difference must exceed ``factor`` times the noise, which is how far values
    lie from their own side's mean for that weekday.  So a weekly pattern is neither
    noise nor a shift.  Of candidates less than ``weeks`` weeks apart, the greatest
    change stays.  ``kpis`` has a row for every day.
    """
    size = 7 * weeks
    in_order = Window.partitionBy("metric").orderBy("date")
    days = _kpi_values(kpis)
    days = days.withColumn("before", F.collect_list("value").over(in_order.rowsBetween(-size, -1)))
    days = days.withColumn("after", F.collect_list("value").over(in_order.rowsBetween(0, size - 1)))
    days = days.where((F.size("before") == size) & (F.size("after") == size))

    squares = F.lit(0.0)
    for side in ("before", "after"):
        weekdays = F.array(*[sum(F.get(side, F.lit(day + 7 * week)) for week in range(weeks)) / weeks for day in range(7)])
        days = days.withColumn("weekdays", weekdays)
        squares += _total(F.transform(side, lambda value, i: F.pow(value - F.get("weekdays", i % 7), F.lit(2.0))))
        days = days.withColumn(f"level_{side}", _total(F.col(side)) / size).withColumn("squares", squares)
        squares = F.col("squares")
    change = F.abs(F.col("level_after") - F.col("level_before"))
    candidates = days.withColumn("change", change).where((change > factor * F.sqrt(F.col("squares") / (2 * size))) & (change > 1e-9))

    # The greatest change comes first, and the earliest day of equal ones.
    candidates = candidates.withColumn("day", F.unix_date("date"))
    strength = F.struct("change", -F.col("day"))
    near = Window.partitionBy("metric").orderBy("day").rangeBetween(1 - size, size - 1)
    shifts = candidates.withColumn("strongest", F.max(strength).over(near)).where(F.col("strongest") == strength)
    direction = F.when(F.col("level_after") > F.col("level_before"), "up").otherwise("down")
    return shifts.select("date", "metric", "level_before", "level_after", direction.alias("direction"))


def conversion_by_channel(store: Store, hours: int = 24) -> DataFrame:
    """Per day and traffic source: views, orders, conversion and revenue.

    A view or order belongs to its customer's latest entry into the shop, up to
    ``hours`` hours before.  Without one, or without a named channel, the channel is
    NULL.  Events are compared with entries within each customer's hour, with the
    last entry before that hour at hand, so no task needs all events of a customer.
    """
    hour = ["customer_id", "date", "hour"]

    def timed(rows: DataFrame, column: str, *columns: Column) -> DataFrame:
        rows = rows.withColumn("at", F.col(column)).where("at is not null")
        return rows.select("customer_id", F.to_date("at").alias("date"), F.hour("at").alias("hour"), "at", "id", *columns)

    spent = order_line_facts(store).groupBy(F.col("order_id").alias("id")).agg(F.sum("amount").alias("amount"))
    views = timed(store["product_views"], "view_timestamp", F.lit(0).alias("ordered"))
    orders = timed(store["shop_orders"].join(spent, "id", "left"), "order_timestamp", F.lit(1).alias("ordered"), F.col("amount"))
    entries = store["site_entries"].where("customer_id is not null")
    entries = timed(entries, "entry_timestamp", F.struct("at", "id", "channel").alias("entry"))
    rows = views.unionByName(orders, allowMissingColumns=True).unionByName(entries, allowMissingColumns=True)

    # On equal times, the entry counts as earlier: the window takes in all rows of the same time.
    so_far = Window.partitionBy(*hour).orderBy("at")
    events = rows.withColumn("entry", F.max("entry").over(so_far)).where("ordered is not null").dropDuplicates([*hour, "ordered", "id"])
    earlier = Window.partitionBy("customer_id").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.where("customer_id is not null").groupBy(*hour).agg(F.max("entry").alias("last"))
    last = last.select(*hour, F.max("last").over(earlier).alias("earlier"))
    events = events.join(last, hour, "left").withColumn("entry", F.coalesce("entry", "earlier"))

    name = F.lower(F.regexp_replace("entry.channel", r"^\s+|\s+$", ""))
    recent = F.col("at") <= F.col("entry.at") + F.make_dt_interval(hours=F.lit(hours))
    channel = F.when(recent & (name != ""), name)
    counts = events.groupBy("date", channel.alias("channel")).agg(
        F.count(F.when(F.col("ordered") == 0, 1)).alias("views"),
        F.sum("ordered").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return counts.select("date", "channel", "views", "orders", conversion_rate(F.col("orders"), F.col("views")).alias("conversion_rate"), "revenue")


def view_to_purchase(store: Store) -> DataFrame:
    """Each order line with the customer's last view of its product up to the order, and the seconds in between.

    A customer may look at one product very often, so views are compared one by
    one only within the order's own day; of every other day, its last view is enough.
    """
    orders = store["shop_orders"].select(F.col("id").alias("order_id"), "customer_id", F.col("order_timestamp").alias("at")).dropDuplicates(["order_id"])
    items = store["order_items"].select(F.col("id").alias("item_id"), "order_id", "product_id").where(F.col("order_id").isNotNull())
    lines = items.join(orders, "order_id").dropDuplicates(["order_id", "item_id"]).withColumn("day", F.to_date("at"))
    pair = ["customer_id", "product_id"]
    views = store["product_views"].dropna(subset=[*pair, "view_timestamp"]).select(*pair, F.col("view_timestamp").alias("viewed_at"))
    views = views.withColumn("day", F.to_date("viewed_at"))

    # On equal times, nulls first puts views before the line.
    so_far = Window.partitionBy(*pair, "day").orderBy("at", F.col("item_id").asc_nulls_first())
    events = lines.unionByName(views.withColumn("at", F.col("viewed_at")), allowMissingColumns=True)
    same_day = events.withColumn("viewed_at", F.max("viewed_at").over(so_far)).where(F.col("item_id").isNotNull())

    last_views = views.groupBy(*pair, "day").agg(F.max("viewed_at").alias("last_view"))
    earlier = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = same_day.unionByName(last_views, allowMissingColumns=True).withColumn("day", F.unix_date("day"))
    found = days.withColumn("viewed_at", F.coalesce("viewed_at", F.max("last_view").over(earlier))).where(F.col("item_id").isNotNull())
    return found.select("item_id", "order_id", "product_id", "viewed_at", F.timestamp_diff("SECOND", "viewed_at", "at").alias("seconds"))


def cohort_revenue(store: Store) -> DataFrame:
    """For the customers won in each month: how many bought in each month since, and what they have spent."""
    orders = order_events(store).where("customer_id is not null").select("customer_id", F.trunc("date", "month").alias("month")).distinct()
    lines = order_line_facts(store).where("customer_id is not null and order_date is not null")
    spent = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").alias("revenue"))
    # One row for each customer and month with an order.
    months = orders.join(spent, ["customer_id", "month"], "left")
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    found = months.groupBy("cohort_month", "month").agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    # From here on, there are no more rows than pairs of months.
    latest = F.max("month").over(Window.partitionBy())
    cohorts = found.withColumn("latest", latest).where(F.col("month") == F.col("cohort_month"))
    cohorts = cohorts.select("cohort_month", F.col("buyers").alias("customers"), F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    return cohorts.join(found, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        "customers",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        revenue.alias("revenue"),
        (F.sum(revenue).over(so_far).cast("double") / F.col("customers")).alias("revenue_per_customer"),
    )


def weekly_products(store: Store) -> DataFrame:
    """Units and revenue at paid prices of each product and Monday week; the catalogue price where the paid one is missing."""
    lines = order_line_facts(store).where("order_date is not null and quantity > 0")
    paid = F.coalesce("price_at_purchase", "catalog_price") * F.col("quantity")
    week = F.trunc("order_date", "week").alias("week_start")
    return lines.groupBy(week, "category_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum(paid).alias("revenue"))


def revenue_change_drivers(weekly: DataFrame) -> DataFrame:
    """Each category's change in revenue from week to week, split into prices, volume and mix.

    Prices count for products sold in both weeks, volume at the average revenue of
    a unit before.  The rest is the mix, with new and vanished products.  The three
    add up to the change.  ``weekly`` is what ``weekly_products`` returns.
    """
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    zero, key = F.lit(0), ["week_start", "category_id", "product_id"]
    now = weekly.select(*key, zero.alias("u0"), zero.alias("r0"), F.col("units").alias("u1"), F.col("revenue").alias("r1"))
    before = weekly.select(F.date_add("week_start", 7).alias("week_start"), *key[1:], F.col("units").alias("u0"), F.col("revenue").alias("r0"), zero.alias("u1"), zero.alias("r1"))
    sums = [F.sum(c).alias(c) for c in ("u0", "r0", "u1", "r1")]
    products = now.union(before).where((F.col("week_start") > F.lit(first)) & (F.col("week_start") <= F.lit(last))).groupBy(*key).agg(*sums)
    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")
    price = F.when((F.col("u0") > 0) & (F.col("u1") > 0), r1 - F.col("u1") * r0 / F.col("u0")).otherwise(0.0)
    found = products.groupBy("week_start", "category_id").agg(F.sum(price).alias("price"), *sums)
    volume = F.when(F.col("u0") > 0, (F.col("u1") - F.col("u0")) * r0 / F.col("u0")).otherwise(r1)
    found = found.withColumn("volume", volume).withColumn("mix", r1 - r0 - F.col("price") - F.col("volume"))
    return found.select(
        "week_start",
        "category_id",
        F.col("r0").cast(MONEY).alias("previous_revenue"),
        F.col("r1").cast(MONEY).alias("revenue"),
        *[F.when(F.abs(c) < 0.005, 0.0).otherwise(F.col(c)).alias(f"{c}_effect") for c in ("price", "volume", "mix")],
    )
