"""Dashboard metrics per calendar period: active users, sales, conversion,
popularity and revenue by city.

Grains are ``day``, ``week`` (starting Monday) and ``month``.  Each metric is
computed for all grains in one pass by tagging every row with its period for
each grain, and a period spine makes empty periods explicit rows of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import GRAINS, day_sequence, period_spine, period_start
from shoplens.operators import metrics as m
from shoplens.sources.sinks import run_folder
from shoplens.sources.store import Store

MONEY = m.MONEY


def _periods_of(date: Column, grains=GRAINS) -> Column:
    """An array of ``(grain, period_start)`` structs, one per grain."""
    return F.array(
        *[F.struct(F.lit(g).alias("grain"), period_start(date, g).alias("period_start")) for g in grains]
    )


def _by_period(df: DataFrame, date_col: str, grains=GRAINS) -> DataFrame:
    """``df`` with ``grain`` and ``period_start`` columns, one copy per grain."""
    return df.select("*", F.explode(_periods_of(F.col(date_col), grains)).alias("_p")).select(
        "*", "_p.grain", "_p.period_start"
    ).drop("_p")


def _bounds(df: DataFrame, date_col: str) -> DataFrame:
    return df.agg(F.min(date_col).alias("start"), F.max(date_col).alias("end"))


def active_users_by_period(store: Store, grains=GRAINS, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL active customers per grain and period, empty periods as 0.

    With ``approximate`` the count is a HyperLogLog++ estimate with relative
    standard deviation ``rsd``: one small sketch per period instead of a
    shuffle of every distinct customer, for very long histories.
    """
    activity = m.activity_events(store) if approximate else m.all_activity(store)
    spine = period_spine(_bounds(m.activity_events(store), "activity_date"), grains)
    tagged = _by_period(activity.where(F.col("customer_id").isNotNull()), "activity_date", grains)
    count = (
        F.approx_count_distinct("customer_id", rsd) if approximate else F.count_distinct("customer_id")
    )
    counts = tagged.groupBy("grain", "period_start").agg(count.alias("active_users"))
    return spine.join(counts, ["grain", "period_start"], "left").select(
        "grain", "period_start", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")
    )


def rolling_active_users(store: Store, windows=(7, 30)) -> DataFrame:
    """For every day: DAU and distinct customers active over trailing windows.

    Distinct counts cannot be summed across days, and ``count(distinct)`` is not
    a window function.  Instead each customer-day opens a coverage span of
    ``n`` days that ends early where the same customer's next active day starts
    a new one; the spans of one customer never overlap, so a running sum of
    +1 at each span start and -1 at each span end gives the number of distinct
    customers covering each date.  The per-customer window holds at most one
    row per day of history, and only one row per date reaches the final
    running sum.
    """
    activity = m.all_activity(store)
    bounds = _bounds(activity, "activity_date")
    days = bounds.select(F.explode(day_sequence(F.col("start"), F.col("end"))).alias("date"))
    known = activity.where(F.col("customer_id").isNotNull())
    nxt = F.lead("activity_date").over(Window.partitionBy("customer_id").orderBy("activity_date"))
    spans = known.select("activity_date", nxt.alias("next_date"))
    events = [F.struct(F.col("activity_date").alias("date"), *[F.lit(1).alias(f"d{n}") for n in windows], F.lit(1).alias("dau"))]
    for n in windows:
        end = F.date_add("activity_date", n)
        end = F.when(F.col("next_date").isNotNull() & (F.col("next_date") < end), F.col("next_date")).otherwise(end)
        events.append(
            F.struct(end.alias("date"), *[F.lit(-1 if k == n else 0).alias(f"d{k}") for k in windows], F.lit(0).alias("dau"))
        )
    deltas = (
        spans.select(F.explode(F.array(*events)).alias("e"))
        .select("e.*")
        .groupBy("date")
        .agg(F.sum("dau").alias("dau"), *[F.sum(f"d{n}").alias(f"d{n}") for n in windows])
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.join(deltas, "date", "left")
    cols = [F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau")]
    names = {7: "wau_7d", 30: "mau_30d"}
    for n in windows:
        cols.append(F.sum(F.coalesce(f"d{n}", F.lit(0))).over(running).cast("bigint").alias(names.get(n, f"active_{n}d")))
    return daily.select("date", *cols)


def sales_trend(store: Store, grains=GRAINS, facts: DataFrame | None = None) -> DataFrame:
    """Orders and revenue per grain and period, from the first to the last order date."""
    if facts is None:
        lines = m.order_line_facts(store).where(F.col("order_date").isNotNull())
        facts = m.count_by_day(m.order_events(store), "orders").unionByName(m.revenue_by_day(lines), allowMissingColumns=True)
    order_days = facts.where(F.col("orders") > 0)
    spine = period_spine(_bounds(order_days, "date"), grains)
    sums = _by_period(facts, "date", grains).groupBy("grain", "period_start").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return spine.join(sums, ["grain", "period_start"], "left").select(
        "grain",
        "period_start",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def conversion_trend(store: Store, grains=GRAINS, facts: DataFrame | None = None) -> DataFrame:
    """Views, orders and their ratio per period: a ratio of sums, not a mean of rates."""
    if facts is None:
        views = m.count_by_day(m.view_events(store), "views")
        facts = views.unionByName(m.count_by_day(m.order_events(store), "orders"), allowMissingColumns=True)
    spine = period_spine(_bounds(facts.where((F.col("views") > 0) | (F.col("orders") > 0)), "date"), grains)
    sums = _by_period(facts, "date", grains).groupBy("grain", "period_start").agg(
        F.sum("views").alias("views"), F.sum("orders").alias("orders")
    )
    joined = spine.join(sums, ["grain", "period_start"], "left")
    views = F.coalesce("views", F.lit(0)).cast("bigint")
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    return joined.select(
        "grain",
        "period_start",
        views.alias("views"),
        orders.alias("orders"),
        m.conversion_rate(orders, views).alias("conversion_rate"),
    )


def competition_rank(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``1 + the number of rows with a larger value`` (ties share a rank).

    The rank is computed on the histogram of distinct values, which is far
    smaller than the rows, and joined back; no step sorts all rows in one task.
    """
    hist = df.groupBy(value).agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, value)


def popularity(
    store: Store, by: str, start=None, end=None
) -> DataFrame:
    """Views, units, orders and revenue per product, category or brand, with a rank by units.

    ``by`` is ``'product'``, ``'category'`` or ``'brand'``.  Views must name an
    existing product; lines are the catalogue-priced order lines.  Both sides
    are aggregated to the group first and then combined by a union and a
    second, tiny aggregation (a NULL category or brand is a group of its own).
    """
    key = {"product": "product_id", "category": "category_id", "brand": "brand_id"}[by]
    views = m.view_events(store)
    lines = m.order_line_facts(store).where(F.col("order_date").isNotNull())
    if start is not None:
        views = views.where(F.col("date") >= F.lit(start).cast("date"))
        lines = lines.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        views = views.where(F.col("date") <= F.lit(end).cast("date"))
        lines = lines.where(F.col("order_date") <= F.lit(end).cast("date"))
    products = store["products"].select(F.col("id").alias("product_id"), "category_id", "brand_id")
    viewed = (
        views.join(products, "product_id")
        .groupBy(key)
        .agg(F.count_distinct("id").alias("views"))
    )
    sold = lines.groupBy(key).agg(
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("revenue"),
    )
    combined = (
        viewed.unionByName(sold, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )
    if by == "product":
        # Written first, so that ranking doesn't read the facts again.
        path = f"{run_folder(store.spark, 'popularity')}/rows"
        combined.write.parquet(path)
        return competition_rank(store.spark.read.parquet(path), "units").select("product_id", "views", "units", "orders", "revenue", "rank")
    # Categories and brands are few enough for one sort.
    ranked = combined.withColumn("rank", F.rank().over(Window.orderBy(F.desc("units"))))
    dim = store["categories" if by == "category" else "brands"].select(
        F.col("id").alias(key), F.col("name").alias(f"{by}_name")
    )
    return ranked.join(dim, key, "left").select(key, f"{by}_name", "views", "units", "orders", "revenue", "rank")


def revenue_by_city(store: Store, grains=GRAINS) -> DataFrame:
    """Distinct buyers and catalogue revenue per grain, period and stored city value."""
    per_buyer = (
        _by_period(m.buyer_revenue(store), "date", grains)
        .groupBy("grain", "period_start", "customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    customers = store["customers"].select(F.col("id").alias("customer_id"), "city")
    return (
        per_buyer.join(customers, "customer_id")
        .groupBy("grain", "period_start", "city")
        .agg(F.count("*").cast("bigint").alias("buyers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def weekly_retention(store: Store) -> DataFrame:
    """Per Monday week: active customers, how many are active again the next
    week, and that share.  Every week from the first to the last activity week
    is listed; the last week has no next week observed yet, so it retains 0.

    Customers are reduced to one row per week before the self-join on
    ``(customer_id, week)``, so a customer active every day is one row per week.
    """
    activity = m.all_activity(store)
    spine = period_spine(_bounds(activity, "activity_date"), ("week",)).select(
        F.col("period_start").alias("week_start")
    )
    weeks = (
        activity.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("activity_date", "week").alias("week_start"))
        .distinct()
    )
    again = weeks.select("customer_id", F.date_sub("week_start", 7).alias("week_start")).withColumn(
        "_again", F.lit(1)
    )
    counts = (
        weeks.join(again, ["customer_id", "week_start"], "left")
        .groupBy("week_start")
        .agg(F.count("*").alias("active_users"), F.count("_again").alias("retained"))
    )
    active = F.coalesce("active_users", F.lit(0)).cast("bigint")
    retained = F.coalesce("retained", F.lit(0)).cast("bigint")
    return spine.join(counts, "week_start", "left").select(
        "week_start",
        active.alias("active_users"),
        retained.alias("retained"),
        F.when(active > 0, retained.cast("double") / active.cast("double")).otherwise(F.lit(0.0)).alias(
            "retention_rate"
        ),
    )


CUBE = ("month", "city", "category_id", "brand_id")


def revenue_cube(store: Store) -> DataFrame:
    """Orders, buyers, units and revenue of every combination of month, city, category and brand, subtotals included.

    ``grouped_by`` names the dimensions of a row, which tells a subtotal from a stored NULL.
    Lines are summed by order, then by buyer, then as a whole.  An order has one
    buyer, so distinct orders and buyers come out as plain counts, and no task
    sees more than partial sums of a large subtotal.
    """
    lines = m.order_lines(store).where(F.col("order_date").isNotNull())
    customers = store["customers"].select(F.col("id").alias("customer_id"), "city")
    lines = lines.join(customers.dropDuplicates(["customer_id"]), "customer_id", "left").withColumn("month", F.trunc("order_date", "month"))
    per_order = lines.groupBy(*CUBE, "customer_id", "order_id").agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    subsets = [[c for i, c in enumerate(CUBE) if chosen >> i & 1] for chosen in range(1 << len(CUBE))]
    keys = [*CUBE, "customer_id", "order_id"]
    sums = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    cubed = per_order.groupingSets([[*s, *keys[-2:]] for s in subsets], *keys).agg(*[F.grouping(c).alias(f"_{c}") for c in CUBE], *sums)
    group = [*CUBE, *[f"_{c}" for c in CUBE]]
    per_buyer = cubed.groupBy(*group, "customer_id").agg(F.count("*").alias("orders"), *sums)
    totals = per_buyer.groupBy(*group).agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("buyers"), *sums)
    return totals.select(
        F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in CUBE]).alias("grouped_by"),
        *CUBE,
        "orders",
        "buyers",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(m.MONEY).alias("revenue"),
    )
