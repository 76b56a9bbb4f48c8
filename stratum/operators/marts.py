"""Marts: aggregates over the typed tables.

Where a mart joins lines to orders or dimensions, the many side is first
aggregated to one row per join key, so the join is one-to-one and a hot key
(a seller with a tenth of all lines, a product with a few percent) is
collapsed by the map-side partial aggregate before any shuffle. Join
strategies are left to the optimizer and adaptive execution, which turns a
join into a broadcast only when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.functions.parse import month_start, utc_day, week_start

REVENUE_TYPE = "decimal(20,2)"


def daily_orders(orders: DataFrame) -> DataFrame:
    """Typed orders per UTC purchase date and status."""
    return orders.groupBy(utc_day("order_purchase_timestamp").alias("order_date"), "order_status") \
        .agg(F.count(F.lit(1)).alias("order_count"))


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("days_to_delivery").isNotNull()) \
        .select(week_start("order_purchase_timestamp").alias("week_start"), "days_to_delivery")


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase week, over orders with a known delivery time: mean, exact interpolated p95, count."""
    return _delivered(orders).groupBy("week_start").agg(
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        F.percentile("days_to_delivery", 0.95).alias("p95_days_to_delivery"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )


def approx_delivery_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekly median and p95 from a bounded-memory sketch; each is an actual value of the week."""
    q = F.percentile_approx("days_to_delivery", [0.5, 0.95], accuracy)
    return _delivered(orders).groupBy("week_start").agg(
        q.alias("q"), F.count(F.lit(1)).alias("delivered_orders"),
    ).select("week_start", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p95_days"),
             "delivered_orders")


def weekly_on_time_rate(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived by their estimated UTC date, per purchase week."""
    delivered = orders.filter((F.col("order_status") == "delivered")
                              & F.col("order_delivered_customer_date").isNotNull()
                              & F.col("order_estimated_delivery_date").isNotNull())
    on_time = utc_day("order_delivered_customer_date") <= utc_day("order_estimated_delivery_date")
    return delivered.groupBy(week_start("order_purchase_timestamp").alias("week_start")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(on_time).alias("on_time_orders"),
    ).withColumn("on_time_rate", F.col("on_time_orders") / F.col("delivered_orders"))


def lines_per_order(lines: DataFrame) -> DataFrame:
    """One row per order: line count, revenue (sum of price) and freight (nulls ignored)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast(REVENUE_TYPE).alias("revenue"),
        F.sum("freight_value").cast(REVENUE_TYPE).alias("freight"),
    )


def daily_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Item revenue and freight per UTC purchase date, over lines whose order is typed."""
    per_order = lines_per_order(lines).join(
        orders.select("order_id", utc_day("order_purchase_timestamp").alias("order_date")), "order_id")
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"), F.sum("freight").cast(REVENUE_TYPE).alias("freight"),
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product's English category (null when the category or its translation is missing)."""
    return products.select("product_id", "product_category_name").join(
        categories.select("product_category_name", "product_category_name_english"), "product_category_name", "left",
    ).select("product_id", F.col("product_category_name_english").alias("category_english"))


def revenue_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and item revenue per English category; unmatched lines form the null category."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    joined = per_product.join(product_categories(products, categories), "product_id", "left")
    return joined.groupBy("category_english").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def revenue_by_customer_state(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and item revenue per customer state; a missing customer or state is the null row."""
    per_order = lines_per_order(lines).join(orders.select("order_id", "customer_id"), "order_id")
    with_state = per_order.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return with_state.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def seller_scorecard(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, and the mean score of reviews on the seller's orders."""
    pairs = lines.filter(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"),
                                             F.count("review_score").alias("score_n"))
    joined = pairs.join(scores, "order_id", "left")
    return joined.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        (F.sum("score_sum") / F.sum("score_n")).cast("double").alias("mean_review_score"),
    )


def review_scores_by_category(reviews: DataFrame, lines: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Reviews and mean score per English category; a review counts once per distinct category of its order."""
    order_categories = lines.select("order_id", "product_id").join(
        product_categories(products, categories), "product_id", "left",
    ).select("order_id", "category_english").distinct()
    joined = reviews.select("order_id", "review_score").join(order_categories, "order_id")
    return joined.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments and paid value per purchase month and type, with each type's share of the month."""
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid"))
    joined = per_order.join(orders.select("order_id", month_start("order_purchase_timestamp").alias("month")),
                            "order_id")
    mix = joined.groupBy("month", "payment_type").agg(
        F.sum("payments").alias("payments"), F.sum("paid").cast(REVENUE_TYPE).alias("paid"))
    # The window runs over the aggregate: a handful of rows per month.
    total = F.sum("paid").over(Window.partitionBy("month"))
    share = F.when(total != 0, F.col("paid").cast("double") / total.cast("double"))
    return mix.withColumn("share", share)


def customer_geolocation(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer with the centroid of its zip prefix text, matched exactly as stored."""
    geo = geolocation.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                             F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
                             F.lit(True).alias("matched"))
    return customers.select("customer_id", "customer_zip_code_prefix").join(
        geo, "customer_zip_code_prefix", "left",
    ).select("customer_id", "customer_zip_code_prefix", "lat", "lng",
             F.coalesce("matched", F.lit(False)).alias("matched"))


def approx_daily_unique_customers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders per UTC purchase date and an HyperLogLog++ estimate of distinct people ordering."""
    joined = orders.select("customer_id", utc_day("order_purchase_timestamp").alias("order_date")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("unique_people"),
    )


def order_payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order found in either table: what its lines cost, what was paid, and the difference.

    A side without rows is null, and so is the difference then. Null freight counts as 0.
    """
    cost = lines.groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).cast(REVENUE_TYPE).alias("line_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(REVENUE_TYPE).alias("paid_total"))
    return cost.join(paid, "order_id", "full").select(
        "order_id", "line_total", "paid_total",
        (F.col("paid_total") - F.col("line_total")).cast(REVENUE_TYPE).alias("difference"))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: people who ordered, and their share of the cohort."""
    months = orders.select("customer_id", month_start("order_purchase_timestamp").alias("month")).distinct()
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    # A person has at most one entry per calendar month, however many orders.
    active = months.join(people, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")) \
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("people"))
    # The window runs over the aggregate: one row per month since the cohort's first.
    size = F.max(F.when(F.col("months_since") == 0, F.col("people"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("people") / F.col("cohort_size"))


def sales_wide_table(lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Every order line once, with its order, customer, seller and product category; null where nothing matches."""
    bought = orders.select("order_id", "customer_id", utc_day("order_purchase_timestamp").alias("order_date"), "order_status",
                           "days_to_delivery") \
        .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    goods = products.select("product_id", "product_category_name").join(
        categories.select("product_category_name", F.col("product_category_name_english").alias("category_english")),
        "product_category_name", "left")
    return lines.join(bought, "order_id", "left") \
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left").join(goods, "product_id", "left") \
        .select("order_id", "order_item_id", "order_date", "order_status", "days_to_delivery", "customer_unique_id",
                "customer_state", "seller_id", "seller_state", "product_id", "product_category_name", "category_english",
                "price", "freight_value")


EARTH_RADIUS_KM = 6371


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two points in degrees; null if one is missing, NaN or beyond the poles or the date line."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))

    h = half_chord(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_chord(lng, other_lng)
    on_earth = (F.greatest(F.abs(lat), F.abs(other_lat)) <= 90) & (F.greatest(F.abs(lng), F.abs(other_lng)) <= 180)
    there = lat.isNotNull() & lng.isNotNull() & other_lat.isNotNull() & other_lng.isNotNull()
    return F.when(there & on_earth, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def shipping_routes(lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Per seller state and customer state: lines, freight, mean days to delivery and mean distance between the zip codes' centres.

    Every line counts, under a null state where its seller, order or customer isn't known. Lines are summed up before each join, to
    one row per order and seller, then per seller and customer zip code, then per pair of zip codes.
    """
    def total(column: str) -> Column:
        return F.sum(column).alias(column)

    sums = [total("lines"), total("freight"), total("timed_lines"), total("days")]
    sold = lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").cast(REVENUE_TYPE).alias("freight"))
    timed = F.col("days_to_delivery").isNotNull()
    sent = sold.join(orders.select("order_id", "customer_id", "days_to_delivery"), "order_id", "left") \
        .join(customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("to_zip")), "customer_id", "left") \
        .withColumn("timed_lines", F.when(timed, F.col("lines")).otherwise(0)) \
        .withColumn("days", F.col("lines") * F.col("days_to_delivery")) \
        .groupBy("seller_id", "customer_state", "to_zip").agg(*sums)
    routes = sent.join(sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from_zip")), "seller_id", "left") \
        .groupBy("seller_state", "customer_state", "from_zip", "to_zip").agg(*sums)

    def place(end: str) -> DataFrame:
        return points.select(F.col("geolocation_zip_code_prefix").alias(f"{end}_zip"), F.col("geolocation_lat").alias(f"{end}_lat"),
                             F.col("geolocation_lng").alias(f"{end}_lng"))

    km = distance_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return routes.join(place("from"), "from_zip", "left").join(place("to"), "to_zip", "left").withColumn("km", km) \
        .groupBy("seller_state", "customer_state").agg(
            total("lines"), F.sum("freight").cast(REVENUE_TYPE).alias("freight"),
            F.try_divide(F.sum("days"), F.sum("timed_lines")).alias("mean_days_to_delivery"),
            F.try_divide(F.sum(F.col("km") * F.col("lines")), F.sum(F.when(F.col("km").isNotNull(), F.col("lines")))).alias("mean_distance_km"))
