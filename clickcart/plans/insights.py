"""Reports that model how stock and traffic develop: copies out at once, the chance of
return visits, levels of traffic, and what moves conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.functions import channels as ch
from clickcart.operators.running import running_totals
from clickcart.operators.sessions import order_rollup
from clickcart.plans.common import SESSION_ID, quarter_grain, tables

_CHANNEL_SQL = """CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example')
         THEN 'organic search' WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand' WHEN utm_campaign = 'brand' THEN 'paid_brand'
         WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in' WHEN utm_source = 'socialbook' THEN 'paid_social' END"""


def channel_group() -> Column:
    return ch.first_match(ch.ORGANIC_FIRST_WITH_SOCIAL).alias("channel_group")


def copies_out_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and film: copies, most copies out at one moment and since when, and hours without one left.

    A rented copy is out until just before its return, or for good without one.
    Rentals first become the moments at which a copy leaves and comes back, as
    rentals of one copy can overlap, and then those at which the number of
    copies out changes. Hours without a copy left are the moments at which such
    times end less those at which they begin, up to the latest rental.
    """
    t = tables(spark, data_dir)
    title, stock = ["store_id", "film_id"], t.inventory.select("inventory_id", "store_id", "film_id")
    copies = stock.groupBy(*title).agg(F.count(F.lit(1)).alias("copies"))
    out = t.rental.where("return_date is null or return_date > rental_date")
    changes = (out.select("inventory_id", F.col("rental_date").alias("at"), F.lit(1).alias("change"))
               .unionByName(out.where("return_date is not null")
                            .select("inventory_id", F.col("return_date").alias("at"), F.lit(-1).alias("change"))))
    moves = (running_totals(changes, ["inventory_id"])
             .withColumn("change", (F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int"))
             .join(stock, "inventory_id"))
    levels = running_totals(moves, title).join(copies, title)
    last = t.rental.agg(F.max("rental_date")).scalar()
    until_last = F.timestamp_diff("SECOND", F.col("at"), F.greatest("at", last))
    began = (F.col("after") == F.col("copies")).cast("int") - (F.col("before") == F.col("copies")).cast("int")
    used = levels.groupBy(*title).agg(
        F.max("after").alias("most_out"), F.min_by("at", F.struct(-F.col("after"), "at")).alias("most_out_at"),
        (F.sum(began * until_last) / 3600).alias("hours_none_left"))
    return copies.join(used, title, "left").select(
        *title, "copies", F.coalesce("most_out", F.lit(0)).cast("bigint").alias("most_out"), "most_out_at",
        F.coalesce("hours_none_left", F.lit(0.0)).alias("hours_none_left"))


COPIES_OUT_AT_ONCE_SQL = """
WITH spans AS (
  SELECT inventory_id, rental_date AS a, coalesce(return_date, TIMESTAMP '9999-01-01') AS b FROM rental
  WHERE return_date IS NULL OR return_date > rental_date),
ordered AS (
  SELECT *, MAX(b) OVER (PARTITION BY inventory_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM spans),
numbered AS (
  SELECT *, SUM(CASE WHEN known >= a THEN 0 ELSE 1 END) OVER (PARTITION BY inventory_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stay
  FROM ordered),
stays AS (
  SELECT i.store_id, i.film_id, MIN(a) AS a, MAX(b) AS b FROM numbered n JOIN inventory i ON i.inventory_id = n.inventory_id
  GROUP BY 1, 2, n.inventory_id, stay),
moves AS (
  SELECT store_id, film_id, ts, SUM(d) AS d
  FROM (SELECT store_id, film_id, a AS ts, 1 AS d FROM stays UNION ALL SELECT store_id, film_id, b, -1 FROM stays) GROUP BY 1, 2, 3),
levels AS (
  SELECT *, SUM(d) OVER w AS n, LEAD(ts) OVER w AS until FROM moves WINDOW w AS (PARTITION BY store_id, film_id ORDER BY ts)),
copies AS (SELECT store_id, film_id, COUNT(*) AS copies FROM inventory GROUP BY 1, 2),
last AS (SELECT MAX(rental_date) AS t FROM rental)
SELECT c.store_id, c.film_id, any_value(c.copies) AS copies, coalesce(MAX(n), 0)::BIGINT AS most_out, arg_min(ts, (-n, ts)) AS most_out_at,
       coalesce(SUM(epoch(least(until, t)) - epoch(least(ts, t))) FILTER (n = c.copies), 0) / 3600.0 AS hours_none_left
FROM copies c LEFT JOIN levels l ON l.store_id = c.store_id AND l.film_id = c.film_id CROSS JOIN last
GROUP BY 1, 2
"""


def return_visit_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a visitor has returned after n days, per channel of the first visit.

    Visitors who have not returned yet count among those who may, up to the
    table's last day, so recent visitors don't lower the chance (the estimate of
    Kaplan and Meier).
    """
    s = tables(spark, data_dir).sessions
    last = s.agg(F.to_date(F.max("created_at"))).scalar()
    order = Window.partitionBy("user_id").orderBy("created_at", SESSION_ID)
    # Spark keeps two sessions per visitor and task before it deals them out.
    firsts = (s.where("user_id is not null")
              .select("user_id", "created_at", SESSION_ID, F.to_date("created_at").alias("day"), channel_group())
              .withColumn("visit", F.row_number().over(order)).where("visit <= 2"))
    first, second = F.col("visit") == 1, F.col("visit") == 2
    visitors = firsts.groupBy("user_id").agg(
        F.max(F.when(first, F.col("channel_group"))).alias("channel_group"),
        F.max(F.when(first, F.col("day"))).alias("first_day"), F.max(F.when(second, F.col("day"))).alias("second_day"))
    ends = (visitors.select("channel_group", F.datediff(F.coalesce("second_day", last), "first_day").alias("days"),
                            F.col("second_day").isNotNull().cast("bigint").alias("returned"))
            .groupBy("channel_group", "days").agg(F.count(F.lit(1)).alias("ended"), F.sum("returned").alias("returned")))
    every = (ends.groupBy("channel_group").agg(F.max("days").alias("longest"))
             .select("channel_group", F.explode(F.sequence(F.lit(0), "longest")).alias("days")))
    filled = (every.alias("e").join(ends.alias("n"), F.col("e.channel_group").eqNullSafe(F.col("n.channel_group"))
                                    & (F.col("e.days") == F.col("n.days")), "left")
              .select("e.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "returned"))))
    # A channel has a row for each day of the table's span at most.
    later = Window.partitionBy("channel_group").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("channel_group").orderBy("days")
    return (filled.withColumn("at_risk", F.sum("ended").over(later))
            .withColumn("return_chance", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .select("channel_group", "days", "at_risk", "returned", "return_chance"))


RETURN_VISIT_SURVIVAL_SQL = f"""
WITH visits AS (
  SELECT user_id, created_at::DATE AS day, {_CHANNEL_SQL} AS channel_group,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS visit
  FROM website_sessions WHERE user_id IS NOT NULL),
visitors AS (
  SELECT a.channel_group, date_diff('day', a.day, coalesce(b.day, (SELECT MAX(created_at)::DATE FROM website_sessions))) AS n,
         b.day IS NOT NULL AS returned
  FROM (SELECT * FROM visits WHERE visit = 1) a LEFT JOIN (SELECT * FROM visits WHERE visit = 2) b ON b.user_id = a.user_id),
days AS (SELECT channel_group, unnest(range(0, MAX(n) + 1)) AS days FROM visitors GROUP BY 1),
counts AS (
  SELECT d.channel_group, d.days, COUNT(*) AS at_risk, COUNT(*) FILTER (returned AND n = days) AS returned
  FROM days d JOIN visitors v ON v.channel_group IS NOT DISTINCT FROM d.channel_group AND v.n >= d.days GROUP BY 1, 2)
SELECT channel_group, days::INT AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY channel_group ORDER BY days) AS return_chance
FROM counts
"""


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel and device adds to a quarter's change in conversion, by its own rate and by its share.

    A quarter is compared with the last one before it that has sessions. The
    effects of all segments add up to the change in overall conversion.
    """
    t = tables(spark, data_dir)
    quarter, segment = ["yr", "qtr"], ["channel_group", "device_type"]
    sessions = t.sessions.select(SESSION_ID, *quarter_grain(), channel_group(), "device_type")
    known = (sessions.join(order_rollup(t.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
             .groupBy(*quarter, *segment).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("orders"), F.lit(0)).alias("o")))
    # From here on there are a few rows for each quarter.
    order = Window.orderBy(*quarter)
    quarters = (known.groupBy(*quarter).agg(F.sum("n").alias("all_n"), F.sum("o").alias("all_o"))
                .withColumn("number", F.row_number().over(order)))
    numbered = known.join(quarters, quarter)
    later = numbered.select((F.col("number") + 1).alias("number"), *segment, F.lit(0).alias("n"), F.lit(0).alias("o"),
                            F.col("n").alias("n0"), F.col("o").alias("o0"))
    both = (numbered.select("number", *segment, "n", "o", F.lit(0).alias("n0"), F.lit(0).alias("o0")).unionByName(later)
            .groupBy("number", *segment).agg(*(F.sum(c).alias(c) for c in ("n", "o", "n0", "o0"))))
    before = quarters.select((F.col("number") + 1).alias("number"), F.col("all_n").alias("all_n0"), F.col("all_o").alias("all_o0"))

    def rate(orders: str, count: str) -> Column:
        return F.try_divide(F.col(orders).cast("double"), F.col(count))

    now, then = F.coalesce(rate("o", "n"), rate("o0", "n0")), F.coalesce(rate("o0", "n0"), rate("o", "n"))
    share, old_share = rate("n", "all_n"), rate("n0", "all_n0")
    mean = (rate("all_o", "all_n") + rate("all_o0", "all_n0")) / 2
    return both.join(quarters, "number").join(before, "number").select(
        *quarter, *segment, F.col("n").alias("sessions"), F.col("n0").alias("previous_sessions"),
        ((share + old_share) / 2 * (now - then)).alias("rate_effect"),
        ((share - old_share) * ((now + then) / 2 - mean)).alias("mix_effect"))


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH s AS (
  SELECT website_session_id, year(created_at)::INT AS yr, quarter(created_at)::INT AS qtr, {_CHANNEL_SQL} AS c, device_type AS d
  FROM website_sessions),
q AS (
  SELECT yr, qtr, COUNT(DISTINCT s.website_session_id) AS n, COUNT(DISTINCT order_id) AS o,
         row_number() OVER (ORDER BY yr, qtr) AS number
  FROM s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id GROUP BY 1, 2),
g AS (
  SELECT q.number, c, d, COUNT(DISTINCT s.website_session_id) AS n, COUNT(DISTINCT order_id) AS o
  FROM s JOIN q ON q.yr = s.yr AND q.qtr = s.qtr LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id GROUP BY 1, 2, 3),
names AS (SELECT number, c, d FROM g UNION SELECT number + 1, c, d FROM g),
v AS (
  SELECT q.yr, q.qtr, x.c, x.d, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS n0,
         coalesce(a.o / a.n, b.o / b.n) AS r, coalesce(b.o / b.n, a.o / a.n) AS r0,
         coalesce(a.n, 0) / q.n AS w, coalesce(b.n, 0) / p.n AS w0, (q.o / q.n + p.o / p.n) / 2 AS m
  FROM names x JOIN q ON q.number = x.number JOIN q p ON p.number = x.number - 1
  LEFT JOIN g a ON a.number = x.number AND a.c IS NOT DISTINCT FROM x.c AND a.d IS NOT DISTINCT FROM x.d
  LEFT JOIN g b ON b.number = x.number - 1 AND b.c IS NOT DISTINCT FROM x.c AND b.d IS NOT DISTINCT FROM x.d)
SELECT yr, qtr, c AS channel_group, d AS device_type, n AS sessions, n0 AS previous_sessions,
       (w + w0) / 2 * (r - r0) AS rate_effect, (w - w0) * ((r + r0) / 2 - m) AS mix_effect
FROM v
"""
