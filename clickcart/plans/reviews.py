"""Review jobs: one headline report returned, supporting reports written beside it.

Each review computes its headline report lazily and writes the supporting
reports as Parquet under ``<output root>/<review>/<input tag>/<report>``,
replacing earlier outputs, so a rerun after a stop leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio, window_filter
from clickcart.operators import landing as lp
from clickcart.operators.sessions import segment_measures, session_metrics, session_orders
from clickcart.plans import (channels, funnels, landing, paths, products, rental, retention,
                             trends)
from clickcart.plans.common import (SESSION_ID, month_grain, run_concurrently, tables,
                                    write_report)
from clickcart.plans.facts import job_dir

Report = Callable[[SparkSession, str], DataFrame]


def _write_all(spark: SparkSession, data_dir: str, review: str,
               reports: Mapping[str, Report | DataFrame], out_dir: str | None) -> str:
    root = job_dir(spark, review, data_dir, out_dir)

    def writer(name: str, report: Report | DataFrame) -> Callable[[], str]:
        def write() -> str:
            df = report if isinstance(report, DataFrame) else report(spark, data_dir)
            return write_report(df, root, name)
        return write

    run_concurrently(writer(name, report) for name, report in reports.items())
    return root


def board_growth_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarterly volume, efficiency and orders by channel over the whole history.

    Writes the quarterly channel conversion, monthly product margin, monthly
    products-page clickthrough and cross-sell reports.
    """
    _write_all(spark, data_dir, "board_growth_review", {
        "quarterly_channel_conversion": channels.quarterly_channel_conversion,
        "monthly_product_margin": products.monthly_product_margin,
        "monthly_page_clickthrough": paths.monthly_page_clickthrough,
        "cross_sell_matrix": products.cross_sell_matrix,
    }, out_dir)
    q = channels.quarterly_channel_facts(spark, data_dir)
    return (q.select("yr", "qtr", "sessions", "orders",
                     ratio("orders", "sessions").alias("session_to_order_conv_rate"),
                     ratio("revenue", "orders").alias("revenue_per_order"),
                     ratio("revenue", "sessions").alias("revenue_per_session"),
                     *[f"{c}_orders" for c in channels.FIVE_CHANNELS])
            .orderBy("yr", "qtr"))


BOARD_GROWTH_REVIEW_SQL = (
    "SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(quarter(s.created_at) AS INT) AS qtr,\n"
    "  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,\n"
    "  COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id)"
    " AS session_to_order_conv_rate,\n"
    "  SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS revenue_per_order,\n"
    "  SUM(o.price_usd)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS revenue_per_session,\n"
    + ",\n".join(f"  COUNT(DISTINCT CASE WHEN {cond} THEN o.order_id END) AS {name}_orders"
                 for name, cond in channels._FIVE_CHANNEL_CASES.items())
    + "\nFROM website_sessions s\n"
      "LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id\n"
      "GROUP BY 1, 2\n")


def mid_year_growth_review(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Monthly overall and gsearch sessions, orders and conversion before 2012-11-27.

    Writes the campaign, device and channel splits, the landing test's
    conversion and lift, the landing funnel rates and the billing test.
    """
    _write_all(spark, data_dir, "mid_year_growth_review", {
        "monthly_campaign_split": channels.monthly_campaign_split,
        "monthly_device_split": channels.monthly_device_split,
        "monthly_channel_volume": channels.monthly_channel_volume,
        "landing_test_conversion": landing.landing_test_conversion,
        "landing_test_lift": landing.landing_test_lift,
        "landing_funnel_click_rates": funnels.landing_funnel_click_rates,
        "billing_test_revenue": landing.billing_test_revenue,
    }, out_dir)
    t = tables(spark, data_dir)
    s = t.sessions.where(window_filter(lt="2012-11-27")).select(SESSION_ID, "created_at",
                                                                 "utm_source")
    facts = session_orders(s, t.orders)
    m = session_metrics(facts, month_grain(),
                        segment_measures({"gsearch": F.col("utm_source") == "gsearch"}))
    return (m.select("yr", "mo", "sessions", "orders",
                     ratio("orders", "sessions").alias("conversion_rate"),
                     "gsearch_sessions", "gsearch_orders")
            .orderBy("yr", "mo"))


MID_YEAR_GROWTH_REVIEW_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conversion_rate,
  COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' THEN s.website_session_id END) AS gsearch_sessions,
  COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' THEN o.order_id END) AS gsearch_orders
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
"""


def direct_traffic_review(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Monthly brand, direct and organic sessions relative to paid nonbrand before
    2012-12-23 (channels by campaign). Writes the referrer breakdown and the
    first-match classified share report."""
    _write_all(spark, data_dir, "direct_traffic_review", {
        "referrer_breakdown": channels.referrer_breakdown,
        "monthly_channel_share_classified": channels.monthly_channel_share_classified,
    }, out_dir)
    return channels.monthly_channel_share(spark, data_dir)


DIRECT_TRAFFIC_REVIEW_SQL = channels.MONTHLY_CHANNEL_SHARE_SQL


def landing_page_test_review(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Bounce rate of '/home' versus '/lander-1' in the landing test. Writes the launch
    point, each test session's landing page and the bounced sessions."""
    landings = landing.test_landings(spark, data_dir)
    _write_all(spark, data_dir, "landing_page_test_review", {
        "page_first_seen": landing.page_first_seen,
        "session_landing_pages": landings.select(SESSION_ID, "landing_page"),
        "bounced_sessions": lp.bounced_sessions(landings),
    }, out_dir)
    return lp.bounce_rate(landings, by=["landing_page"])


LANDING_PAGE_TEST_REVIEW_SQL = landing.LANDING_TEST_BOUNCE_SQL


def product_pathing_review(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Checkout click rates after each of the first two product pages. Writes product-page
    conversion, the next-page summary and the product funnel counts."""
    _write_all(spark, data_dir, "product_pathing_review", {
        "product_page_conversion": paths.product_page_conversion,
        "next_page_summary": paths.next_page_summary,
        "product_funnel_counts": paths.product_funnel_counts,
    }, out_dir)
    return paths.product_funnel_click_rates(spark, data_dir)


PRODUCT_PATHING_REVIEW_SQL = paths.PRODUCT_FUNNEL_CLICK_RATES_SQL


def product_launch_review(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Monthly orders, conversion and orders per primary product around the second
    product's launch. Writes the sales summary, sales by product and monthly sales."""
    _write_all(spark, data_dir, "product_launch_review", {
        "sales_summary": products.sales_summary,
        "sales_by_primary_product": products.sales_by_primary_product,
        "monthly_sales": products.monthly_sales,
    }, out_dir)
    return products.product_launch_trend(spark, data_dir)


PRODUCT_LAUNCH_REVIEW_SQL = products.PRODUCT_LAUNCH_TREND_SQL


def refund_rate_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly share of items refunded per product. Writes the item refund detail."""
    _write_all(spark, data_dir, "refund_rate_review", {
        "item_refund_detail": products.item_refund_detail,
    }, out_dir)
    return products.monthly_refund_rates(spark, data_dir)


def repeat_visitor_review(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Users new in the 2014 window by number of repeat sessions. Writes the session
    pairs, days to second session and their summary, and the channel and conversion
    reports of new versus repeat sessions."""
    _write_all(spark, data_dir, "repeat_visitor_review", {
        "repeat_session_pairs": retention.repeat_session_pairs,
        "days_to_second_session": retention.days_to_second_session,
        "time_to_repeat_stats": retention.time_to_repeat_stats,
        "new_vs_repeat_channels": channels.new_vs_repeat_channels,
        "new_vs_repeat_conversion": retention.new_vs_repeat_conversion,
    }, out_dir)
    return retention.repeat_visit_histogram(spark, data_dir)


REPEAT_VISITOR_REVIEW_SQL = retention.REPEAT_VISIT_HISTOGRAM_SQL


def seasonality_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average sessions per hour for each weekday in autumn 2013. Writes monthly and
    Sunday-based weekly volume before 2013-01-01."""
    _write_all(spark, data_dir, "seasonality_review", {
        "monthly_volume": trends.monthly_volume,
        "weekly_volume": trends.weekly_volume,
    }, out_dir)
    return trends.hour_weekday_profile(spark, data_dir)


SEASONALITY_REVIEW_SQL = trends.HOUR_WEEKDAY_PROFILE_SQL


def checkout_funnel_review(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Step-to-step click rates of the August 2012 gsearch nonbrand checkout funnel.
    Writes the per-session step flags and the step counts."""
    _write_all(spark, data_dir, "checkout_funnel_review", {
        "funnel_session_flags": funnels.funnel_session_flags,
        "funnel_counts": funnels.funnel_counts,
    }, out_dir)
    return funnels.funnel_click_rates(spark, data_dir)


CHECKOUT_FUNNEL_REVIEW_SQL = funnels.FUNNEL_CLICK_RATES_SQL


def home_bounce_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bounce rate of sessions landing on '/home' among pageviews before 2012-06-14.
    Writes the '/home' landing sessions and those that bounced."""
    _write_all(spark, data_dir, "home_bounce_review", {
        "home_session_landing_pages": landing.home_session_landing_pages,
        "home_bounced_sessions": landing.home_bounced_sessions,
    }, out_dir)
    return landing.bounce_rate(spark, data_dir)


HOME_BOUNCE_REVIEW_SQL = landing.BOUNCE_RATE_SQL


def rental_inventory_review(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Per store: copies, distinct films and active customers. Writes the staff
    directory, email count, category count, cost and payment statistics and
    rentals per customer."""
    _write_all(spark, data_dir, "rental_inventory_review", {
        "staff_directory": rental.staff_directory,
        "customer_email_count": rental.customer_email_count,
        "unique_category_count": rental.unique_category_count,
        "replacement_cost_stats": rental.replacement_cost_stats,
        "payment_stats": rental.payment_stats,
        "rentals_by_customer": rental.rentals_by_customer,
    }, out_dir)
    return rental.store_profile(spark, data_dir)


RENTAL_INVENTORY_REVIEW_SQL = rental.STORE_PROFILE_SQL


def rental_exposure_review(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Replacement-cost exposure per store and category, largest first. Writes store
    managers, inventory detail, inventory by rating, customer addresses and
    lifetime value."""
    _write_all(spark, data_dir, "rental_exposure_review", {
        "store_managers": rental.store_managers,
        "inventory_detail": rental.inventory_detail,
        "inventory_by_rating": rental.inventory_by_rating,
        "customer_addresses": rental.customer_addresses,
        "customer_lifetime_value": rental.customer_lifetime_value,
    }, out_dir)
    return rental.replacement_cost_by_category(spark, data_dir)


RENTAL_EXPOSURE_REVIEW_SQL = rental.REPLACEMENT_COST_BY_CATEGORY_SQL
