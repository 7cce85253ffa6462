"""Declared schemas of the web-shop and film-rental tables, and readers for them.

Every table is one Parquet dataset named after the table inside a data folder.
Reads always use the declared schema, so column types never depend on what a
writer happened to infer, and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Web shop: one visit, one page view, one order, one item sold, one refund.
SHOP_SCHEMAS: dict[str, str] = {
    "website_sessions": (
        "website_session_id bigint, created_at timestamp_ntz, user_id bigint, "
        "is_repeat_session int, utm_source string, utm_campaign string, "
        "utm_content string, device_type string, http_referer string"
    ),
    "website_pageviews": (
        "website_pageview_id bigint, created_at timestamp_ntz, "
        "website_session_id bigint, pageview_url string"
    ),
    "shop_orders": (
        "order_id bigint, created_at timestamp_ntz, website_session_id bigint, "
        "primary_product_id bigint, items_purchased int, "
        "price_usd decimal(12,2), cogs_usd decimal(12,2)"
    ),
    "order_items": (
        "order_item_id bigint, created_at timestamp_ntz, order_id bigint, "
        "product_id bigint, is_primary_item int, "
        "price_usd decimal(12,2), cogs_usd decimal(12,2)"
    ),
    "order_item_refunds": (
        "order_item_refund_id bigint, created_at timestamp_ntz, "
        "order_item_id bigint, refund_amount_usd decimal(12,2)"
    ),
}

# Film rental: titles, copies, staff, addresses, customers, rentals, payments.
RENTAL_SCHEMAS: dict[str, str] = {
    "film": (
        "film_id bigint, title string, description string, release_year int, "
        "rating string, rental_rate decimal(12,2), replacement_cost decimal(12,2), "
        "length_minutes int, category_id bigint, category_name string, "
        "special_features array<string>"
    ),
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "staff": (
        "staff_id bigint, first_name string, last_name string, email string, "
        "store_id bigint, store_address_id bigint, active int"
    ),
    "address": (
        "address_id bigint, address string, address2 string, district string, "
        "city_id bigint, city string, country_id bigint, country string, "
        "postal_code string"
    ),
    "rental_customer": (
        "customer_id bigint, store_id bigint, first_name string, last_name string, "
        "email string, address_id bigint, active int, create_date timestamp_ntz"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
        "customer_id bigint, return_date timestamp_ntz, staff_id bigint"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(12,2), payment_date timestamp_ntz"
    ),
}

BOARD_SCHEMAS: dict[str, str] = {
    "advisor": "advisor_id bigint, first_name string, last_name string",
    "investor": "investor_id bigint, first_name string, last_name string, company_name string",
    "actor_award": (
        "actor_award_id bigint, actor_id bigint, first_name string, last_name string, awards string"
    ),
}

SCHEMAS: dict[str, str] = {**SHOP_SCHEMAS, **RENTAL_SCHEMAS, **BOARD_SCHEMAS}


def key_column(table: str) -> str:
    """The identifying column of a table: always its first declared column."""
    return SCHEMAS[table].split(",", 1)[0].split()[0]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_stream(spark: SparkSession, path: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files with its declared schema.

    ``path`` is a folder that new Parquet files land in, or a glob pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_glob(data_dir: str, table: str) -> str:
    """A glob that matches a table's Parquet file or folder as a stream source."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


class Tables:
    """Lazily read tables of one data folder, one attribute per table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.data_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.website_sessions

    @cached_property
    def pageviews(self) -> DataFrame:
        return self.website_pageviews

    @cached_property
    def orders(self) -> DataFrame:
        return self.shop_orders

    @cached_property
    def items(self) -> DataFrame:
        return self.order_items

    @cached_property
    def refunds(self) -> DataFrame:
        return self.order_item_refunds
