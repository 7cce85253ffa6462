"""Film-rental reports over staff, stores, inventory, customers, rentals and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.operators import rental as rn
from clickcart.plans.common import tables


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names, emails (NULL kept) and stores."""
    return tables(spark, data_dir).staff.select("first_name", "last_name", "email", "store_id")


STAFF_DIRECTORY_SQL = "SELECT first_name, last_name, email, store_id FROM staff"


def inventory_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies held per store."""
    inv = tables(spark, data_dir).inventory
    return inv.groupBy("store_id").agg(F.count(F.lit(1)).alias("inventory_items"))


INVENTORY_BY_STORE_SQL = "SELECT store_id, COUNT(*) AS inventory_items FROM inventory GROUP BY 1"


def active_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per store; a store without any has no row."""
    c = tables(spark, data_dir).rental_customer
    return (c.where(F.col("active") == 1).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("active_customers")))


ACTIVE_CUSTOMERS_BY_STORE_SQL = """
SELECT store_id, COUNT(*) AS active_customers FROM rental_customer WHERE active = 1 GROUP BY 1
"""


def customer_email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an email on file; equal addresses count each time."""
    c = tables(spark, data_dir).rental_customer
    return c.agg(F.count("email").alias("emails"))


CUSTOMER_EMAIL_COUNT_SQL = "SELECT COUNT(email) AS emails FROM rental_customer"


def unique_films_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films stocked per store."""
    inv = tables(spark, data_dir).inventory
    return inv.groupBy("store_id").agg(F.count_distinct("film_id").alias("unique_films"))


UNIQUE_FILMS_BY_STORE_SQL = """
SELECT store_id, COUNT(DISTINCT film_id) AS unique_films FROM inventory GROUP BY 1
"""


def unique_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film category names, stocked or not."""
    film = tables(spark, data_dir).film
    return film.agg(F.count_distinct("category_name").alias("unique_categories"))


UNIQUE_CATEGORY_COUNT_SQL = "SELECT COUNT(DISTINCT category_name) AS unique_categories FROM film"


def replacement_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and average replacement cost over film titles."""
    film = tables(spark, data_dir).film
    cost = F.col("replacement_cost")
    return film.agg(F.min(cost).alias("least_expensive"), F.max(cost).alias("most_expensive"),
                    ratio(F.sum(cost), F.count(cost)).alias("average_replacement_cost"))


REPLACEMENT_COST_STATS_SQL = """
SELECT MIN(replacement_cost) AS least_expensive, MAX(replacement_cost) AS most_expensive,
       SUM(replacement_cost)::DOUBLE / NULLIF(COUNT(replacement_cost), 0) AS average_replacement_cost
FROM film
"""


def payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest payment, fees included, each payment id once."""
    p = rn.unique_payments(tables(spark, data_dir).payment)
    amount = F.col("amount")
    return p.agg(ratio(F.sum(amount), F.count(amount)).alias("average_payment"),
                 F.max(amount).alias("max_payment"))


PAYMENT_STATS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT SUM(amount)::DOUBLE / NULLIF(COUNT(amount), 0) AS average_payment, MAX(amount) AS max_payment
FROM p
"""


def rentals_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per customer id found in rental, most first, no limit."""
    r = tables(spark, data_dir).rental
    return (r.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_rentals"))
            .orderBy(F.desc("number_of_rentals")))


RENTALS_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS number_of_rentals FROM rental GROUP BY 1
"""


def store_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff member (all are reported as managers) with their store's address."""
    t = tables(spark, data_dir)
    return rn.staff_with_store_address(t.staff, t.address)


STORE_MANAGERS_SQL = """
SELECT s.staff_id, s.first_name AS manager_first_name, s.last_name AS manager_last_name,
       a.address, a.district, a.city, a.country
FROM staff s LEFT JOIN address a ON a.address_id = s.store_address_id
"""


def inventory_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each copy with its film's title, rating, rental rate and replacement cost."""
    t = tables(spark, data_dir)
    return (rn.inventory_with_film(t.inventory, t.film, "inner")
            .select("store_id", "inventory_id", "title", "rating", "rental_rate",
                    "replacement_cost"))


INVENTORY_DETAIL_SQL = """
SELECT i.store_id, i.inventory_id, f.title, f.rating, f.rental_rate, f.replacement_cost
FROM inventory i JOIN film f ON f.film_id = i.film_id
"""


def inventory_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies per store and rating; copies of missing or unrated films under NULL."""
    t = tables(spark, data_dir)
    return (rn.inventory_with_film(t.inventory, t.film.select("film_id", "rating"), "left")
            .groupBy("store_id", "rating").agg(F.count(F.lit(1)).alias("inventory_items")))


INVENTORY_BY_RATING_SQL = """
SELECT i.store_id, f.rating, COUNT(*) AS inventory_items
FROM inventory i LEFT JOIN film f ON f.film_id = i.film_id
GROUP BY 1, 2
"""


def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with store, active flag, street address, city and country."""
    t = tables(spark, data_dir)
    return rn.customers_with_address(t.rental_customer, t.address)


CUSTOMER_ADDRESSES_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.store_id, c.active, a.address, a.city, a.country
FROM rental_customer c LEFT JOIN address a ON a.address_id = c.address_id
"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid rentals and payments per customer name, most valuable first."""
    t = tables(spark, data_dir)
    return rn.lifetime_value(t.rental_customer, t.rental, t.payment)


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT c.first_name, c.last_name, COUNT(*) AS lifetime_rentals, SUM(p.amount) AS total_rental_amount
FROM rental_customer c
JOIN rental r ON r.customer_id = c.customer_id
JOIN p ON p.rental_id = r.rental_id
GROUP BY 1, 2
"""


def customer_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers, paid rentals and payments per country of the customer's address."""
    t = tables(spark, data_dir)
    return rn.value_by_country(t.rental_customer, t.address, t.rental, t.payment)


CUSTOMER_VALUE_BY_COUNTRY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT a.country, COUNT(DISTINCT c.customer_id) AS customers,
       COUNT(DISTINCT r.rental_id) AS paid_rentals, SUM(p.amount) AS total_amount
FROM p
JOIN rental r ON r.rental_id = p.rental_id
JOIN rental_customer c ON c.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
GROUP BY 1
"""


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: copies held, distinct films and active customers."""
    t = tables(spark, data_dir)
    return rn.store_profile(t.inventory, t.rental_customer)


STORE_PROFILE_SQL = """
WITH stock AS (SELECT store_id, COUNT(*) AS inventory_items, COUNT(DISTINCT film_id) AS unique_films
               FROM inventory GROUP BY 1),
act AS (SELECT store_id, COUNT(*) FILTER (WHERE active = 1) AS active_customers
        FROM rental_customer GROUP BY 1)
SELECT COALESCE(stock.store_id, act.store_id) AS store_id,
       COALESCE(inventory_items, 0) AS inventory_items, COALESCE(unique_films, 0) AS unique_films,
       COALESCE(active_customers, 0) AS active_customers
FROM stock FULL OUTER JOIN act ON act.store_id = stock.store_id
"""


def replacement_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and replacement-cost exposure per store and film category, largest first."""
    t = tables(spark, data_dir)
    return rn.exposure_by_category(t.inventory, t.film)


REPLACEMENT_COST_BY_CATEGORY_SQL = """
SELECT i.store_id, f.category_id, f.category_name, COUNT(*) AS number_of_films,
       SUM(f.replacement_cost)::DOUBLE / NULLIF(COUNT(f.replacement_cost), 0) AS avg_replacement_cost,
       SUM(f.replacement_cost) AS total_replacement_cost
FROM inventory i LEFT JOIN film f ON f.film_id = i.film_id
GROUP BY 1, 2, 3
"""


def film_rental_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, rentals and rentals per copy per store and film category, so that
    replacement-cost exposure can be weighed against how much the stock is used."""
    t = tables(spark, data_dir)
    return rn.rental_turnover(t.inventory, t.film, t.rental)


FILM_RENTAL_TURNOVER_SQL = """
WITH r AS (SELECT inventory_id, COUNT(*) AS rentals FROM rental GROUP BY 1)
SELECT i.store_id, f.category_name, COUNT(*) AS copies,
       CAST(COALESCE(SUM(r.rentals), 0) AS BIGINT) AS rentals,
       COALESCE(SUM(r.rentals), 0)::DOUBLE / COUNT(*) AS rentals_per_copy
FROM inventory i
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN r ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def staff_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments taken and their amount per staff member and month of payment, each
    payment id once; staff ids missing from the staff table keep NULL names."""
    t = tables(spark, data_dir)
    return rn.payments_by_staff(t.payment, t.staff)


STAFF_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT p.staff_id, s.first_name, s.last_name,
       CAST(year(p.payment_date) AS INT) AS yr, CAST(month(p.payment_date) AS INT) AS mo,
       COUNT(*) AS payments, SUM(p.amount) AS amount
FROM p LEFT JOIN staff s ON s.staff_id = p.staff_id
GROUP BY 1, 2, 3, 4, 5
"""
