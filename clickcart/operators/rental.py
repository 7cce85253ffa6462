"""Film-rental reports: staff, stores, inventory, customers and payments.

Payments can be loaded twice (rows equal in ``payment_id`` are copies), so every
report that sums or averages payments first keeps one row per payment id.
Joins to the small fixed tables (film, staff, address) are left to Catalyst,
which broadcasts them by their measured size; the growing tables (rental,
payment, customers) are reduced by aggregation before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per payment id."""
    return payment.dropDuplicates(["payment_id"])


def staff_with_store_address(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Every staff row with its store's street address; NULLs when the address is missing."""
    a = address.select(F.col("address_id").alias("store_address_id"), "address", "district",
                       "city", "country")
    return (staff.join(a, "store_address_id", "left")
            .select("staff_id", F.col("first_name").alias("manager_first_name"),
                    F.col("last_name").alias("manager_last_name"),
                    "address", "district", "city", "country"))


def inventory_with_film(inventory: DataFrame, film: DataFrame, how: str = "inner") -> DataFrame:
    """Copies joined to their film (``inner`` drops copies of missing films)."""
    return inventory.join(film, "film_id", how)


def customers_with_address(customers: DataFrame, address: DataFrame) -> DataFrame:
    """Every customer with street address, city and country (NULL when missing)."""
    a = address.select("address_id", "address", "city", "country")
    return (customers.join(a, "address_id", "left")
            .select("customer_id", "first_name", "last_name", "store_id", "active",
                    "address", "city", "country"))


def paid_rentals(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """One row per rental with at least one payment: customer, payment rows and amount."""
    per_rental = (unique_payments(payment).where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id")
                  .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    return per_rental.join(rental.select("rental_id", "customer_id"), "rental_id", "inner")


def lifetime_value(customers: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Paid rentals (one per payment) and payments per customer name, largest first.

    Namesakes merge because the grouping key is the name, as the report asks.
    """
    per_customer = (paid_rentals(payment, rental)
                    .groupBy("customer_id")
                    .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount")))
    return (customers.select("customer_id", "first_name", "last_name")
            .join(per_customer, "customer_id", "inner")
            .groupBy("first_name", "last_name")
            .agg(F.sum("payments").alias("lifetime_rentals"),
                 F.sum("amount").cast("decimal(22,2)").alias("total_rental_amount"))
            .orderBy(F.desc("total_rental_amount")))


def value_by_country(customers: DataFrame, address: DataFrame, rental: DataFrame,
                     payment: DataFrame) -> DataFrame:
    """Paying customers, paid rentals and payments per country of the customer's address."""
    per_customer = (paid_rentals(payment, rental)
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("paid_rentals"), F.sum("amount").alias("amount")))
    located = (customers.select("customer_id", "address_id")
               .join(per_customer, "customer_id", "inner")
               .join(address.select("address_id", "country"), "address_id", "left"))
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("paid_rentals").alias("paid_rentals"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"))


def exposure_by_category(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Copies and their replacement cost per store and film category, largest first."""
    f = film.select("film_id", "category_id", "category_name", "replacement_cost")
    return (inventory.join(f, "film_id", "left")
            .groupBy("store_id", "category_id", "category_name")
            .agg(F.count(F.lit(1)).alias("number_of_films"),
                 F.sum("replacement_cost").alias("total_replacement_cost"),
                 F.count("replacement_cost").alias("_priced"))
            .select("store_id", "category_id", "category_name", "number_of_films",
                    ratio("total_replacement_cost", "_priced").alias("avg_replacement_cost"),
                    "total_replacement_cost")
            .orderBy(F.desc("total_replacement_cost")))


def store_profile(inventory: DataFrame, customers: DataFrame) -> DataFrame:
    """Per store: copies, distinct films and active customers (0 when none)."""
    stock = inventory.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("inventory_items"),
        F.count_distinct("film_id").alias("unique_films"))
    active = (customers.groupBy("store_id")
              .agg(F.count_if(F.col("active") == 1).alias("active_customers")))
    zero = F.lit(0).cast("bigint")
    return (stock.join(active, "store_id", "full")
            .select("store_id",
                    F.coalesce("inventory_items", zero).alias("inventory_items"),
                    F.coalesce("unique_films", zero).alias("unique_films"),
                    F.coalesce("active_customers", zero).alias("active_customers")))


def rental_turnover(inventory: DataFrame, film: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies, rentals and rentals per copy per store and film category.

    Rentals are counted per copy before they meet the inventory, so the join
    carries one row per copy however often it was rented; copies never rented
    count with zero, and copies of missing films form a NULL category.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    zero = F.lit(0).cast("bigint")
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(film.select("film_id", "category_name"), "film_id", "left")
            .join(per_copy, "inventory_id", "left")
            .groupBy("store_id", "category_name")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.coalesce(F.sum("rentals"), zero).alias("rentals"))
            .withColumn("rentals_per_copy", ratio("rentals", "copies")))


def payments_by_staff(payment: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments and amount per staff id and month of payment, with the staff name.

    Payments are folded to (staff, month) before they meet the staff table, so
    the join sees one row per group, not one per payment.
    """
    per_month = (unique_payments(payment)
                 .groupBy("staff_id", F.year("payment_date").alias("yr"),
                          F.month("payment_date").alias("mo"))
                 .agg(F.count(F.lit(1)).alias("payments"),
                      F.sum("amount").cast("decimal(22,2)").alias("amount")))
    return (per_month.join(staff.select("staff_id", "first_name", "last_name"), "staff_id", "left")
            .select("staff_id", "first_name", "last_name", "yr", "mo", "payments", "amount"))
