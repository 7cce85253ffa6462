"""Small made-up shop and rental tables full of edge cases, for comparing every
report with its SQL.

All rows are invented for the tests. They keep every promise the real tables
make (unique ids, non-NULL required columns, repeated pageview and payment
rows being exact copies) and otherwise aim at the corners: sessions at
midnight and one second later on the report boundaries, orders on the day
after their session, users whose first session lies before a window, NULL
sources, referrers, users and URLs, orders holding the same product twice,
items refunded twice, copies of missing films, namesake customers, rentals
paid twice and payments loaded twice.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from clickcart.sources.tables import table_path

# Dates the reports cut on; sessions cluster around them.
BOUNDARIES = ["2012-04-01", "2012-06-14", "2012-06-19", "2012-07-28", "2012-08-05", "2012-09-05",
              "2012-09-10", "2012-10-06", "2012-10-27", "2012-11-10", "2012-11-17", "2012-11-27",
              "2012-12-23", "2013-01-01", "2013-01-04", "2013-01-06", "2013-02-01", "2013-03-01",
              "2013-04-05", "2013-04-06", "2013-04-10", "2013-09-15", "2013-11-15", "2014-01-01",
              "2014-10-15", "2014-11-01", "2014-11-05", "2014-11-08", "2014-12-05"]

URLS = ["/home", "/lander-1", "/products", "/the-classic-cuddle-bear", "/the-sweetheart-bunny",
        "/the-party-panda", "/the-pocket-koala", "/cart", "/shipping", "/billing", "/billing-2",
        "/thank-you-for-your-order", None]
LANDINGS = ["/home", "/lander-1", "/products", None]
SOURCES = [("gsearch", "nonbrand", None), ("gsearch", "brand", None),
           ("bsearch", "nonbrand", None), ("bsearch", "brand", None),
           ("socialbook", "pilot", None), (None, None, "https://www.gsearch.example"),
           (None, None, "https://www.bsearch.example"), (None, None, None),
           (None, None, "https://www.blog.example"), ("gsearch", None, "https://www.gsearch.example")]

TS = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)


def _write(folder: str, table: str, fields: list[tuple[str, pa.DataType]], rows: list[tuple]):
    columns = list(zip(*rows)) if rows else [() for _ in fields]
    arrays = {name: pa.array(list(values), kind) for (name, kind), values in zip(fields, columns)}
    pq.write_table(pa.table(arrays), table_path(folder, table))


def _moment(rng: random.Random) -> dt.datetime:
    day = dt.datetime.fromisoformat(rng.choice(BOUNDARIES))
    shape = rng.random()
    if shape < 0.15:
        return day  # midnight exactly
    if shape < 0.25:
        return day + dt.timedelta(seconds=1)
    if shape < 0.35:
        return day - dt.timedelta(minutes=1)  # 23:59 the day before
    return day + dt.timedelta(days=rng.randint(-3, 3), minutes=rng.randint(0, 1439))


def write_shop(folder: str, seed: int = 11) -> None:
    rng = random.Random(seed)
    sessions, pageviews, orders, items, refunds = [], [], [], [], []
    seen_users: set[int] = set()
    pageview_id, order_id, item_id, refund_id = 1, 1, 1, 1
    # Named cases: a new session at 23:59 and its repeat two minutes later (a gap of one
    # day); a user whose first session precedes the repeat window; two single-page
    # sessions of the landing test, one per arm; sessions just before and at the
    # moment from which rows count as new in the session fact table.
    named = {dt.datetime.fromisoformat(when): (user, repeat, url) for user, when, repeat, url in [
        (500, "2014-03-10 23:59:00", 0, "/home"), (500, "2014-03-11 00:01:00", 1, "/home"),
        (501, "2013-12-31 12:00:00", 0, "/home"), (501, "2014-02-01 12:00:00", 1, "/home"),
        (502, "2012-07-01 10:00:00", 0, "/lander-1"), (503, "2012-07-02 10:00:00", 0, "/home"),
        (504, "2015-02-28 23:59:00", 0, "/home"), (504, "2015-03-01 00:00:00", 1, "/home")]}
    starts = sorted([_moment(rng) for _ in range(420)] + list(named))
    for sid, start in enumerate(starts, start=1):
        if start in named:
            user, repeat, url = named[start]
            sessions.append((sid, start, user, repeat, "gsearch", "nonbrand", None, "desktop",
                             "https://www.gsearch.example"))
            pageviews.append((pageview_id, start, sid, url))
            pageview_id += 1
            continue
        user = rng.choice([None] + list(range(1, 160)))
        repeat = 1 if user in seen_users else 0
        if user is not None:
            seen_users.add(user)
        if rng.random() < 0.05:
            repeat = 1 - repeat  # a repeat without a new session, or a second new one
        source, campaign, referer = rng.choice(SOURCES)
        sessions.append((sid, start, user, repeat, source, campaign,
                         rng.choice([None, "g_ad_1", "b_ad_2"]),
                         rng.choice(["desktop", "mobile"]), referer))
        views = rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 6])
        for v in range(views):
            url = rng.choice(LANDINGS) if v == 0 else rng.choice(URLS)
            row = (pageview_id, start + dt.timedelta(seconds=30 * v + 1), sid, url)
            pageviews.append(row)
            if rng.random() < 0.06:
                pageviews.append(row)  # a copy of the same pageview
            pageview_id += rng.choice([1, 1, 2])  # ids with gaps
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            when = start + dt.timedelta(minutes=rng.choice([5, 30, 24 * 60]))
            primary = rng.randint(1, 4)
            extra = rng.choice([None, None, 1, 2, 3, 4])  # may repeat the primary product
            lines = [(primary, 1)] + ([(extra, 0)] if extra is not None else [])
            price = Decimal(0)
            cogs = Decimal(0)
            for product, is_primary in lines:
                p = Decimal(rng.choice(["49.99", "59.99", "29.99", "45.99"]))
                c = (p * Decimal("0.4")).quantize(Decimal("0.01"))
                items.append((item_id, when, order_id, product, is_primary, p, c))
                for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):  # some refunded twice
                    refunds.append((refund_id, when + dt.timedelta(days=rng.randint(0, 40)),
                                    item_id, p))
                    refund_id += 1
                item_id += 1
                price += p
                cogs += c
            orders.append((order_id, when, sid, primary, len(lines), price, cogs))
            order_id += 1
    orders.append((order_id, starts[0], 99999, 1, 1, Decimal("9.99"), Decimal("3.00")))  # no session
    rng.shuffle(pageviews)
    _write(folder, "website_sessions",
           [("website_session_id", pa.int64()), ("created_at", TS), ("user_id", pa.int64()),
            ("is_repeat_session", pa.int32()), ("utm_source", pa.string()),
            ("utm_campaign", pa.string()), ("utm_content", pa.string()),
            ("device_type", pa.string()), ("http_referer", pa.string())], sessions)
    _write(folder, "website_pageviews",
           [("website_pageview_id", pa.int64()), ("created_at", TS),
            ("website_session_id", pa.int64()), ("pageview_url", pa.string())], pageviews)
    _write(folder, "shop_orders",
           [("order_id", pa.int64()), ("created_at", TS), ("website_session_id", pa.int64()),
            ("primary_product_id", pa.int64()), ("items_purchased", pa.int32()),
            ("price_usd", MONEY), ("cogs_usd", MONEY)], orders)
    _write(folder, "order_items",
           [("order_item_id", pa.int64()), ("created_at", TS), ("order_id", pa.int64()),
            ("product_id", pa.int64()), ("is_primary_item", pa.int32()),
            ("price_usd", MONEY), ("cogs_usd", MONEY)], items)
    _write(folder, "order_item_refunds",
           [("order_item_refund_id", pa.int64()), ("created_at", TS),
            ("order_item_id", pa.int64()), ("refund_amount_usd", MONEY)], refunds)


def write_rental(folder: str, seed: int = 12) -> None:
    rng = random.Random(seed)
    categories = [(1, "Action"), (2, "Comedy"), (3, "Drama"), (4, None)]
    films = []
    for fid in range(1, 25):
        cat_id, cat = rng.choice(categories)
        films.append((fid, f"FILM {fid}", None, 2006, rng.choice(["G", "PG", "R", None]),
                      Decimal(rng.choice(["0.99", "2.99", "4.99"])),
                      Decimal(rng.choice(["9.99", "19.99", "29.99"])), rng.randint(60, 180),
                      cat_id, cat, rng.choice([[], ["Trailers"], ["Trailers", "Commentaries"]])))
    addresses = [(aid, f"{aid} Main St", None, rng.choice(["North", "South"]), aid,
                  f"City {aid}", aid % 3, ["Canada", "Chile", "Japan"][aid % 3], None)
                 for aid in range(1, 13)]
    staff = [(1, "Mike", "Hillyer", "mike@store.example", 1, 1, 1),
             (2, "Jon", "Stephens", None, 2, 2, 1),
             (3, "Ann", "Lee", "ann@store.example", 2, 2, 0)]
    inventory = [(iid, rng.randint(1, 24) if iid != 7 else 999, rng.choice([1, 2, 3]))
                 for iid in range(1, 70)]  # copy 7 names a missing film; store 3 has no staff
    names = [("Mary", "Smith"), ("Mary", "Smith"), ("Linda", "Jones"), ("Ann", "Lee")]
    customers = []
    for cid in range(1, 36):
        first, last = names[cid - 1] if cid <= len(names) else (f"C{cid}", f"L{cid % 7}")
        customers.append((cid, rng.choice([1, 2]), first, last,
                          None if cid % 6 == 0 else f"c{cid}@mail{cid % 3}.example",
                          rng.choice([1, 2, 3, 4, 99]), rng.choice([0, 1, 1]),
                          dt.datetime(2006, 2, 14, 22, 4, 36)))
    rentals, payments = [], []
    payment_id = 1
    for rid in range(1, 170):
        when = dt.datetime(2005, 5, 24) + dt.timedelta(hours=7 * rid)
        cid = rng.randint(1, 37)  # 36 and 37 are unknown customers
        rentals.append((rid, when, rng.randint(1, 72), cid,
                        None if rid % 9 == 0 else when + dt.timedelta(days=3), rng.choice([1, 2])))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):  # some rentals paid twice
            row = (payment_id, cid, rng.choice([1, 2]), rid,
                   Decimal(rng.choice(["0.99", "2.99", "4.99", "5.99"])), when)
            payments.append(row)
            if rng.random() < 0.07:
                payments.append(row)  # the same payment loaded twice
            payment_id += 1
    payments.append((payment_id, 3, 1, None, Decimal("1.00"), dt.datetime(2005, 6, 1)))
    _write(folder, "film",
           [("film_id", pa.int64()), ("title", pa.string()), ("description", pa.string()),
            ("release_year", pa.int32()), ("rating", pa.string()), ("rental_rate", MONEY),
            ("replacement_cost", MONEY), ("length_minutes", pa.int32()),
            ("category_id", pa.int64()), ("category_name", pa.string()),
            ("special_features", pa.list_(pa.string()))], films)
    _write(folder, "inventory",
           [("inventory_id", pa.int64()), ("film_id", pa.int64()), ("store_id", pa.int64())],
           inventory)
    _write(folder, "staff",
           [("staff_id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
            ("email", pa.string()), ("store_id", pa.int64()), ("store_address_id", pa.int64()),
            ("active", pa.int32())], staff)
    _write(folder, "address",
           [("address_id", pa.int64()), ("address", pa.string()), ("address2", pa.string()),
            ("district", pa.string()), ("city_id", pa.int64()), ("city", pa.string()),
            ("country_id", pa.int64()), ("country", pa.string()), ("postal_code", pa.string())],
           addresses)
    _write(folder, "rental_customer",
           [("customer_id", pa.int64()), ("store_id", pa.int64()), ("first_name", pa.string()),
            ("last_name", pa.string()), ("email", pa.string()), ("address_id", pa.int64()),
            ("active", pa.int32()), ("create_date", TS)], customers)
    _write(folder, "rental",
           [("rental_id", pa.int64()), ("rental_date", TS), ("inventory_id", pa.int64()),
            ("customer_id", pa.int64()), ("return_date", TS), ("staff_id", pa.int64())], rentals)
    _write(folder, "payment",
           [("payment_id", pa.int64()), ("customer_id", pa.int64()), ("staff_id", pa.int64()),
            ("rental_id", pa.int64()), ("amount", MONEY), ("payment_date", TS)], payments)


def write_board(folder: str) -> None:
    names = [("first_name", pa.string()), ("last_name", pa.string())]
    _write(folder, "advisor", [("advisor_id", pa.int64()), *names],
           [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", None)])
    _write(folder, "investor", [("investor_id", pa.int64()), *names, ("company_name", pa.string())],
           [(1, "Ann", "Lee", "Acme"), (2, "Cy", "Roe", None), (3, "Cy", "Roe", "Beta"), (4, "Di", "Fox", None),
            (5, "Ed", "Orr", "Acme"), (6, "Ed", "Orr", "Beta"), (7, "Bo", None, None), (8, "Bo", None, "Acme")])
    _write(folder, "actor_award",
           [("actor_award_id", pa.int64()), ("actor_id", pa.int64()), *names, ("awards", pa.string())],
           [(1, 5, "Flo", "Kay", "Emmy, Oscar, Tony "), (2, None, "Gus", "Ray", "Emmy, Oscar, Tony"),
            (3, 6, "Hal", "Day", "Oscar, Tony"), (4, None, "Ida", "May", None), (5, 7, "Jo", "Poe", "Tony")])


def write_all(folder: str) -> str:
    write_board(folder)
    write_shop(folder)
    write_rental(folder)
    return folder
