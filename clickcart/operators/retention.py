"""Repeat visitors: new sessions, the repeat sessions that follow them, and gaps.

A new session is a user's session with ``is_repeat_session = 0``; its repeats
are the same user's later (higher id) sessions flagged as repeats. Users whose
first session lies before the window have no new session in it and drop out.
Where only a count or a minimum per user is needed, the plans compare against
the user's lowest new-session id instead of building (new, repeat) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.operators.spread import spread_join

SESSION_ID = "website_session_id"


def new_and_repeat(sessions: DataFrame, window: Column) -> tuple[DataFrame, DataFrame]:
    """New sessions (known user) and repeat sessions inside a time window."""
    in_window = sessions.where(window).select("user_id", SESSION_ID, "created_at",
                                              "is_repeat_session")
    new = in_window.where((F.col("is_repeat_session") == 0) & F.col("user_id").isNotNull())
    repeat = in_window.where((F.col("is_repeat_session") == 1) & F.col("user_id").isNotNull())
    return new.drop("is_repeat_session"), repeat.drop("is_repeat_session")


def repeat_pairs(new: DataFrame, repeat: DataFrame) -> DataFrame:
    """Each new session with every later repeat of its user; NULL repeat columns if none.

    The pairs come from an inner equi-join on user (which adaptive execution can
    split when one user holds many sessions); new sessions without a later
    repeat are found from the user's highest repeat id and added with NULLs.
    """
    n = new.select("user_id", F.col(SESSION_ID).alias("new_session_id"),
                   F.col("created_at").alias("new_session_created_at"))
    r = repeat.select(F.col("user_id").alias("r_user"),
                      F.col(SESSION_ID).alias("repeat_session_id"),
                      F.col("created_at").alias("repeat_session_created_at"))
    pairs = (n.join(r, (n.user_id == r.r_user) & (r.repeat_session_id > n.new_session_id),
                    "inner")
             .drop("r_user"))
    last_repeat = repeat.groupBy("user_id").agg(F.max(SESSION_ID).alias("_last_repeat"))
    lonely = (n.join(last_repeat, "user_id", "left")
              .where(F.col("_last_repeat").isNull()
                     | (F.col("_last_repeat") <= F.col("new_session_id")))
              .select("user_id", "new_session_id", "new_session_created_at",
                      F.lit(None).cast("bigint").alias("repeat_session_id"),
                      F.lit(None).cast("timestamp_ntz").alias("repeat_session_created_at")))
    return pairs.unionByName(lonely)


def days_to_first_repeat(new: DataFrame, repeat: DataFrame) -> DataFrame:
    """Calendar days from each new session to the earliest created_at of its repeats.

    A repeat follows a new session when its id is higher. New sessions without
    repeats are absent.
    """
    first = earliest_after(
        new.select("user_id", F.col(SESSION_ID).alias("new_session_id"), F.col("created_at").alias("new_at")),
        repeat.select("user_id", F.col(SESSION_ID).alias("r_id"), F.col("created_at").alias("r_at")))
    return first.select("user_id", "new_session_id",
                        F.datediff(F.to_date("first_repeat_at"), F.to_date("new_at"))
                        .alias("days_first_to_second_session"))


# A bigint is read as this many digits of eight bits.
ID_DIGITS = 8


def earliest_after(new: DataFrame, repeat: DataFrame) -> DataFrame:
    """For each (user_id, new_session_id, new_at), the least r_at of the user's
    rows (user_id, r_id, r_at) with r_id above new_session_id; absent when none.

    Most new sessions come before all repeats of their user, whose least r_at is
    then the answer. Only new sessions between repeats are looked up one by one.
    """
    repeat = repeat.where("r_id is not null")
    repeats = repeat.groupBy("user_id").agg(F.min("r_id").alias("first_id"), F.max("r_id").alias("last_id"),
                                            F.min("r_at").alias("first_at"))
    followed = spread_join(new, repeats, "user_id", by="new_session_id").where("new_session_id < last_id")
    between = followed.where("new_session_id >= first_id").select("user_id", "new_session_id", "new_at")
    theirs = spread_join(repeat, between.select("user_id").distinct(), "user_id", by="r_id", how="left_semi")
    return (followed.where("new_session_id < first_id").select("user_id", "new_session_id", "new_at", "first_at")
            .unionByName(_least_above(between, theirs))
            .groupBy("user_id", "new_session_id", "new_at")
            .agg(F.min("first_at").alias("first_repeat_at")))


def _least_above(new: DataFrame, repeat: DataFrame) -> DataFrame:
    """Candidates ``first_at`` for the least r_at above each new session, the least among them.

    A higher id agrees with a lower one in its leading digits up to one place,
    where its digit is higher. So each repeat adds its r_at to the minimum of
    its leading digits and next digit at each of the 8 places, and each new
    session looks up, for each place, the minimums of its own leading digits
    with a higher next digit. No pairs are built: a user's sessions are spread
    over many keys, and a lookup meets at most 255 minimums a place.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(ID_DIGITS - 1))).alias("place")
    top = F.col("place") == ID_DIGITS - 1

    def digits(session: str) -> dict[str, Column]:
        """Leading digits (none at the top place) and the next one, which has the sign there."""
        shifted = F.expr(f"shiftright({session}, 8 * place)")
        return {"leading": F.when(top, F.lit(0).cast("bigint")).otherwise(F.shiftright(shifted, 8)),
                "next": F.when(top, shifted).otherwise(shifted.bitwiseAND(F.lit(255).cast("bigint")))}

    firsts = (repeat.select("*", places).withColumns(digits("r_id"))
              .groupBy("user_id", "place", "leading", F.col("next").alias("r_next"))
              .agg(F.min("r_at").alias("first_at")))
    lookups = new.select("*", places).withColumns(digits("new_session_id"))
    return (lookups.join(firsts, ["user_id", "place", "leading"]).where("r_next > next")
            .select("user_id", "new_session_id", "new_at", "first_at"))


def repeat_histogram(new: DataFrame, repeat: DataFrame) -> DataFrame:
    """Cohort users by their number of distinct repeat sessions, zero included.

    A repeat counts when its id is above one of the user's new sessions, i.e.
    above the user's lowest new-session id. A user's repeats are dealt to several
    tasks to be compared with it.
    """
    cohort = new.groupBy("user_id").agg(F.min(SESSION_ID).alias("first_new_id"))
    counted = (spread_join(repeat.select("user_id", SESSION_ID), cohort, "user_id", by=SESSION_ID)
               .where(F.col(SESSION_ID) > F.col("first_new_id"))
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("repeat_sessions")))
    per_user = (cohort.join(counted, "user_id", "left")
                .select(F.coalesce("repeat_sessions", F.lit(0).cast("bigint"))
                        .alias("repeat_sessions")))
    return per_user.groupBy("repeat_sessions").agg(F.count(F.lit(1)).alias("users"))
