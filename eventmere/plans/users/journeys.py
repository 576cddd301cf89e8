"""Reports on each user's event sequence: sessions, funnels and transitions.

All of them use a ``Timeline``, which splits a skewed user's events across multiple tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import is_event, sum_money, all_not_null
from eventmere.operators.timeline import Timeline, first_before, last_before, next_row
from eventmere.sources.locations import load

FUNNEL_STEPS = ("signup", "login", "purchase")


def build_login_sessions(events: DataFrame) -> DataFrame:
    """Build one session per login, ending at the user's next login or logout.

    A session with neither is still ``open``. Purchases and logouts outside a session are ignored.
    """
    session_events = events.where(
        is_event("login", "purchase", "logout") & all_not_null("user_id", "ts")
    )
    history = session_events.select("user_id", "ts", "seq", "event", "amount")
    session_boundary = F.when(~is_event("purchase"), F.struct("seq", "event"))
    timeline = Timeline.of(history, ["user_id"], ["ts", "seq"]).annotate(
        marker=last_before(session_boundary)
    )

    # Assign each event to the session already open. A login also belongs to the session it starts.
    open_session_id = F.when(F.col("marker.event") == "login", F.col("marker.seq"))
    new_session_id = F.when(is_event("login"), F.col("seq"))
    is_session_start = F.col("seq") == F.col("login_seq")
    is_session_end = ~is_session_start & ~is_event("purchase")
    sessions = (
        timeline.rows.withColumn(
            "login_seq", F.explode(F.array(open_session_id, new_session_id))
        )
        .where(all_not_null("login_seq"))
        .groupBy("login_seq", "user_id")
        .agg(
            F.min(F.when(is_session_start, F.col("ts"))).alias("started_at"),
            F.min(F.when(is_session_end, F.col("ts"))).alias("ended_at"),
            F.bool_or(F.when(is_session_end, is_event("logout"))).alias("end_reason"),
            F.count_if(is_event("purchase")).alias("purchase_count"),
            sum_money(F.when(is_event("purchase"), F.col("amount"))).alias(
                "total_amount"
            ),
        )
    )
    ended_by_logout = F.col("end_reason")
    end_reason = (
        F.when(ended_by_logout, "logout")
        .when(~ended_by_logout, "login")
        .otherwise("open")
    )
    return sessions.withColumn("end_reason", end_reason).fillna(0.0, "total_amount")


def compute_funnel(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count users per country who sign up, log in and then buy within ``window_days`` of signup.

    A user enters the funnel at their first signup. Timestamp ties are broken by funnel step, so a
    login with the same timestamp as the signup counts.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event"))
    history = events.where(
        is_event(*FUNNEL_STEPS) & all_not_null("user_id", "ts")
    ).select("user_id", "ts", step.alias("step"), "seq", "event", "country")
    signup = F.when(is_event("signup"), F.struct("ts", "country"))
    timeline = Timeline.of(history, ["user_id"], ["ts", "step", "seq"]).annotate(
        entry=first_before(signup),
        last_login=last_before(F.when(is_event("login"), F.col("ts"))),
    )
    is_within_window = utc.micros_between("entry.ts", "ts") < window_days * utc.DAY
    is_after_login = F.col("last_login") >= F.col("entry.ts")
    return (
        timeline.rows.withColumn("entry", F.coalesce("entry", signup))
        .where(all_not_null("entry"))
        .groupBy("user_id", F.col("entry.country").alias("country"))
        .agg(
            F.bool_or(is_event("login") & is_within_window).alias("logged_in"),
            F.bool_or(is_event("purchase") & is_within_window & is_after_login).alias(
                "purchased"
            ),
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("signed_up"),
            F.count_if("logged_in").alias("logged_in"),
            F.count_if("purchased").alias("purchased"),
        )
        .withColumn("conversion", F.col("purchased") / F.col("signed_up"))
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each transition between event types.

    A user's events are ordered by timestamp, then log position, and paired with no maximum gap.
    """
    history = events.where(all_not_null("event", "user_id", "ts")).select(
        "user_id", "ts", "seq", "event"
    )
    timeline = Timeline.of(history, ["user_id"], ["ts", "seq"]).annotate(
        then=next_row("event", "ts")
    )
    # Decades-long gaps caused by incorrect clocks would overflow a 64-bit sum of microseconds.
    gap_micros = utc.micros_between("ts", "then.ts").cast("decimal(28,0)")
    transition_count = F.col("transitions")
    share = transition_count / F.sum(transition_count).over(
        Window.partitionBy("from_event")
    )
    return (
        timeline.rows.where(all_not_null("then"))
        .groupBy(
            F.col("event").alias("from_event"), F.col("then.event").alias("to_event")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.sum(gap_micros).cast("double").alias("micros"),
        )
        .select(
            "from_event",
            "to_event",
            transition_count,
            share.alias("share"),
            (F.col("micros") / transition_count / utc.SECOND).alias("mean_gap_seconds"),
        )
    )


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's login sessions with their purchase totals."""
    return build_login_sessions(load(spark, data_dir, "event_log"))


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's new users who log in and buy within a week of signup."""
    return compute_funnel(load(spark, data_dir, "event_log"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on transitions between event types in the event log."""
    return count_transitions(load(spark, data_dir, "event_log"))
