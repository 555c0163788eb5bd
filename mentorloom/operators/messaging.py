"""Inbox, conversation threads, conversation lists and notification feeds.

The conversation list is one aggregation: each message is expanded to its
(distinct) ends, grouped by (user, partner) with max / count_if / max_by,
all of which combine partially map-side, so a very busy sender (a platform
account sending a tenth of all messages) adds no skew. The notification
feed is a ranked window with a limit, which Spark plans as a per-partition
group limit before the shuffle, so even a user holding a third of all
notifications ships at most ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.functions.expressions import full_name
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables


def inbox(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Every user's received messages with the sender's name and email, newest first."""
    m = t.messages
    if users is not None:
        m = m.join(users.select(F.col("id").alias("recipient_id")), "recipient_id", "left_semi")
    s = t.users.select(
        F.col("id").alias("sid"),
        full_name("first_name", "last_name").alias("sender_name"),
        F.col("email").alias("sender_email"),
    )
    return (
        m.join(s, m["sender_id"] == s["sid"], "inner")
        .select(*COLUMNS["messages"], "sender_name", "sender_email")
        .orderBy("recipient_id", F.desc("created_at"), F.desc("id"))
    )


INBOX_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages), u AS (SELECT DISTINCT * FROM users)
SELECT m.*, u.first_name || ' ' || u.last_name AS sender_name, u.email AS sender_email
FROM m JOIN u ON u.id = m.sender_id
"""


def conversation_threads(t: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Every two-person thread, both directions, oldest first, keyed by
    (user_a, user_b) = (smaller id, larger id). ``pairs`` may restrict it to
    some (user_a, user_b) keys."""
    m = t.where("messages", F.col("sender_id").isNotNull() & F.col("recipient_id").isNotNull())
    m = m.withColumn("user_a", F.least("sender_id", "recipient_id")).withColumn(
        "user_b", F.greatest("sender_id", "recipient_id")
    )
    if pairs is not None:
        m = m.join(pairs.select("user_a", "user_b"), ["user_a", "user_b"], "left_semi")
    s = t.users.select(
        F.col("id").alias("sid"),
        full_name("first_name", "last_name").alias("sender_name"),
        F.col("profile_image").alias("sender_image"),
    )
    return (
        m.join(s, m["sender_id"] == s["sid"], "inner")
        .select("user_a", "user_b", *COLUMNS["messages"], "sender_name", "sender_image")
        .orderBy("user_a", "user_b", "created_at", "id")
    )


CONVERSATION_THREADS_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages), u AS (SELECT DISTINCT * FROM users)
SELECT least(m.sender_id, m.recipient_id) AS user_a, greatest(m.sender_id, m.recipient_id) AS user_b,
       m.*, u.first_name || ' ' || u.last_name AS sender_name, u.profile_image AS sender_image
FROM m JOIN u ON u.id = m.sender_id
WHERE m.sender_id IS NOT NULL AND m.recipient_id IS NOT NULL
"""


def message_ends(messages: DataFrame) -> DataFrame:
    """One row per message and distinct end: (user_id, other_user_id, ...).

    A message to oneself yields one row. ``unread_in`` marks a row where the
    message was sent by the partner to the user and is_read is false.
    """
    ends = F.array_distinct(F.array(
        F.struct(F.col("sender_id").alias("u"), F.col("recipient_id").alias("o")),
        F.struct(F.col("recipient_id").alias("u"), F.col("sender_id").alias("o")),
    ))
    x = messages.select(
        "id", "sender_id", "recipient_id", "subject", "message", "is_read", "created_at",
        F.explode(ends).alias("e"),
    )
    return x.select(
        F.col("e.u").alias("user_id"),
        F.col("e.o").alias("other_user_id"),
        "id", "subject", "message", "created_at",
        ((F.col("recipient_id") == F.col("e.u")) & (F.col("sender_id") == F.col("e.o"))
         & (F.col("is_read") == F.lit(False))).alias("unread_in"),
    ).filter(F.col("user_id").isNotNull() & F.col("other_user_id").isNotNull())


def conversation_summary(ends: DataFrame) -> DataFrame:
    """Per (user_id, other_user_id): last time, unread count, latest message and subject."""
    return ends.groupBy("user_id", "other_user_id").agg(
        F.max("created_at").alias("last_message_time"),
        F.count_if(F.coalesce("unread_in", F.lit(False))).alias("unread_count"),
        F.max_by(F.struct("message", "subject"), F.struct("created_at", "id")).alias("last"),
    )


def with_partner_profile(t: Tables, summary: DataFrame) -> DataFrame:
    o = t.users.select(
        F.col("id").alias("oid"),
        full_name("first_name", "last_name").alias("other_user_name"),
        F.col("profile_image").alias("other_user_image"),
        F.col("role").alias("other_user_role"),
    )
    return summary.join(o, summary["other_user_id"] == o["oid"], "inner").select(
        "user_id", "other_user_id", "last_message_time",
        F.col("unread_count").cast("long").alias("unread_count"),
        "other_user_name", "other_user_image", "other_user_role",
        F.col("last.message").alias("last_message"),
        F.col("last.subject").alias("last_subject"),
    )


def conversation_list(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """For every user, one row per partner with the latest message, its time and unread count."""
    ends = message_ends(t.messages)
    if users is not None:
        ends = ends.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return with_partner_profile(t, conversation_summary(ends)).orderBy(
        "user_id", F.desc("last_message_time"), F.desc("other_user_id")
    )


CONVERSATION_LIST_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages), u AS (SELECT DISTINCT * FROM users),
     ends AS (SELECT sender_id AS user_id, recipient_id AS other, * FROM m
              UNION SELECT recipient_id AS user_id, sender_id AS other, * FROM m),
     g AS (SELECT user_id, other AS other_user_id, max(created_at) AS last_message_time,
                  CAST(count(*) FILTER (WHERE sender_id = other AND recipient_id = user_id
                                        AND is_read = false) AS BIGINT) AS unread_count,
                  arg_max({'m': message, 's': subject},
                          (created_at IS NOT NULL, coalesce(created_at, TIMESTAMP '0001-01-01'),
                           id)) AS last
           FROM ends WHERE user_id IS NOT NULL AND other IS NOT NULL GROUP BY 1, 2)
SELECT g.user_id, g.other_user_id, g.last_message_time, g.unread_count,
       u.first_name || ' ' || u.last_name AS other_user_name, u.profile_image AS other_user_image,
       u.role AS other_user_role, g.last.m AS last_message, g.last.s AS last_subject
FROM g JOIN u ON u.id = g.other_user_id
"""


def latest_per_user(df: DataFrame, k: int) -> DataFrame:
    """The k rows with the latest created_at per user_id, ties by higher id."""
    w = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("id"))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def notification_feed(t: Tables, users: DataFrame | None = None, k: int = 50) -> DataFrame:
    """Each user's k newest notifications, read or not."""
    n = t.where("notifications", F.col("user_id").isNotNull())
    if users is not None:
        n = n.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return latest_per_user(n, k).select(*COLUMNS["notifications"]).orderBy(
        "user_id", F.desc("created_at"), F.desc("id")
    )


NOTIFICATION_FEED_SQL = """
WITH n AS (SELECT DISTINCT * FROM notifications WHERE user_id IS NOT NULL)
SELECT id, user_id, title, message, type, is_read, created_at FROM n
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) <= 50
"""


def reply_times(t: Tables) -> DataFrame:
    """How quickly every user answers: ``user_id``, ``turns_received``, ``turns_answered``,
    ``median_reply_seconds``.

    A conversation is what two users sent each other, by time and id; a turn is a run of
    messages from one of them. A reply takes from the first message of a turn to the first
    of the next. Messages to oneself, to nobody or without a time don't count."""
    pair = [F.least("sender_id", "recipient_id"), F.greatest("sender_id", "recipient_id")]
    order = Window.partitionBy(*pair).orderBy("created_at", "id")
    sent = t.where("messages", (F.col("sender_id") != F.col("recipient_id")) & F.col("created_at").isNotNull()).select(
        "id", "sender_id", "recipient_id", "created_at")
    turns = sent.withColumn("before", F.lag("sender_id").over(order)).where("before is null or before != sender_id")
    replied = turns.withColumn("reply_at", F.lead("created_at").over(order)).select(
        F.col("recipient_id").alias("user_id"),
        F.expr("cast(cast(reply_at - created_at as interval second) as decimal(18,6))").cast("double").alias("seconds"))
    users = t.delivered("users").select(F.col("id").alias("user_id")).distinct()
    return replied.groupBy("user_id").agg(
        F.count("*").alias("turns_received"), F.count("seconds").alias("turns_answered"),
        F.median("seconds").alias("median_reply_seconds")).join(users, "user_id", "left_semi")


REPLY_TIMES_SQL = """
WITH m AS (SELECT DISTINCT *, [least(sender_id, recipient_id), greatest(sender_id, recipient_id)] AS pair FROM messages
           WHERE sender_id != recipient_id AND created_at IS NOT NULL),
     n AS (SELECT *, row_number() OVER (PARTITION BY pair ORDER BY created_at, id) AS place FROM m),
     s AS (SELECT a.* FROM n a LEFT JOIN n b ON b.pair = a.pair AND b.place = a.place - 1
           WHERE b.sender_id IS DISTINCT FROM a.sender_id),
     r AS (SELECT s.recipient_id AS user_id, s.id,
                  (SELECT min(x.created_at) FROM s x WHERE x.pair = s.pair AND x.place > s.place) - s.created_at AS took FROM s)
SELECT user_id, count(*) AS turns_received, count(took) AS turns_answered, median(epoch(took)) AS median_reply_seconds
FROM r WHERE user_id IN (SELECT id FROM users) GROUP BY user_id
"""
