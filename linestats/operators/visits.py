"""Visits and frequent paths of actors whose events are stored one per row."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestats.session import staged

MICROS_PER_DAY = 86_400_000_000


def number_sessions(events: DataFrame, actor: str = "actor_id", pause_minutes: int = 30) -> DataFrame:
    """``events`` (an actor, ``ts`` and ``event_id``) with ``session_no``, from 1 per actor.

    A session ends where the actor pauses for more than ``pause_minutes``.  Events are
    ordered within an actor's days only, so an actor with very many events spreads over
    many tasks.  Whole days are then put in order by their first and last event.
    """
    micros, pause = F.unix_micros("ts"), pause_minutes * 60_000_000
    dated = events.withColumn("__day", F.floor(micros / F.lit(MICROS_PER_DAY)))
    order = Window.partitionBy(actor, "__day").orderBy("ts", "event_id")
    new = F.when(micros - F.lag(micros).over(order) > pause, 1).otherwise(0)
    dated = dated.withColumn("__new", new).withColumn("__within", F.sum("__new").over(order))
    dated = staged(dated, "events-by-day")
    days = dated.groupBy(actor, "__day").agg(
        F.min(micros).alias("__first"), F.max(micros).alias("__last"), F.sum("__new").alias("__inner")
    )
    # One row per actor and day.
    of_actor = Window.partitionBy(actor).orderBy("__day")
    before = F.lag("__last").over(of_actor)
    opens = F.when(before.isNull() | (F.col("__first") - before > pause), 1).otherwise(0)
    days = days.withColumn("__opens", opens)
    base = F.sum(F.col("__opens") + F.col("__inner")).over(of_actor) - F.col("__inner")
    numbered = dated.join(staged(days.select(actor, "__day", base.alias("__base")), "days-of-actors"), [actor, "__day"])
    return numbered.select(*events.columns, (F.col("__base") + F.col("__within")).cast("long").alias("session_no"))


def session_summary(numbered: DataFrame, actor: str = "actor_id") -> DataFrame:
    """One row per session: its first and last event, and how many it has."""
    event = F.struct("ts", "event_id", "term")
    found = numbered.groupBy(actor, "session_no").agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count(F.lit(1)).alias("n_events")
    )
    return found.select(
        actor, "session_no", F.col("first.ts").alias("started"), F.col("last.ts").alias("ended"), "n_events",
        F.col("first.term").alias("first_term"), F.col("last.term").alias("last_term"),
    )


def frequent_patterns(paths: DataFrame, terms: str = "terms", share: float = 0.5) -> DataFrame:
    """``pattern, actors``: every list of terms that at least ``share`` of all paths go
    through in this order, with or without others in between; patterns of any length."""
    steps = paths.select(F.transform(terms, lambda t: F.array(t)).alias("sequence"))
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(steps)
    return found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("actors"))
