"""Cards whose data sessions are open in several countries at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simwatch.functions.calendar import parse_utc
from simwatch.functions.parsing import field
from simwatch.sources.layouts import DATA_USAGE
from simwatch.sources.records import parse_lines

SESSION_START, SESSION_END, COUNTRY = 8, 3, 12


def _seconds(text: Column) -> Column:
    """A UTC time as seconds since 1970, whatever the session's time zone."""
    time = parse_utc(text)
    return (F.unix_date(F.to_date(time)) * F.lit(86400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time).cast("long"))


def data_sessions(data_lines: DataFrame) -> DataFrame:
    """``iccid, country, start, end`` in seconds, of well-formed lines with both names and a positive duration."""
    at = F.col("fields")
    sessions = parse_lines(data_lines, DATA_USAGE).where("reason IS NULL").select(
        field(at, 1).alias("iccid"), field(at, COUNTRY).alias("country"),
        _seconds(field(at, SESSION_START)).alias("start"), _seconds(field(at, SESSION_END)).alias("end"))
    return sessions.where("iccid != '' AND country != '' AND end > start")


def country_conflicts(sessions: DataFrame) -> DataFrame:
    """``iccid, first_conflict_at, conflict_seconds, countries`` of cards with sessions open in two or more countries at once.

    Starts and ends are first summed per card, country and second, so a card with very many
    sessions costs no more rows than there are seconds.  A running sum per country leaves only the
    moments at which the card enters or leaves a country; a second one per card counts the
    countries between them.  A country takes part if the conflict grew while it was open.
    """
    edge = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = sessions.select("iccid", "country", edge.alias("edge")).groupBy("iccid", "country", "edge.at").agg(F.sum("edge.step").alias("step"))

    in_country = Window.partitionBy("iccid", "country").orderBy("at")
    opened = F.sum("step").over(in_country.rowsBetween(Window.unboundedPreceding, 0))
    moves = steps.withColumn("open", opened).select(
        "iccid", "country", "at", F.when(F.col("open") == F.col("step"), F.signum("open").cast("int")).when(F.col("open") == 0, -1).alias("move")).where("move != 0")

    on_card = Window.partitionBy("iccid").orderBy("at")
    counted = moves.withColumns({"countries": F.sum("move").over(on_card), "next": F.lead("at").over(on_card)})
    counted = counted.withColumn("conflict", F.when(F.col("countries") >= 2, F.col("next") - F.col("at")).otherwise(0))
    before = F.coalesce(F.sum("conflict").over(on_card.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.withColumn("before", before)
    involved = (F.col("move") > 0) & (F.lead("before").over(in_country) > F.col("before"))
    found = counted.withColumn("involved", involved).groupBy("iccid").agg(
        F.min(F.when(F.col("conflict") > 0, F.col("at"))).alias("first"), F.sum("conflict").alias("conflict_seconds"),
        F.array_sort(F.collect_set(F.when(F.col("involved"), F.col("country")))).alias("countries"))
    first = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, first)")
    return found.where("conflict_seconds > 0").select("iccid", first.alias("first_conflict_at"), "conflict_seconds", "countries")
