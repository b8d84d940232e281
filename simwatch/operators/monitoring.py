"""Monitoring and diagnostic reports over the usage feeds and profiles.

These reports watch the assumptions the profile jobs rest on: delivery
completeness, re-delivered lines, late records, the SIM-state filter, skew
towards a single card, cards the profile omits or duplicates, and accounts
missing from the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simwatch.functions.calendar import local_day_bounds, local_day_of
from simwatch.functions.parsing import split_fields
from simwatch.operators.cohorts import qualifying_usage
from simwatch.operators.usage import all_usage, as_measure_rows
from simwatch.sources.layouts import MEASURES
from simwatch.sources.lines import file_date, file_feed


def usage_file_inventory(lines_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Files and lines per (feed, file date), with the logical day they describe."""
    parts = []
    for _, lines in lines_by_feed.items():
        parts.append(lines.select(file_feed("file_name").alias("feed"),
                                  file_date("file_name").alias("file_date"), "file_name"))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    inv = allf.groupBy("feed", "file_date").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    logical = F.when(F.col("feed") == "AcctSnapshot", F.col("file_date")).otherwise(
        F.date_sub(F.col("file_date"), 1))
    return inv.select("feed", "file_date", logical.alias("logical_day"), "files", "lines")


def duplicate_lines(lines_by_service: dict[str, DataFrame]) -> DataFrame:
    """Lines delivered more than once within one feed and logical day."""
    parts = []
    for service, lines in lines_by_service.items():
        parts.append(lines.select(F.lit(service).alias("feed"),
                                  F.date_sub(file_date("file_name"), 1).alias("day"),
                                  F.get(split_fields("line"), 0).alias("record_id"), F.sha2("line", 256).alias("digest")))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    dup = allf.groupBy("feed", "day", "record_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    return dup.where(F.col("copies") > 1).select(
        "feed", "day", "record_id", "copies")


def late_records(usage: DataFrame) -> DataFrame:
    """Records received before the local start of their logical day, with lateness in days."""
    start, _ = local_day_bounds("day")
    late = usage.where(F.col("received_at") < start)
    return late.select("feed", "day", "record_id", "iccid",
                       F.datediff(F.col("day"), local_day_of("received_at")).cast("int")
                       .alias("lateness_days"))


def records_in_local_day(data: DataFrame) -> DataFrame:
    """Data records received inside their own local day [D - 8 h, D + 16 h)."""
    start, end = local_day_bounds("day")
    return (data.where((F.col("received_at") >= start) & (F.col("received_at") < end))
            .select("day", "record_id", "iccid", "account_id", "received_at"))


def sim_state_counts(usage: DataFrame) -> DataFrame:
    """Records per (feed, day, SIM state as written)."""
    return usage.groupBy("feed", "day", "sim_state").agg(F.count(F.lit(1)).alias("records"))


def heavy_card_share(data: DataFrame) -> DataFrame:
    """Per day: records, the busiest card (ties: smallest id), its records and share."""
    per_card = data.groupBy("day", "iccid").agg(F.count(F.lit(1)).alias("n"))
    top = per_card.groupBy("day").agg(
        F.sum("n").alias("records"),
        F.min_by(F.struct(F.col("iccid"), F.col("n")), F.struct(-F.col("n"), F.col("iccid"))).alias("top"))
    return top.select("day", "records", F.col("top.iccid").alias("top_iccid"),
                      F.col("top.n").alias("top_records"),
                      (F.col("top.n") / F.col("records")).alias("share"))


def top_data_cards(data: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cards of largest rounded data volume per day (ties: smaller id first).

    ``row_number() <= k`` is planned as a window group limit, so each task
    keeps only its local top ``k`` per day before the shuffle.
    """
    per_card = (qualifying_usage(data, "data").groupBy("day", "iccid")
                .agg(F.sum("data_rounded").alias("data_rounded")))
    w = Window.partitionBy("day").orderBy(F.col("data_rounded").desc(), F.col("iccid"))
    ranked = per_card.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "iccid", "data_rounded")


def approx_distinct_cards(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per (day, feed) with HyperLogLog++."""
    return usage.groupBy("day", "feed").agg(F.approx_count_distinct("iccid", rsd).alias("cards"))


def approx_usage_quantiles(data: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of per-card daily rounded data volume per plan."""
    per_card = (qualifying_usage(data, "data").groupBy("day", "iccid", "plan_id")
                .agg(F.sum("data_rounded").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return per_card.groupBy("plan_id").agg(q.alias("q")).select(
        "plan_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def multi_plan_cards(data: DataFrame) -> DataFrame:
    """Cards with two or more distinct (plan, zone) pairs among a day's qualifying data."""
    combos = (qualifying_usage(data, "data").select("day", "iccid", "plan_id", "zone_id").distinct())
    per = combos.groupBy("day", "iccid").agg(F.count(F.lit(1)).alias("combos"),
                                              F.count_distinct("plan_id").alias("plans"))
    return per.where(F.col("combos") >= 2)


def multi_account_cards(data: DataFrame, sms: DataFrame, voice: DataFrame) -> DataFrame:
    """Cards seen under two or more non-empty accounts on one day, with the sorted ids."""
    pairs = (all_usage(data, sms, voice).where(F.col("account_id") != "")
             .select("day", "iccid", "account_id").distinct())
    per = pairs.groupBy("day", "iccid").agg(F.sort_array(F.collect_list("account_id")).alias("accounts"))
    return per.where(F.size("accounts") >= 2)


def data_less_cards(data: DataFrame, sms: DataFrame, voice: DataFrame) -> DataFrame:
    """Cards with qualifying SMS or voice but no qualifying data on a day."""
    other = as_measure_rows(qualifying_usage(sms, "sms"), "sms").unionByName(
        as_measure_rows(qualifying_usage(voice, "voice"), "voice"))
    per = other.groupBy("day", "iccid").agg(F.sum("sms_count").alias("sms_count"),
                                            F.sum("voice_rounded").alias("voice_rounded"))
    with_data = qualifying_usage(data, "data").select("day", "iccid").distinct()
    return per.join(with_data, ["day", "iccid"], "left_anti")


def orphan_accounts(usage: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Usage accounts without a snapshot line on that day, with their record counts."""
    per = usage.groupBy("day", "account_id").agg(F.count(F.lit(1)).alias("records"))
    known = snapshot.select("day", "account_id").distinct()
    return per.join(known, ["day", "account_id"], "left_anti")


def account_daily_usage(usage: DataFrame) -> DataFrame:
    """Per (day, account): distinct cards over all feeds and the seven measure totals."""
    per_card = usage.groupBy("day", "account_id", "iccid").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return per_card.groupBy("day", "account_id").agg(
        F.count(F.lit(1)).alias("cards"), *[F.sum(m).alias(m) for m in MEASURES])


def customer_daily_usage(usage: DataFrame, snapshot: DataFrame, directory: DataFrame) -> DataFrame:
    """Per (day, customer) reached through each account's snapshot operator id.

    Accounts whose operator ids reach no directory customer count under a null
    name; an account reaching two customers counts for both.
    """
    per_card = usage.groupBy("day", "account_id", "iccid").agg(
        F.sum("data_rounded").alias("data_rounded"), F.sum("sms_count").alias("sms_count"),
        F.sum("voice_rounded").alias("voice_rounded"))
    account_map = (snapshot.select("day", "account_id", "operator_id").distinct()
                   .join(directory.select("operator_id", "customer_name").distinct(), "operator_id")
                   .select("day", "account_id", "customer_name").distinct())
    mapped = per_card.join(account_map, ["day", "account_id"], "left")
    per_cust_card = mapped.groupBy("day", "customer_name", "iccid").agg(
        F.sum("data_rounded").alias("data_rounded"), F.sum("sms_count").alias("sms_count"),
        F.sum("voice_rounded").alias("voice_rounded"))
    return per_cust_card.groupBy("day", "customer_name").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("data_rounded").alias("data_rounded"),
        F.sum("sms_count").alias("sms_count"), F.sum("voice_rounded").alias("voice_rounded"))


def service_mix_per_card(usage: DataFrame) -> DataFrame:
    """Per card with qualifying data: data days and totals, and voice seconds per MiB."""
    per = usage.groupBy("iccid").agg(
        F.count_distinct(F.when(F.col("feed") == "data", F.col("day"))).cast("int").alias("data_days"),
        F.sum("data_rounded").alias("data_rounded"), F.sum("sms_count").alias("sms_count"),
        F.sum("voice_rounded").alias("voice_rounded"))
    per = per.where(F.col("data_days") > 0)
    return per.withColumn("voice_per_mb",
                          F.col("voice_rounded") / (F.col("data_rounded") / F.lit(1048576.0)))


def cohort_daily_summary(profiles: DataFrame) -> DataFrame:
    """Per (day, cohort): profile rows, distinct cards and accounts, de-duplicated volume.

    One pass: profile rows are first counted per distinct (day, cohort, account,
    card, volume), which both de-duplicates the volume and keeps the row count,
    so the profiles are read once.
    """
    per = profiles.groupBy("day", "cohort", "account_id", "iccid", "data_rounded").agg(
        F.count(F.lit(1)).alias("_rows"))
    return per.groupBy("day", "cohort").agg(
        F.sum("_rows").alias("profile_rows"), F.count_distinct("iccid").alias("cards"),
        F.count_distinct("account_id").alias("accounts"), F.sum("data_rounded").alias("data_rounded"))


def card_active_days(profiles: DataFrame, week_start: dt.date, days: int = 7) -> DataFrame:
    """Per (cohort, card): distinct profile days, and presence on every day of one week."""
    ws = F.lit(week_start).cast("date")
    in_week = (F.col("day") >= ws) & (F.col("day") < F.date_add(ws, days))
    per = profiles.groupBy("cohort", "iccid").agg(
        F.count_distinct("day").cast("int").alias("active_days"),
        F.count_distinct(F.when(in_week, F.col("day"))).alias("_week_days"))
    return per.select("cohort", "iccid", "active_days", (F.col("_week_days") == days).alias("panel_week1"))


def watchlist_coverage(watchlist: DataFrame, usage: DataFrame, snapshot: DataFrame,
                       directory: DataFrame) -> DataFrame:
    """What each watchlist entry reaches, to catch entries that silently match nothing.

    An ``account`` entry reaches the account it names; a ``customer`` entry
    reaches the directory customers with exactly that name (``operator_ids``:
    their distinct operator ids) and, through those ids, every account of the
    snapshot.  ``case_variant_names`` counts directory names equal to the
    value only when case is ignored, the usual typo behind a customer entry
    that matches nothing.  ``accounts``, ``cards`` and ``records`` count the
    reached accounts' qualifying usage.  Usage is summed per (account, card)
    before it meets the entries, so a busy card costs one row.
    """
    w = watchlist.select("entry_id", "kind", "value")
    customers = w.where(F.col("kind") == "customer")
    names = directory.select("customer_name", "operator_id").distinct()
    ops = (customers.join(names, customers["value"] == names["customer_name"])
           .select("entry_id", "operator_id").distinct())
    distinct_names = names.select("customer_name").distinct()
    variants = (customers.join(distinct_names, (F.lower(customers["value"]) == F.lower(distinct_names["customer_name"]))
                               & (customers["value"] != distinct_names["customer_name"]))
                .groupBy("entry_id").agg(F.count(F.lit(1)).alias("case_variant_names")))
    named = (w.where((F.col("kind") == "account") & F.col("value").isNotNull())
             .select("entry_id", F.col("value").alias("account_id")))
    via_customer = ops.join(snapshot.select("account_id", "operator_id").distinct(), "operator_id").select(
        "entry_id", "account_id")
    reached = named.unionByName(via_customer).distinct()
    per_card = usage.groupBy("account_id", "iccid").agg(F.count(F.lit(1)).alias("records"))
    reach = reached.join(per_card, "account_id").groupBy("entry_id").agg(
        F.countDistinct("account_id").alias("accounts"), F.countDistinct("iccid").alias("cards"),
        F.sum("records").alias("records"))
    exact = ops.groupBy("entry_id").agg(F.count(F.lit(1)).alias("operator_ids"))
    out = w.join(exact, "entry_id", "left").join(variants, "entry_id", "left").join(reach, "entry_id", "left")
    is_customer = F.col("kind") == "customer"
    return out.select(
        "entry_id", "kind", "value",
        F.when(is_customer, F.coalesce("operator_ids", F.lit(0))).alias("operator_ids"),
        F.when(is_customer, F.coalesce("case_variant_names", F.lit(0))).alias("case_variant_names"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accounts", "cards", "records")])


EPOCH = dt.date(1970, 1, 1)


def card_usage_spikes(data: DataFrame, baseline_days: int = 7, min_baseline: int = 3,
                      threshold: float = 3.0) -> DataFrame:
    """Card-days whose rounded data volume stands ``threshold`` population standard
    deviations or more above the card's own baseline.

    The baseline is the card's active days among the ``baseline_days`` calendar
    days before (days without qualifying data do not count as zeros); at least
    ``min_baseline`` such days and a non-zero deviation are required.  Records
    are first summed per (card, day), so the window partitions hold one row per
    active day of a card, however busy the card is.
    """
    daily = (qualifying_usage(data, "data").groupBy("iccid", "day")
             .agg(F.sum("data_rounded").alias("data_rounded")))
    w = (Window.partitionBy("iccid").orderBy(F.datediff(F.col("day"), F.lit(EPOCH)))
         .rangeBetween(-baseline_days, -1))
    stats = daily.select(
        "day", "iccid", "data_rounded",
        F.count("data_rounded").over(w).alias("baseline_days"),
        F.avg("data_rounded").over(w).alias("baseline_mean"),
        F.stddev_pop("data_rounded").over(w).alias("baseline_stddev"))
    z = (F.col("data_rounded") - F.col("baseline_mean")) / F.col("baseline_stddev")
    return (stats.where((F.col("baseline_days") >= min_baseline) & (F.col("baseline_stddev") > 0))
            .withColumn("z_score", z).where(F.col("z_score") >= threshold))


def account_card_churn(usage: DataFrame, days: DataFrame) -> DataFrame:
    """Per (account, day) of the span: active cards, cards new since the previous day
    and cards active the previous day but not on this one.

    ``usage`` holds usage records with ``day, account_id, iccid``; ``days`` the
    span's logical days.  On the first day of the span there is no previous day,
    so ``new_cards`` and ``gone_cards`` are null.  Records are reduced to distinct
    (account, card, day) first; the window then runs over the active days of one
    card under one account.
    """
    active = usage.select("account_id", "iccid", "day").distinct()
    w = Window.partitionBy("account_id", "iccid").orderBy("day")
    marked = active.select(
        "account_id", "iccid", "day",
        F.coalesce(F.datediff(F.col("day"), F.lag("day").over(w)) != 1, F.lit(True)).alias("_new"),
        F.coalesce(F.datediff(F.lead("day").over(w), F.col("day")) != 1, F.lit(True)).alias("_gone_next"))
    today = marked.select("account_id", "day", F.lit(1).alias("_a"), F.col("_new").cast("int").alias("_n"),
                          F.lit(0).alias("_g"))
    gone = marked.where("_gone_next").select("account_id", F.date_add("day", 1).alias("day"),
                                             F.lit(0).alias("_a"), F.lit(0).alias("_n"), F.lit(1).alias("_g"))
    first_day = days.agg(F.min("day")).first()[0]
    per = (today.unionByName(gone).groupBy("account_id", "day")
           .agg(F.sum("_a").cast("bigint").alias("active_cards"), F.sum("_n").cast("bigint").alias("_new_cards"),
                F.sum("_g").cast("bigint").alias("_gone_cards")))
    # Keeps span days only: a card active on the last day is not counted gone after it.
    per = per.join(days.select("day").distinct(), "day")
    first = F.col("day") == F.lit(first_day)
    return per.select("account_id", "day", "active_cards",
                      F.when(~first, F.col("_new_cards")).alias("new_cards"),
                      F.when(~first, F.col("_gone_cards")).alias("gone_cards"))


def card_plan_changes(data: DataFrame) -> DataFrame:
    """Card-days whose set of data plans differs from the card's previous active day.

    Plans are the distinct ``plan_id`` of the card's qualifying data records
    that day under any account, sorted.  The first active day of a card has
    nothing to compare with and is not reported.  Plan sets are gathered per
    (card, day) with partial aggregation, so a busy card contributes one small
    set per map task; the window then holds one row per active day of a card.
    """
    days = (qualifying_usage(data, "data").groupBy("iccid", "day")
            .agg(F.array_sort(F.collect_set("plan_id")).alias("plans")))
    w = Window.partitionBy("iccid").orderBy("day")
    lagged = days.select("iccid", "day", F.lag("day").over(w).alias("previous_day"),
                         F.lag("plans").over(w).alias("previous_plans"), "plans")
    return lagged.where(F.col("previous_day").isNotNull() & (F.col("plans") != F.col("previous_plans")))
