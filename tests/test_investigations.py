"""Line fates, cycle statements, account links and country conflicts, against direct versions on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from local_spark import data_dir
from simwatch.operators import usage as us
from simwatch.operators.account_links import accounts_near
from simwatch.operators.line_fates import usage_line_fates
from simwatch.operators.open_sessions import country_conflicts, data_sessions
from simwatch.plans import investigations, reports
from simwatch.sources import records as rec
from simwatch.sources.layouts import DATA_USAGE, SMS_USAGE, VOICE_USAGE


def direct_hops(pairs, starts):
    """Breadth-first search over accounts: ``{account: (hops, shared cards)}``."""
    cards, accounts = defaultdict(set), defaultdict(set)
    for account, card in pairs:
        cards[account].add(card)
        accounts[card].add(account)
    hops, layer = {a: 0 for a in starts if a in cards}, {a for a in starts if a in cards}
    while layer:
        layer = {b for a in layer for card in cards[a] for b in accounts[card]} - hops.keys()
        hops |= {a: max(hops.values()) + 1 for a in layer}
    return {a: (h, sum(any(hops[b] == h - 1 for b in accounts[card]) for card in cards[a])) for a, h in hops.items()}


def test_accounts_near_a_start(spark):
    """Made-up links: a chain of 12 accounts, random ones, a card under 2000 accounts, and accounts tied to nothing."""
    draw = random.Random(8)
    pairs = {(f"chain{k + d}", f"link{k}") for k in range(12) for d in (0, 1)}
    pairs |= {(f"a{draw.randrange(60)}", f"c{draw.randrange(60)}") for _ in range(90)}
    pairs |= {(f"many{k}", "shared") for k in range(2000)} | {("many0", "link2"), ("many1", "link5"), ("alone", "own"), ("start2", "own2")}
    starts = ["chain0", "a0", "start2", "absent"]
    found = accounts_near(spark.createDataFrame(sorted(pairs), "account_id string, iccid string"),
                          spark.createDataFrame([(s,) for s in starts], "account_id string"))
    expected = direct_hops(pairs, starts)
    assert {r.account_id: (r.hops, r.shared_cards) for r in found.collect()} == expected
    assert found.count() == len(expected) and max(h for h, _ in expected.values()) > 5


def test_no_start_has_usage(spark):
    pairs = spark.createDataFrame([("a", "c")], "account_id string, iccid string")
    assert accounts_near(pairs, pairs.select("account_id").where("account_id = 'b'")).collect() == []


def test_country_conflicts_second_by_second(spark):
    """Made-up sessions of 30 cards; one card has half of them."""
    draw = random.Random(9)
    sessions = []
    for _ in range(1500):
        start = draw.randrange(0, 2000)
        card = "hot" if draw.random() < 0.5 else f"c{draw.randrange(30)}"
        sessions.append((card, draw.choice(["CHN", "CHN", "CHN", "HKG", "USA"]) if card != "hot" else draw.choice(["CHN", "FRA"]), start, start + draw.randint(1, 9)))
    sessions += sessions[:200] + [("touch", "CHN", 0, 10), ("touch", "FRA", 10, 20), ("touch", "CHN", 20, 30)]
    open_in = defaultdict(lambda: defaultdict(set))
    for card, country, start, end in sessions:
        for second in range(start, end):
            open_in[card][second].add(country)
    expected = {}
    for card, seconds in open_in.items():
        clashing = {s: c for s, c in seconds.items() if len(c) > 1}
        if clashing:
            expected[card] = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=min(clashing)), len(clashing), sorted(set().union(*clashing.values())))
    found = country_conflicts(spark.createDataFrame(sessions, "iccid string, country string, start long, end long"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected and len(expected) > 10 and "touch" not in expected


def data_line(card="c", account="a", state="6", received="20240326120000", start="20240326110000", country="CHN", rounded="5"):
    """A delivered data line, made up for the test."""
    return "|".join(["r", card, "", received, account, "", "", state, start, "1", "1", "", country, "1", "1", "1", rounded, "", "", "", ""])


def test_sessions_need_real_times_in_any_time_zone(spark):
    lines = [data_line(start="20240310023000", received="20240310033000"), data_line(start="20240310029900"), data_line(start=""),
             data_line(start="20240326120000"), data_line(country=""), data_line(card=""), data_line(rounded="x"), data_line(start="20240230000000")]
    df = spark.createDataFrame([("P_20240327_DataUsage_0.txt", line) for line in lines], "file_name string, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip 02:00 to 03:00 on that day
        found = [tuple(r) for r in data_sessions(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert found == [("c", "CHN", start, start + 3600)]


def test_cycle_turns_at_local_midnight(spark):
    """Made-up records around the close of 26 March, 16:00 UTC, in files of that day, of the next, and of a later one."""
    files = {"20240327": [data_line(received="20240326155959", rounded="1"), data_line(received="20240326160000", rounded="2")],
             "20240328": [data_line(received="20240326155959", rounded="4"), data_line(received="20240326160000", rounded="8")],
             "20240428": [data_line(received="20240326160000", rounded="16"), data_line(received="20240326160060", rounded="32")]}
    lines = spark.createDataFrame([(f"P_{d}_DataUsage_0.txt", line) for d, ls in files.items() for line in ls], "file_name string, line string")
    data, none = rec.load_data_usage(lines, True), lines.limit(0)
    usage = us.all_usage(data, rec.load_sms_usage(none, True), rec.load_voice_usage(none, True), keep=("received_at",))
    found = {(str(r.cycle_start), str(r.cycle_end)): (r.data_at_close, r.data_late) for r in us.cycle_statement(usage).collect()}
    assert found == {("2024-02-27", "2024-03-26"): (1, 4), ("2024-03-27", "2024-04-26"): (10, 16)}


def test_fates_of_made_up_lines(spark):
    data = [data_line(), data_line(), data_line(state=" 6"), data_line(card="z", rounded="0"), data_line(rounded=""), "short"]
    sms = ["|".join(["r", card, "", "", account, "", "", "6", "", "1", "1"] + [""] * 8) for card, account in (("c", "a"), ("c", "w"), ("z", "a"), ("c", ""))]
    tables = [spark.createDataFrame([(f"P_20240327_{feed}_0.txt", line) for line in lines], "file_name string, line string")
              for feed, lines in (("DataUsage", data), ("SMSUsage", sms), ("VoiceUsage", ["short"]))]
    watchlist = spark.createDataFrame([(1, "account", "w"), (2, "account", None)], "entry_id long, kind string, value string")
    found = usage_line_fates(dict(zip((DATA_USAGE, SMS_USAGE, VOICE_USAGE), tables)), watchlist)
    assert {(r.feed, r.fate): (r.lines, r.usage) for r in found.collect()} == {
        ("DataUsage", "profiled"): (2, 10), ("DataUsage", "other_state"): (1, 5), ("DataUsage", "zero_rounded"): (1, 0),
        ("DataUsage", "bad_integer"): (1, None), ("DataUsage", "short"): (1, None), ("VoiceUsage", "short"): (1, None),
        ("SMSUsage", "profiled"): (2, 2), ("SMSUsage", "no_data_usage"): (2, 2)}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_every_line_has_one_fate(spark, scale):
    root = data_dir(scale)
    fates, files = Counter(), Counter()
    for r in investigations.usage_line_fates(spark, root).collect():
        fates[r.feed, r.day] += r.lines
    for r in reports.usage_file_inventory(spark, root).where(F.col("feed") != "AcctSnapshot").collect():
        files[r.feed, r.logical_day] += r.lines
    assert fates == files
