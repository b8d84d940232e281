"""A hand-worked day: cohorts, plan duplication, dropped cards, ineligible accounts, text layout."""

from pyspark.sql import functions as F
from simwatch.sources import records as rec

# Lines invented for the test, in the delivered layouts; the usage of 2018-04-01
# arrives in files dated 2018-04-02.
ACCOUNTS = ["A1|Company One|A|||Y|op1", "A2|Company Two|D|||Y|op1", "A3|Company Three|A|||Y|op2"]
CUSTOMERS = ["Acme|||||||op1", "Beta|||||||op2"]
DATA = [
    "|C1|||A1|||6||10|1|||100|40|60|1024||||",
    "|C1|||A1|||6||11|1|||200|50|150|1024||||",
    "|C1|||A1|||6||12|1|||5|2|3|0||||",
    "|C2|||A1|||4||10|1|||70|30|40|1024||||",
    "|C3|||A2|||6||10|2|||300|100|200|1024||||",
    "|C4|||A3|||6||20|1|||50|20|30|1024||||",
    "|C5|||A1|||6||10|1|||9|4|5|1024|||",
]
SMS = ["|C1|||A1|||6||30|1||||||||", "|C1|||A1|||6||30|1||||||||", "|C2|||A1|||6||30|1||||||||"]
VOICE = ["|C4|||A3|||6||40|1|||||45|60||", "|C1|||A1|||6||40|1|||||0|0||"]

EXPECTED = {
    "flagged": {
        "[C1,20180401,A1,300,90,210,2048,2,0,0,30,1,null,null,10,1,Acme]",
        "[C1,20180401,A1,300,90,210,2048,2,0,0,30,1,null,null,11,1,Acme]",
        "[C3,null,A2,300,100,200,1024,0,0,0,null,null,null,null,10,2,null]",
    },
    "normal": {"[C4,20180401,A3,50,20,30,1024,0,45,60,null,null,40,1,20,1,Beta]"},
}


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, line) for line in lines], "file_name string, line string")


def test_short_and_bad_lines_are_rejected_with_reasons(spark):
    lines = _lines(spark, "P_20180402_DataUsage_0.txt", [
        DATA[0], DATA[-1],
        "|C9|||A1|||6||10|1|||x|40|60|1024||||",
        "|C9|||A1|||6||10|1||| 2048|40|60|1024||||",
        "|C9|||A1|||6||10|1|||12.5|40|60|1024||||",
        "|C9|||A1|||6||10|1|||3000000000|40|60|1024||||",
        "|C9|||A1|||6|||1|||3|40|60|1024||||",
    ])
    from simwatch.sources.layouts import DATA_USAGE
    loaded = rec.load_data_usage(lines)
    rejected = {r["line"]: r["reason"] for r in rec.rejected_lines(lines, DATA_USAGE).collect()}
    assert loaded.count() + len(rejected) == 7
    assert rejected[DATA[-1]] == "short"
    assert sum(1 for v in rejected.values() if v == "bad_integer") == 4
    big = loaded.where(F.col("iccid") == "C9").collect()
    assert [r["data_total"] for r in big] == [3000000000]
