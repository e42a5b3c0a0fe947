from pyspark.sql import functions as F

from citeweave.functions.ids import java_string_hash
from tests.fixtures import vid


def test_hash_matches_java_string_hash(spark):
    samples = ["", "a", "Aa", "BB", "558b11c0e4b031bae1fb5982", "数据", "😀x", "a😀😀b", "été", "x" * 500, " id "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got == {s: vid(s) for s in samples}
    assert got["Aa"] == got["BB"] == 2112
    assert got["558b11c0e4b031bae1fb5982"] == -1736358089
    assert got[""] == 0


def test_hash_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(java_string_hash(F.col("s"))).first()[0] is None


def test_known_paper_id_hashes(spark):
    # Paper ids and the vertex ids a published graph export gives them.
    known = {
        "558b11c0e4b031bae1fb5982": -1736358089,
        "558b11c4e4b031bae1fb59a4": -618085324,
        "558b11bde4b031bae1fb5972": 913341741,
    }
    df = spark.createDataFrame([(k,) for k in known], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got == known
