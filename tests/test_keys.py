"""Surrogate keys against hashes worked out in Python."""

import hashlib

from txnlake.functions.keys import surrogate_key


def test_keys_of_small_huge_and_missing_components(spark):
    texts = {
        1.25: "1250000", -0.000003: "-3", 0.0: "0", -0.0: "0", 1e31: "1" + "0" * 37,
        1e33: "1" + "0" * 39, -2.5e40: "-25" + "0" * 45, 1e308: "1" + "0" * 314,
    }
    missing = [float("inf"), float("-inf"), float("nan"), None]
    rows = [(i, value, 1.0) for i, value in enumerate([*texts, *missing])]
    keyed = spark.createDataFrame(rows, "i int, a double, b double").select("i", surrogate_key(["a", "b"]).alias("key"))
    found = [key for _, key in sorted(keyed.collect())]
    expected = [int(hashlib.md5(f"{text}|1000000".encode()).hexdigest()[:15], 16) for text in texts.values()]
    # 0.0 and -0.0 are one key of the dictionary above.
    assert found == expected + [None] * len(missing)
