"""FarmHash Fingerprint64: published vectors, and agreement with the Guava implementation bundled with Spark."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelkit.functions.farmhash import farm_fingerprint, fingerprint64_text
from funnelkit.operators.assignment import arm_of

VECTORS = [
    ("", -7286425919675154353),
    ("8", -6529025537284954989),
    ("é", 693143013273849025),
    ("user_A", -7389770872078215780),
    ("test_user_abc", 3250257727129307228),
    ("test_user_xyz", -6652505940240462257),
    ("12345678.1234567890", -2890597401446983917),
    ("a" * 40, 2168401864796137711),
    ("a" * 100, -5292745882565470998),
]


@pytest.mark.parametrize("text,expected", VECTORS)
def test_vectors(text, expected):
    assert fingerprint64_text(text) == expected


def _guava(spark):
    jvm = spark.sparkContext._jvm
    fn = jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    utf8 = jvm.java.nio.charset.StandardCharsets.UTF_8
    return lambda s: fn.hashString(s, utf8).asLong()


@settings(max_examples=300, deadline=None)
@given(st.text(min_size=0, max_size=300))
def test_matches_guava_on_random_text(spark, text):
    assert fingerprint64_text(text) == _guava(spark)(text)


def test_every_length_up_to_200_matches_guava(spark):
    g = _guava(spark)
    for n in range(0, 201):
        s = "".join(chr(ord("a") + (i * 7 + n) % 26) for i in range(n))
        assert fingerprint64_text(s) == g(s), n


def test_udf_and_arms(spark):
    rows = [(t,) for t, _ in VECTORS] + [(None,)]
    df = spark.createDataFrame(rows, "u string")
    got = {r["u"]: (r["fp"], r["arm"]) for r in df.select("u", farm_fingerprint("u").alias("fp"), arm_of("u").alias("arm")).collect()}
    for t, e in VECTORS:
        assert got[t][0] == e
        assert got[t][1] == ("control" if e % 2 == 0 else "treatment")
    assert got[None] == (None, "treatment")
    assert got["test_user_abc"][1] == "control" and got["test_user_xyz"][1] == "treatment"
    assert got["user_A"][1] == "control" and got[""][1] == "treatment"
