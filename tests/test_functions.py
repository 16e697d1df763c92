import math

from pyspark.sql import functions as F

from beanline.functions.tags import DELIMITER_CODEPOINTS, distinct_tokens, tokens
from beanline.functions.text import digits_as_bigint, fill_null, strip_ascii


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_all_ascii_whitespace_only(spark):
    assert one(spark, strip_ascii, " \ta\n ") == "a"
    assert one(spark, strip_ascii, "\x0b\x0cin ner\r") == "in ner"
    # a no-break space is not ASCII white space and stays
    assert one(spark, strip_ascii, "\xa0a ") == "\xa0a"


def test_altitude_digits(spark):
    assert one(spark, digits_as_bigint, "1,850 m") == 1850
    assert one(spark, digits_as_bigint, "1800-2000") == 18002000
    assert one(spark, digits_as_bigint, "1.5 km") == 15
    assert one(spark, digits_as_bigint, "approx. 1850 MASL") == 1850
    assert one(spark, digits_as_bigint, "n/a") is None
    assert one(spark, digits_as_bigint, "") is None
    assert one(spark, digits_as_bigint, "9" * 20) is None
    assert one(spark, digits_as_bigint, "１８５０") is None  # full-width digits
    assert one(spark, digits_as_bigint, None) is None


def test_fill_null_keeps_nan(spark):
    assert one(spark, lambda c: fill_null(c, 82.0), None, "double") == 82.0
    assert math.isnan(one(spark, lambda c: fill_null(c, 82.0), float("nan"), "double"))


def test_tokens_split_on_every_python_whitespace(spark):
    python_ws = [cp for cp in range(0x110000) if chr(cp).isspace()]
    assert sorted(set(python_ws) | {ord(c) for c in ",/;"}) == DELIMITER_CODEPOINTS
    text = "A" + "".join(chr(cp) for cp in DELIMITER_CODEPOINTS) + "b,,c"
    assert one(spark, tokens, text) == ["a", "b", "c"]


def test_tokens_examples(spark):
    assert one(spark, tokens, "citrus floral, bright") == ["citrus", "floral", "bright"]
    assert one(spark, tokens, "citrus\xa0floral, bright;") == ["citrus", "floral", "bright"]
    assert one(spark, tokens, "Dark Chocolate / CRÈME") == ["dark", "chocolate", "crème"]
    assert one(spark, tokens, "a-b.c") == ["a-b.c"]
    assert one(spark, tokens, "") == []
    assert one(spark, tokens, " \t ") == []
    assert one(spark, tokens, None) == []
    assert one(spark, distinct_tokens, "Citrus citrus CITRUS") == ["citrus"]


def test_tokens_agree_with_python_splitting(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    # made-up note text: letters (some accented), delimiters and Unicode spaces
    alphabet = list("abcXYZéÈ") + [",", "/", ";", " ", "\t", "\n", "\xa0", " ", "　", "\x1c", "\x85"]

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=30), min_size=20, max_size=20))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = {r.i: r.k for r in df.select("i", tokens(F.col("t")).alias("k")).collect()}
        for i, text in enumerate(texts):
            expected = [w.lower() for piece in re.split("[,/;]", text) for w in piece.split()]
            assert got[i] == expected, repr(text)

    check()
