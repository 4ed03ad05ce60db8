"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from songlake.functions import double_text, platform, state_codes


def python_decimal_text(x: float) -> str:
    """Shortest round-trip digits of ``x`` as a plain decimal with a digit after the point."""
    text = repr(x)
    if "e" not in text and "inf" not in text and "nan" not in text:
        return text if "." in text else text + ".0"
    sign = "-" if text.startswith("-") else ""
    mantissa, exp = text.lstrip("-").split("e")
    digits = mantissa.replace(".", "")
    point = (mantissa.index(".") if "." in mantissa else len(mantissa)) + int(exp)
    if point <= 0:
        return f"{sign}0.{'0' * -point}{digits}"
    if point >= len(digits):
        return f"{sign}{digits}{'0' * (point - len(digits))}.0"
    return f"{sign}{digits[:point]}.{digits[point:]}"


def test_double_text_matches_shortest_round_trip(spark):
    rng = random.Random(5)
    values = [200.0, 511.16363, 1e7, 1.0e-4, 0.002, 123456789.5, -0.0, 1e-5, 169.2726, 9999999.999, 1e21, 5e-324]
    values += [round(rng.uniform(1, 3000), 5) for _ in range(2000)]
    values += [rng.uniform(-1e12, 1e12) for _ in range(300)] + [10 ** rng.uniform(-8, 15) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = dict(df.select("x", double_text("x").alias("t")).collect())
    for v in values:
        assert float(got[v]) == v and "E" not in got[v]
        if not math.isclose(v, 0.0) and 1e-300 < abs(v) < 1e300:
            assert got[v] == python_decimal_text(v), (v, got[v], python_decimal_text(v))


def test_double_text_null_stays_null(spark):
    assert spark.range(1).select(double_text(F.lit(None).cast("double"))).first()[0] is None


def test_platform_rules(spark):
    # Made-up browser strings for the test.
    agents = {None: "Unknown", "Mozilla (iPhone; Windows)": "iPhone", "X (Windows NT 6.1)": "Windows",
              "Y (Macintosh; Intel)": "Mac", "Z (X11; Linux x86_64)": "Linux", "curl/7": "Other", "iphone": "Other"}
    df = spark.createDataFrame([(a,) for a in agents], "ua string")
    got = {r.ua: r.p for r in df.select("ua", platform("ua").alias("p")).collect()}
    assert got == agents


def test_state_codes(spark):
    df = spark.createDataFrame([("Town, CA",), ("A-B-C, NY-NJ-PA",), ("Nowhere",), ("X, Y, TX-TX",)], "loc string")
    got = {r.loc: r.s for r in df.select("loc", state_codes("loc").alias("s")).collect()}
    assert got == {"Town, CA": ["CA"], "A-B-C, NY-NJ-PA": ["NY", "NJ", "PA"], "Nowhere": None, "X, Y, TX-TX": ["TX"]}
