"""Decimal text against Python's decimal module on generated numbers.

Numbers are written the way a Java BigDecimal prints them (plain, or with an
exponent), sometimes quoted; the text of each value and of the difference of
two values must equal Python's plain formatting, which keeps the scale.
"""

from __future__ import annotations

import decimal
import json
import random
from decimal import Decimal

from ledgerflow.functions.decimal_text import fixed_text_sql, max_scale_sql, plain_text_sql, stripped_text_sql
from ledgerflow.functions.json_values import parse_fields

decimal.getcontext().prec = 100


def _written(rng: random.Random) -> str:
    digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 16))).lstrip("0") or "0"
    sign = "-" if rng.random() < 0.3 and digits != "0" else ""
    scale = rng.randint(-3, 18)
    d = Decimal(f"{sign}{digits}").scaleb(-scale)
    if abs(d) >= Decimal(10) ** 17:
        d = d.scaleb(-2)
    text = str(d)
    return text if rng.random() < 0.7 else f'"{text}"'


def _cases(n: int = 3000, seed: int = 7):
    rng = random.Random(seed)
    return [(_written(rng), _written(rng)) for _ in range(n)]


def _dec(token: str) -> Decimal:
    return Decimal(token.strip('"'))


def test_plain_and_stripped_text_match_python(spark):
    cases = _cases()
    rows = [(i, "{" + f'"x":{a},"y":{b}' + "}") for i, (a, b) in enumerate(cases)]
    df = parse_fields(spark.createDataFrame(rows, "i int, value string"), {"x": "amount", "y": "amount"})
    df = df.selectExpr(
        "i", "x__state", "y__state", "x__scale", "y__scale",
        f"{fixed_text_sql('x')} AS fx", f"{fixed_text_sql('CAST(x - y AS DECIMAL(38,18))')} AS fd",
        f"{stripped_text_sql('x')} AS sx",
    ).selectExpr(
        "i", "x__state", "y__state",
        f"{plain_text_sql('fx', 'x__scale')} AS px",
        f"{plain_text_sql('fd', max_scale_sql('x__scale', 'y__scale'))} AS pd",
        "sx",
    )
    got = {r.i: r for r in df.collect()}
    for i, (a, b) in enumerate(cases):
        r = got[i]
        da, db = _dec(a), _dec(b)
        fits = all(abs(v) < Decimal(10) ** 18 and v == v.quantize(Decimal("1e-18")) for v in (da, db))
        assert (r.x__state == "ok" and r.y__state == "ok") == fits, (a, b)
        if not fits:
            continue
        assert r.px == format(da, "f"), a
        assert r.pd == format(da - db, "f"), (a, b)
        assert r.sx == (format(da.normalize(), "f") if da != 0 else "0"), a


def test_rejects_numbers_beyond_the_range(spark):
    bodies = [json.dumps({"x": 1}).replace("1", t) for t in ("1E+18", "0.0000000000000000001", "1.0000000000000000000", '"1,5"', '"abc"', "true", "null")]
    df = parse_fields(spark.createDataFrame([(b,) for b in bodies], "value string"), {"x": "amount"})
    states = [r.x__state for r in df.select("x__state").collect()]
    assert states == ["bad", "bad", "ok", "bad", "bad", "bad", "missing"]
