"""Fee maps on generated coin lists against plain dict semantics."""

from __future__ import annotations

import random

from ledgerflow.functions.fees import fee_entries_sql, overwritten_fees_sql


def test_fee_entries_and_overwrites_match_dict_semantics(spark):
    rng = random.Random(11)
    coins = ["USDT", "usdt", "BTC", "ETH", " BTC"]
    rows = []
    for i in range(400):
        picked = [rng.choice(coins) for _ in range(3)]
        fees = [f"{rng.randint(0, 99)}.{rng.randint(0, 99):02d}" for _ in range(3)]
        rows.append((i, *picked, *fees))
    df = spark.createDataFrame(rows, "i int, c1 string, c2 string, c3 string, f1 string, f2 string, f3 string")
    pairs = [("c1", "f1"), ("c2", "f2"), ("c3", "f3")]
    got = df.selectExpr("i", f"{fee_entries_sql(pairs)} AS e", f"{overwritten_fees_sql(pairs)} AS o").collect()
    for r in got:
        _, c1, c2, c3, f1, f2, f3 = rows[r.i]
        written = [(c1, f1), (c2, f2), (c3, f3)]
        final: dict = {}
        for coin, fee in written:
            final[coin] = fee
        assert [(e.coin, e.fee) for e in r.e] == sorted(final.items())
        lost = {}
        for coin in final:
            named = [fee for c, fee in written if c == coin]
            if len(named) > 1:
                lost[coin] = (named[0], named[-1], len(named))
        assert {o.coin: (o.lost_fee, o.kept_fee, o.entries) for o in r.o} == lost
