"""Fee maps of strategy records.

Entries are built in a fixed order, and a later entry naming an equal coin
(exact, case-sensitive comparison) replaces the earlier one; fees are never
added. Shadowed entries are removed in the expression itself, so the result
does not depend on ``spark.sql.mapKeyDedupPolicy``. The map's entries are kept
sorted by coin, so equal maps are also equal entry by entry.

Pairs are ``(coin_sql, fee_sql)`` SQL texts; the helpers return SQL text.
"""

from __future__ import annotations


def _same(a: str, b: str) -> str:
    return f"coalesce({a} = {b}, false)"


def _any(flags: list[str]) -> str:
    return "(" + " OR ".join(flags) + ")" if flags else "false"


def fee_entries_sql(pairs: list[tuple[str, str]]) -> str:
    """Array of ``struct(coin, fee)`` with shadowed entries removed, sorted by coin."""
    kept = []
    for i, (coin, fee) in enumerate(pairs):
        entry = f"named_struct('coin', {coin}, 'fee', {fee})"
        later = [c for c, _ in pairs[i + 1 :]]
        if later:
            entry = f"CASE WHEN NOT {_any([_same(coin, c) for c in later])} THEN {entry} END"
        kept.append(entry)
    return f"array_sort(array_compact(array({', '.join(kept)})))"


def overwritten_fees_sql(pairs: list[tuple[str, str]]) -> str:
    """Array of ``struct(coin, lost_fee, kept_fee, entries)`` for every coin named
    more than once: the first and the last fee written for it, and how often it
    was named."""
    rows = []
    for i, (coin, fee) in enumerate(pairs):
        earlier = [c for c, _ in pairs[:i]]
        later = pairs[i + 1 :]
        if not later:
            continue
        first_time = f"NOT {_any([_same(coin, c) for c in earlier])}"
        same_later = [_same(coin, c) for c, _ in later]
        last_fee = fee
        for (_, f), same in zip(later, same_later):
            last_fee = f"CASE WHEN {same} THEN {f} ELSE {last_fee} END"
        count = " + ".join(["1"] + [f"CAST({s} AS INT)" for s in same_later])
        rows.append(
            f"CASE WHEN {first_time} AND {_any(same_later)} THEN "
            f"named_struct('coin', {coin}, 'lost_fee', {fee}, 'kept_fee', {last_fee}, 'entries', {count}) END"
        )
    return f"array_compact(array({', '.join(rows)}))"
