"""Reading JSON message bodies into exact, typed columns.

A body is parsed once, as a ``VARIANT``. That alone would lose what a producer
wrote: numbers become doubles or drop their trailing zeros. So each number is
first rewritten as an object that names its text and holds a bare 0
(``1.50`` becomes ``{"1.50":0}``), in one scan that steps over strings. After
that, no other value can hold a bare number, so a rewritten number is told from
everything else at any nesting depth, and field names are decoded by the parser.

Numbers are then cut and cast as text, so no value passes through binary
floating point, and quoted numbers ("2.50") are accepted like bare ones.

Expressions are written as SQL text: a column costs one call into the JVM to
build, however large its expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# 18 integer and 18 fraction digits: the range every amount must fit.
AMOUNT = DecimalType(36, 18)
AMOUNT_SQL = "DECIMAL(36,18)"
MAX_FRACTION_DIGITS = 18

KINDS = ("string", "text", "json", "amount", "int", "long")

# A number in quotes: sign, integer digits, optional fraction, optional exponent.
_QUOTED_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# Possessive, so a long string needs no deeper stack than a short one.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[\s,}\]]|$)"
# Each match starts where the last one ended, so no match begins inside a string.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|' + _STRING + r")*+)(" + _JSON_NUMBER + ")"
# The type of a rewritten number, around its text.
_BEFORE, _AFTER = "OBJECT<`", "`: BIGINT>"
_FAR = 1000  # exponents beyond this are all alike: too large, or too precise


def q(name: str) -> str:
    """Quote a column or field name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def rewritten_sql(value: str) -> str:
    """SQL for the body with every number as an object."""
    return f"""regexp_replace({value}, r'{_NEXT_NUMBER}', '$1{{"$2":0}}')"""


def _as_written(rewritten: str) -> str:
    return f"""regexp_replace({rewritten}, '[{{]"([0-9.eE+-]+)":0[}}]', '$1')"""


def parsed_sql(rewritten: str) -> str:
    """SQL for a body of :func:`rewritten_sql`, parsed inside ``[[body],0]``."""
    return f"try_parse_json(concat('[[', {rewritten}, '],0]'))"


def parsed_is_object_sql(value: str, parsed: str) -> str:
    """SQL that is true when a body read by :func:`parsed_sql` is one JSON object and nothing else.

    Text before or after the object would move or replace the closing 0, which a
    body cannot write itself. Repeated field names are allowed (see
    :data:`ledgerflow.session.JOB_CONF`).
    """
    closing = f"schema_of_variant(try_variant_get({parsed}, '$[1]', 'variant'))"
    return f"coalesce({closing} = 'BIGINT' AND try_variant_get({parsed}, '$[0][1]', 'variant') IS NULL AND {value} rlike '^[ \\t\\r\\n]*[{{]', false)"


def is_object_sql(value: str) -> str:
    """SQL that is true when the text is one JSON object and nothing else, false otherwise."""
    return f"transform(array({parsed_sql(rewritten_sql(value))}), p -> {parsed_is_object_sql(value, 'p')})[0]"


def _field_sql(parsed: str, name: str) -> str:
    path = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"""try_variant_get({parsed}, '$[0][0]["{path}"]', 'variant')"""


def is_json_null(value: Column) -> Column:
    """True when the body is the JSON literal ``null`` (surrounding white space allowed)."""
    return F.coalesce(F.btrim(value, F.lit(" \t\r\n")) == F.lit("null"), F.lit(False))


def parse_fields(df: DataFrame, fields: dict[str, str], value: str = "value") -> DataFrame:
    """Add typed columns for the named top-level fields of the JSON ``value``.

    Kinds:
      * ``string``: text as written; a non-string value gives its JSON text.
      * ``text``: text as written, null unless the value is a JSON string.
      * ``json``: like ``string``, for fields that often hold objects: it saves
        parsing them again, and gives their fields in another order.
      * ``amount``: exact ``DECIMAL(36,18)`` plus ``<f>__state`` ('ok',
        'missing' for absent or JSON null, 'bad' for a non-number or a value
        beyond 18 integer or 18 fraction digits) and ``<f>__scale`` (fraction
        digits minus exponent as written, null if not a number).
      * ``int`` / ``long``: integer part toward zero of a number or numeric
        string, plus ``<f>__state`` as for amounts.

    A repeated field counts with its last value. Also adds ``is_object``. The
    work is staged over several projections so that each step runs once per row,
    and the new columns leave through a one-row generator: a later filter on them
    cannot be pushed below it into the parse (which would parse each row twice),
    while filters on the input columns still reach the scan.
    """
    for name, kind in fields.items():
        if kind not in KINDS:
            raise ValueError(f"unknown kind {kind!r} for field {name!r}")
    numeric = [n for n, k in fields.items() if k in ("amount", "int", "long")]

    stage = df.selectExpr("*", f"{rewritten_sql(q(value))} AS __rewritten").selectExpr("*", f"{parsed_sql('__rewritten')} AS __body")
    stage = stage.selectExpr("*", f"{parsed_is_object_sql(q(value), '__body')} AS is_object", *[f"{_field_sql('__body', n)} AS {q('__v_' + n)}" for n in fields])
    stage = stage.selectExpr("*", *[f"schema_of_variant({q('__v_' + n)}) AS {q('__type_' + n)}" for n in fields])
    texts = []
    for n, k in fields.items():
        v, t = q("__v_" + n), q("__type_" + n)
        text, number = f"CAST({v} AS STRING)", f"substr({t}, {len(_BEFORE) + 1}, length({t}) - {len(_BEFORE + _AFTER)})"
        is_number = f"endswith({t}, '{_AFTER}')"
        if k == "text":
            texts.append(f"CASE WHEN {t} = 'STRING' THEN {text} END AS {q('__text_' + n)}")
        elif k in ("string", "json"):
            nested = _as_written(f"to_json({v})" if k == "json" else f"from_json(__rewritten, '{q(n)} STRING').{q(n)}")
            texts.append(
                f"CASE WHEN {t} = 'STRING' OR {t} = 'BOOLEAN' THEN {text} WHEN {is_number} THEN {number} "
                f"WHEN {t} <> 'VOID' THEN {nested} END AS {q('__text_' + n)}"
            )
        else:
            quoted = f"transform(array({text}), s -> CASE WHEN s rlike r'{_QUOTED_NUMBER}' THEN s END)[0]"
            texts.append(f"CASE WHEN {is_number} THEN {number} WHEN {t} = 'STRING' THEN {quoted} END AS {q('__text_' + n)}")
    stage = stage.selectExpr("*", *texts)
    # A number's text up to its exponent, and the exponent.
    stage = stage.selectExpr("*", *[f"substring_index(replace({q('__text_' + n)}, 'E', 'e'), 'e', 1) AS {q('__digits_' + n)}" for n in numeric])
    parts = []
    for n in numeric:
        text, digits = q("__text_" + n), q("__digits_" + n)
        written = f"substr({text}, length({digits}) + 2)"
        far = f"CASE WHEN startswith({written}, '-') THEN -{_FAR} ELSE {_FAR} END"
        exponent = f"CAST(coalesce(greatest(-{_FAR}, least({_FAR}, try_cast({written} AS BIGINT))), {far}) AS INT)"
        parts.append(f"CASE WHEN length({text}) = length({digits}) THEN 0 WHEN {text} IS NOT NULL THEN {exponent} END AS {q('__exp_' + n)}")
        parts.append(f"CASE WHEN contains({digits}, '.') THEN substring_index({digits}, '.', -1) ELSE '' END AS {q('__frac_' + n)}")
    stage = stage.selectExpr("*", *parts)
    values = []
    for n in numeric:
        digits, exponent, fraction = q("__digits_" + n), q("__exp_" + n), q("__frac_" + n)
        if fields[n] == "amount":
            plain = f"CASE WHEN {exponent} = 0 THEN {digits} ELSE concat({digits}, 'e', {exponent}) END"
            # Zeros at the end need no place, also those before the point (100E-20); zero fits always.
            every = f"replace({digits}, '.', '')"
            fits = (
                f"(length(trim(TRAILING '0' FROM {fraction})) - {exponent} <= {MAX_FRACTION_DIGITS} OR trim(TRAILING '0' FROM {every}) IN ('', '-', '+') "
                f"OR length({fraction}) - {exponent} - length({every}) + length(trim(TRAILING '0' FROM {every})) <= {MAX_FRACTION_DIGITS})"
            )
            values.append(f"CASE WHEN {fits} THEN try_cast({plain} AS {AMOUNT_SQL}) END AS {q('__num_' + n)}")
        else:
            # The exponent moves the point, and what lies behind it is cut off.
            whole = f"substring_index({digits}, '.', 1)"
            moved = f"(length({whole}) + {exponent})"
            cut = f"rpad(concat({whole}, {fraction}), greatest({moved}, 0), '0')"
            integer = f"CASE WHEN {exponent} = 0 THEN {whole} ELSE {cut} END"
            kind = "INT" if fields[n] == "int" else "BIGINT"
            # Without a digit before the point, the integer part is 0.
            values.append(f"try_cast(regexp_replace({integer}, '^[+-]?$', '0') AS {kind}) AS {q('__num_' + n)}")
    stage = stage.selectExpr("*", *values)

    final = []
    for n, k in fields.items():
        if n not in numeric:
            final.append(f"{q('__text_' + n)} AS {q(n)}")
            continue
        number, t = q("__num_" + n), q("__type_" + n)
        final.append(f"{number} AS {q(n)}")
        if k == "amount":
            final.append(f"length({q('__frac_' + n)}) - {q('__exp_' + n)} AS {q(n + '__scale')}")
        final.append(f"CASE WHEN {number} IS NOT NULL THEN 'ok' WHEN {t} IS NULL OR {t} = 'VOID' THEN 'missing' ELSE 'bad' END AS {q(n + '__state')}")
    stage = stage.selectExpr("*", *final)
    added = [c for c in stage.columns if c not in df.columns and not c.startswith("__")]
    return with_barrier(stage.select(*[q(c) for c in df.columns + added]), added)


def with_barrier(df: DataFrame, added: list[str]) -> DataFrame:
    """Pass the ``added`` columns through a one-row generator.

    Filters on these columns then stay above the generator instead of being
    pushed into (and re-evaluating) the expressions that compute them.
    """
    kept = [q(c) for c in df.columns if c not in added]
    return df.selectExpr(*kept, f"inline(array(struct({', '.join(q(c) for c in added)})))")


def keep_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, as a 0-or-1-row generator.

    A plain filter over parsed columns would be pushed below the projection
    that parses them and make Spark parse every kept row twice; a generator
    is a barrier to that pushdown, and it is also exactly a flat map.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
