"""Document archives of the wallet and chain-log topics, and the quarantine.

A message is archived when its body is a JSON object (``{}`` and field names
with ``.`` or a leading ``$`` included); its text is stored byte for byte
beside a parsed ``VARIANT`` document, so any field can be read back by name.
Every other message goes to the rejects table with a reason. Nothing is
deduplicated by content: a body resent under a new message id is a new
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json_values import is_object_sql, with_barrier
from ledgerflow.sources.topics import ENVELOPE_COLUMNS, distinct_messages

ARCHIVE_COLUMNS = ["msg_id", "topic", "partition", "offset", "timestamp", "value"]
NOT_OBJECT = "body is not a JSON object"


def flag_objects(messages: DataFrame) -> DataFrame:
    """Distinct messages of one topic with ``_object``: whether the body is a JSON object."""
    return distinct_messages(
        with_barrier(messages.select(*ARCHIVE_COLUMNS, F.expr(is_object_sql("value")).alias("_object")), ["_object"])
    )


def split_archive(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(archived, rejected) distinct messages of one archive topic.

    The object test runs once per row in the projection below the dedupe; both
    outputs read its flag, not the text.
    """
    flagged = flag_objects(messages)
    archived = flagged.filter(F.col("_object")).drop("_object")
    rejected = flagged.filter(~F.col("_object")).drop("_object").withColumn("reject_reason", F.lit(NOT_OBJECT))
    return archived, rejected


def with_document(archived: DataFrame) -> DataFrame:
    """Adds ``doc``: the body parsed as a VARIANT, readable by any field name
    (``variant_get(doc, '$["a.b"]', 'int')``). The raw ``value`` stays beside
    it because a VARIANT normalises numbers (trailing zeros, exponents)."""
    return archived.withColumn("doc", F.try_parse_json(F.col("value")))


def document_fields(archived: DataFrame) -> DataFrame:
    """One row per archived document and top-level field, with the field's JSON type.

    The VARIANT document is viewed as a map of field name (as written, after
    JSON unescaping) to VARIANT value; ``schema_of_variant`` of each value gives
    its JSON type: object, array, string, number, boolean or null.
    """
    docs = with_document(archived.select("msg_id", "topic", "value"))
    entries = docs.select("msg_id", "topic", F.explode(F.map_entries(F.col("doc").cast("map<string,variant>"))).alias("e"))
    typed = entries.select(
        "msg_id", "topic", F.col("e.key").alias("field"),
        F.is_variant_null(F.col("e.value")).alias("_null"), F.schema_of_variant(F.col("e.value")).alias("_schema"),
    )
    kind = (
        F.when(F.col("_null"), F.lit("null"))
        .when(F.col("_schema").startswith("OBJECT"), F.lit("object"))
        .when(F.col("_schema").startswith("ARRAY"), F.lit("array"))
        .when(F.col("_schema") == "STRING", F.lit("string"))
        .when(F.col("_schema") == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
    return typed.select("msg_id", "topic", "field", kind.alias("kind"))


def field_catalog(fields: DataFrame) -> DataFrame:
    """Per topic and field name: documents carrying it and the sorted JSON types seen.

    A field name occurs at most once per document, so counting rows counts
    documents, as a plain partial aggregate (no distinct step, whose shuffle
    would gather every occurrence of a common field in one task).
    """
    return fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


def raw_landing(messages: DataFrame, field: str = "radmon") -> DataFrame:
    """Every distinct message body, unparsed, in one text field."""
    return distinct_messages(messages.select("msg_id", F.col("value").alias(field)))


def envelope_only(messages: DataFrame) -> DataFrame:
    """Distinct messages with the envelope unchanged."""
    return distinct_messages(messages.select(*ENVELOPE_COLUMNS))


# An address has 40 hex digits after 0x, a transaction hash 64.
IDENTIFIER = "0x(?:[0-9a-fA-F]{64}|[0-9a-fA-F]{40})(?![0-9a-fA-F])"


def with_pseudonyms(text: str, secret: str) -> Column:
    """The column ``text`` with each address and transaction hash replaced by digits of a keyed digest.

    Letter case does not matter: all spellings of an address get the same pseudonym.
    """
    found = F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))
    digits = lambda i: F.substring(F.sha2(F.concat(F.lit(secret), F.lower(i)), 256), F.lit(1), F.length(i) - 2)
    between = F.split(text, IDENTIFIER, -1)
    return F.array_join(F.zip_with(between, found, lambda b, i: F.concat(b, F.coalesce(F.concat(F.lit("0x"), digits(i)), F.lit("")))), "")


def pseudonymous_objects(messages: DataFrame, secret: str) -> DataFrame:
    """Distinct JSON-object messages without their keys, identifiers in the body replaced."""
    objects = messages.select(*ARCHIVE_COLUMNS).filter(is_object_sql("value"))
    return distinct_messages(objects.withColumn("value", with_pseudonyms("value", secret)))
