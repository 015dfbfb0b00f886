"""Strict JSON parsing against a declared schema.

``from_json`` is too permissive for a price feed: it partially parses truncated documents, wraps an
object where an array was declared and drops a whole array if one element has the wrong type. These
functions parse to Spark's variant type first, then cast to the declared schema field by field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind
from tidemark.functions.numeric import as_column

# Variants are limited to 128 MiB, and strings within them to 20 million characters. Documents up to
# this many bytes cannot exceed either limit.
_SAFE_DOCUMENT_SIZE = 16 << 20
_TOO_LARGE_MESSAGE = (
    "A JSON document is too large for Spark to parse (128 MiB); deliver it in pages"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one complete JSON document.

    Keys are case-sensitive. Calls :func:`allow_duplicate_json_keys` on the active session. Fields
    that are missing or do not match the declared structure are null. Declare a leaf as ``variant``
    to distinguish JSON numbers from strings later. A valid document that is too large for Spark
    fails the job, since returning null would misreport it as malformed.
    """
    allow_duplicate_json_keys(SparkSession.active())
    # The parser stops after the first value, so wrap the text in an array to detect trailing data.
    # The sentinel appended after the document is its own hash, so the document cannot spoof it.
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    is_complete = F.get_json_object(wrapped, "$[1]") == sentinel

    def extract_document(variant: Column) -> Column:
        has_sentinel = F.try_variant_get(variant, "$[1]", "string") == sentinel
        is_too_large = (
            variant.isNull()
            & (F.octet_length(text) > _SAFE_DOCUMENT_SIZE)
            & is_complete
        )
        parsed = F.when(has_sentinel, F.try_variant_get(variant, "$[0]", schema))
        return parsed.when(is_too_large, F.raise_error(_TOO_LARGE_MESSAGE))

    return bind(F.try_parse_json(wrapped), extract_document)


def parse_parallel_arrays(text: Column | str, columns: Mapping[str, str]) -> Column:
    """Parse a JSON object of parallel arrays into an array of structs, given each element type.

    Returns null if any array is missing or their lengths differ.
    """
    array_fields = ", ".join(
        f"`{name}`: array<{dtype}>" for name, dtype in columns.items()
    )

    def zip_arrays(document: Column) -> Column:
        arrays = [document[name] for name in columns]
        sizes = F.array(*map(F.array_size, arrays))
        return F.when(
            F.forall(sizes, lambda size: size == sizes[0]), F.arrays_zip(*arrays)
        )

    row_fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in columns.items())
    return bind(parse_document(text, f"struct<{array_fields}>"), zip_arrays).cast(
        f"array<struct<{row_fields}>>"
    )


def filter_json_objects(items: Column) -> Column:
    """Filter a parsed array of structs to the elements that were JSON objects."""
    return F.filter(items, lambda item: item.isNotNull())


def json_integer(variant: Column) -> Column:
    """Extract a JSON integer from a variant; null for ``"12"``, ``1.5`` or any other type."""
    return F.when(
        F.schema_of_variant(variant) == "BIGINT", F.to_json(variant).try_cast("bigint")
    )


def json_number(variant: Column) -> Column:
    """Extract a JSON number from a variant as a double; null for any other type."""
    return F.when(
        F.schema_of_variant(variant) != "STRING", F.to_json(variant).try_cast("double")
    )


def json_raw_string(variant: Column) -> Column:
    """Extract a JSON string from a variant without unescaping it; null for any other type.

    This is sufficient for parsing dates and numbers, at a third of the cost of a cast to string.
    """
    return F.when(
        F.schema_of_variant(variant) == "STRING",
        F.btrim(F.to_json(variant), F.lit('"')),
    )
