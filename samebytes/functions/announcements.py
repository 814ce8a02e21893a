"""Reading manifest messages: ``{"mainClass": label, "fileName": path}``.

A message is accepted when its value is valid UTF-8 text holding a JSON
object whose ``fileName`` is a string. Field order, white space, escapes and
unknown fields do not matter. Rejected messages get the first reason that
applies: ``null_value``, ``bad_json`` (not UTF-8, not JSON, or not an
object) or ``no_file_name`` (missing, null or not a string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_NULL = "null_value"
REASON_BAD_JSON = "bad_json"
REASON_NO_FILE_NAME = "no_file_name"


# Closes the array that a message is parsed in, to see that the message is one JSON value.
END_OF_MESSAGE = "end of message"


def _one_json_value(text: Column) -> Column:
    """The VARIANT of a text that holds one JSON value and nothing else, or null."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_MESSAGE}"]')))
    alone = (F.try_variant_get(parsed, "$[1]", "string") == END_OF_MESSAGE) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def _is_string_field(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant")) == F.lit("STRING")


def parse_announcements(records: DataFrame) -> DataFrame:
    """Add ``doc``-derived columns: reason (null when accepted), label, path.

    ``records`` needs ``record_value`` (binary). The JSON is parsed once into
    a VARIANT, so type checks on fields do not re-parse the text.
    """
    text = F.col("record_value").cast("string")
    parsed = records.withColumn(
        "_doc", F.when(F.is_valid_utf8(text), _one_json_value(text)))
    doc = F.col("_doc")
    is_object = F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))
    reason = (F.when(F.col("record_value").isNull(), F.lit(REASON_NULL))
              .when(doc.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit(REASON_BAD_JSON))
              .when(~F.coalesce(_is_string_field(doc, "fileName"), F.lit(False)),
                    F.lit(REASON_NO_FILE_NAME)))
    return (parsed
            .withColumn("reason", reason)
            .withColumn("path", F.when(F.col("reason").isNull(),
                                       F.variant_get(doc, "$.fileName", "string")))
            .withColumn("label", F.when(F.col("reason").isNull()
                                        & F.coalesce(_is_string_field(doc, "mainClass"), F.lit(False)),
                                        F.variant_get(doc, "$.mainClass", "string")))
            .drop("_doc"))
