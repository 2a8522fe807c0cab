"""Ticket telemetry: the JSON payload carrying browser, OS and priority.

Two readings of the payload exist on purpose. Silver tickets use a lenient
parse (single-quoted JSON is accepted, malformed text yields NULL fields), as
the ingestion has always done. Validation uses a strict parse through Spark's
VARIANT type, where only standard JSON objects pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revload.schemas import PRIORITIES, TELEMETRY_SCHEMA


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_object(text: Column, schema: str, options: dict[str, str] | None = None) -> Column:
    """The text read as ``schema`` if it is one JSON object and nothing else.

    Spark's parser stops after the first value; inside brackets, whatever
    follows the object makes the array longer or the text unreadable. Text that
    closes the bracket itself is unreadable as the value of a field.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", options)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v: {schema}>", options)["v"]
    return F.when((F.size(found) == 1) & text.rlike(r"\}\s*$") & (~text.contains("]") | field.isNotNull()), found[0])


def parse_telemetry(text: Column | str) -> Column:
    """Struct of (browser, os, priority) from the payload; key names are
    case-sensitive and values keep their case and spaces."""
    return _only_object(_c(text), f"struct<{TELEMETRY_SCHEMA}>")


def parse_priority(text: Column | str) -> Column:
    """Only the payload's ``priority`` (same rules as ``parse_telemetry``);
    building one field instead of three makes the parse cheaper."""
    return _only_object(_c(text), "struct<priority string>").getField("priority")


def is_high(priority: Column | str) -> Column:
    """1 unless the priority is present and its upper-cased text is not HIGH.

    A missing priority therefore counts as high, as the gold model always has.
    """
    p = _c(priority)
    return F.when(F.upper(p) != F.lit("HIGH"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def strict_priority_problem(text: Column | str) -> Column:
    """Why a payload fails strict validation, or NULL when it passes.

    missing: NULL or blank text; unparseable: not a standard JSON object;
    no_priority: no top-level ``priority`` string; bad_priority: a value other
    than exactly High, Medium or Low.

    Most payloads are valid, so a streaming parse with every lenient option
    off accepts them first; only the rest are parsed into a VARIANT, whose
    value types tell the failure reasons apart.
    """
    t = _c(text)
    quick = _only_object(t, "map<string,string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    passes = t.rlike(r"^\s*\{") & quick.getItem("priority").isin(*PRIORITIES)
    # Text that parses as the only element of an array and opens with a brace
    # is an object; testing the brace is far cheaper than deriving the schema.
    doc = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    alone = (F.try_variant_get(doc, "$[1]", "variant").isNull() & t.rlike(r"^\s*\{") & t.rlike(r"\}\s*$")
             & (~t.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()))
    value = F.try_variant_get(doc, "$[0].priority", "variant")
    return (F.when(passes, F.lit(None).cast("string"))
            .when(t.isNull() | t.rlike(r"^\s*$"), F.lit("missing"))
            .when(doc.isNull() | ~alone, F.lit("unparseable"))
            .when(value.isNull() | (F.schema_of_variant(value) != F.lit("STRING")),
                  F.lit("no_priority"))
            .when(~F.try_variant_get(doc, "$[0].priority", "string").isin(*PRIORITIES),
                  F.lit("bad_priority")))
