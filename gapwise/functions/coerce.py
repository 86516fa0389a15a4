"""Reading and coercing fields of raw JSON records, as JVM-side column expressions.

A raw record is one JSON object kept as text. It is parsed once into a Variant, and each field is read
from it with ``try_variant_get``, which keeps the difference between a JSON number and a JSON string.
That difference matters: the number ``2003.7`` truncates to the year 2003, while the text ``"2003.0"``
is not an integer and gives NULL.

Text rules (surrounding white space ignored):

* integer: an optional sign and digits only, within the 32-bit range;
* double: decimal or exponent notation with an optional trailing ``d`` or ``f``, or exactly ``NaN``;
* anything else is NULL. JSON numbers and booleans convert directly; null, arrays and objects are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms accepted as numbers.
INT_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
_EDGE_SPACE = r"^\s+|\s+$"


def parse_record(record: Column | str) -> Column:
    """Parse a JSON record text into a Variant; malformed text gives NULL."""
    return F.try_parse_json(F.col(record) if isinstance(record, str) else record)


def field(parsed: Column, name: str) -> Column:
    """The Variant of one top-level field: NULL when missing, a Variant null when JSON null."""
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def field_text(fv: Column) -> Column:
    """A field as text: a JSON string's content unchanged, a number or boolean as its text."""
    return F.try_variant_get(fv, "$", "string")


def field_json(record: Column, fv: Column, name: str) -> Column:
    """A field as its JSON text: strings keep their quotes, numbers keep their digits as written.

    NULL when the field is missing, ``null`` for a JSON null. A Variant normalises numbers (``57.0``
    becomes ``57``), so non-string values take their text from the record itself.
    """
    quoted = is_json_string(fv) | F.is_variant_null(fv)
    return F.when(fv.isNull(), F.lit(None).cast("string")).when(quoted, F.to_json(fv)).otherwise(
        F.get_json_object(record, f"$.{name}")
    )


def is_json_string(fv: Column) -> Column:
    return F.schema_of_variant(fv) == F.lit("STRING")


def _trimmed(fv: Column) -> Column:
    return F.regexp_replace(field_text(fv), _EDGE_SPACE, "")


def coerce_double(fv: Column) -> Column:
    """A field as DOUBLE, or NULL when it is missing or cannot be read as a number."""
    text = _trimmed(fv)
    from_text = F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(DOUBLE_TEXT), F.regexp_replace(text, "[dDfF]$", "").try_cast("double")
    )
    return F.when(is_json_string(fv), from_text).otherwise(F.try_variant_get(fv, "$", "double"))


def coerce_int(fv: Column) -> Column:
    """A field as a 32-bit INT: numbers truncate toward zero, text must be an optional sign and digits."""
    text = _trimmed(fv)
    from_text = F.when(text.rlike(INT_TEXT), text.try_cast("int"))
    return F.when(is_json_string(fv), from_text).otherwise(F.try_variant_get(fv, "$", "int"))


def is_unreadable(fv: Column, coerced: Column) -> Column:
    """True when a field is present and not JSON null, yet its coercion gave NULL."""
    return fv.isNotNull() & ~F.is_variant_null(fv) & coerced.isNull()


# --- Reading many fields of a record in one pass -----------------------------------------------


KINDS = ("text", "int", "bigint", "double")


def _sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_fields(
    records: DataFrame,
    fields: list[tuple[str, str, str]],
    keep: list[str],
    keep_variants: bool = False,
) -> DataFrame:
    """Read several JSON fields of ``record`` in one parse, each as text or coerced by its kind.

    ``fields`` lists (output column, JSON field, kind) with kind one of 'text', 'int', 'bigint' or
    'double'; ``keep`` names input columns to carry along. ``from_json`` with a schema of just these
    fields skips everything else in the record (long comments, unused fields). Text fields are read
    as strings, which keeps a string's content unchanged and a number as written. Typed fields are
    read as Variants, so a JSON number and a JSON string stay distinguishable; the trimmed text of a
    string value is computed once and the rules reuse it. With ``keep_variants`` the Variant of each
    typed field is kept as ``_f_<field>``. Malformed records give NULL fields.

    The parsed fields leave through a one-row generator (``inline``): predicates on them, such as
    ``value IS NOT NULL``, then stay above it instead of being pushed into the scan with the whole
    parse substituted into each predicate, so every record is parsed exactly once. The projections
    are written as SQL expressions, which Spark parses in one call each.
    """
    for _, _, kind in fields:
        if kind not in KINDS:
            raise ValueError(f"unknown field kind {kind!r}")
    names = sorted({json_field for _, json_field, _ in fields})
    typed = sorted({json_field for _, json_field, kind in fields if kind != "text"})
    schema = ", ".join(f"{_quoted(n)} {'VARIANT' if n in typed else 'STRING'}" for n in names)
    kept = [_quoted(c) for c in keep]
    parsed = records.selectExpr(*kept, f"from_json(record, {_sql_string(schema)}) AS _s")
    members = [f"{_sql_string('_f_' + n)}, _s.{_quoted(n)}" for n in names]
    members += [
        f"{_sql_string('_t_' + n)}, CASE WHEN schema_of_variant(_s.{_quoted(n)}) = 'STRING' "
        f"THEN regexp_replace(try_variant_get(_s.{_quoted(n)}, '$', 'string'), {_sql_string(_EDGE_SPACE)}, '') END"
        for n in typed
    ]
    prepared = parsed.selectExpr(*kept, f"inline(array(named_struct({', '.join(members)})))")
    out = []
    for column, json_field, kind in fields:
        fv, text = _quoted("_f_" + json_field), _quoted("_t_" + json_field)
        if kind == "text":
            expr = f"try_variant_get({fv}, '$', 'string')" if json_field in typed else fv
        elif kind == "double":
            expr = (
                f"CASE WHEN {text} IS NOT NULL THEN (CASE WHEN {text} = 'NaN' THEN double('NaN') "
                f"WHEN {text} RLIKE {_sql_string(DOUBLE_TEXT)} "
                f"THEN try_cast(regexp_replace({text}, '[dDfF]$', '') AS DOUBLE) END) "
                f"ELSE try_variant_get({fv}, '$', 'double') END"
            )
        else:
            sql_type = "INT" if kind == "int" else "BIGINT"
            expr = (
                f"CASE WHEN {text} IS NOT NULL THEN (CASE WHEN {text} RLIKE {_sql_string(INT_TEXT)} "
                f"THEN try_cast({text} AS {sql_type}) END) "
                f"ELSE try_variant_get({fv}, '$', '{sql_type.lower()}') END"
            )
        out.append(f"{expr} AS {_quoted(column)}")
    variants = [_quoted("_f_" + n) for n in typed] if keep_variants else []
    return prepared.selectExpr(*kept, *out, *variants)
