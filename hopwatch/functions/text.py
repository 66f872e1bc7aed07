"""Text column expressions: splitting, stripping, validating and formatting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed by :func:`strip_ws`: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

#: An integer written as an optional minus sign and ASCII digits, nothing else.
#: ``\z`` anchors at the true end; ``$`` would also accept a trailing newline.
INTEGER_TEXT = r"^-?[0-9]+\z"

#: A plain decimal: optional sign, digits and at most one point, at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(c: str | Column, delimiter: str = "|") -> Column:
    """Split on a literal delimiter, keeping empty and trailing empty fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(col_(c), pattern, -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split array; null when the array is too short."""
    return F.get(parts, F.lit(index))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (not only spaces)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_integer_text(c: str | Column) -> Column:
    """True when the text is a 32-bit integer without spaces or a plus sign."""
    c = col_(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (no exponent, no spaces)."""
    return col_(c).rlike(DECIMAL_TEXT)


def join_fields(cols: list[Column], delimiter: str = "|") -> Column:
    """Join fields with a delimiter, writing nulls as empty fields.

    ``concat_ws`` would skip a null and shift every later field, so nulls are
    replaced by empty strings first.
    """
    return F.array_join(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols]),
                        delimiter)


def _shortest_scientific(value: Column) -> Column:
    """Fewest significant digits (1 to 9) that read back as the same float.

    Each candidate rounds the float's exact value to ``p`` digits; the first
    that round-trips is the shortest, and among equally short ones the
    closest.  (The JVM's own float-to-text is not always shortest.)
    """
    d = value.cast("double")
    candidates = []
    for p in range(1, 10):
        text = F.format_string(f"%.{p - 1}e", d)
        candidates.append(F.when(text.cast("float") == value, text))
    return F.coalesce(*candidates)


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` once, so it is not copied per use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _plain_from_scientific(sci: Column) -> Column:
    """``d.ddddE[+-]xx`` (no sign) as a plain decimal with a digit after the point."""
    def from_parts(mant, exp):
        digits = F.regexp_replace(mant, r"\.", "")
        int_len = exp + 1
        padded = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
        frac = F.regexp_replace(F.substr(padded, int_len + 1), "0+$", "")
        large = F.concat(F.substr(padded, F.lit(1), int_len), F.lit("."),
                         F.when(frac == "", F.lit("0")).otherwise(frac))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1),
                         F.regexp_replace(digits, "0+$", ""))
        return F.when(exp >= 0, large).otherwise(small)
    return _let(sci, lambda s: from_parts(
        F.substring_index(s, "E", 1), F.substring_index(s, "E", -1).try_cast("int")))


def float_text(c: str | Column) -> Column:
    """Shortest plain decimal that reads back as the same 32-bit float.

    Always has a digit after the point (``74`` -> ``74.0``) and never uses an
    exponent, so the text passes :data:`DECIMAL_TEXT`.
    """
    def signed(sci):
        unsigned = F.when(sci.startswith("-"), F.substr(sci, F.lit(2))).otherwise(sci)
        sign = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        return F.concat(sign, _plain_from_scientific(unsigned))

    def render(v):
        finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        return (F.when(v.isNull(), F.lit(None).cast("string"))
                .when(~finite, v.cast("string"))
                .otherwise(_let(F.upper(_shortest_scientific(v)), signed)))
    return _let(col_(c).cast("float"), render)


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object with nothing after it; false for null.

    Spark's JSON functions stop reading at the closing brace.  Within brackets,
    anything that follows is an error or another element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))
