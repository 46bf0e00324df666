"""Number and text expressions: locale numbers, rounding, validity bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A plain number: sign, digits with at most one point or comma, exponent.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_comma_number(c: Column | str) -> Column:
    """Text with a decimal comma or point to double; anything else gives null."""
    return to_number(F.when(_col(c).rlike(PLAIN_NUMBER), F.regexp_replace(_col(c), ",", ".")))


def to_number(c: Column | str, strict: bool = False) -> Column:
    """Text to double.  Lenient mode gives null for all but plain numbers, so also for
    ``NaN``, ``Infinity`` and ``1d``; strict mode raises."""
    text = _col(c).cast("string")
    return _col(c).cast("double") if strict else F.when(text.rlike(PLAIN_NUMBER), text).try_cast("double")


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even, as ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def null_token(c: Column | str, token: str = "null") -> Column:
    """Treat the text ``token`` as missing."""
    return F.nullif(_col(c), F.lit(token))


def strip_prefix(c: Column | str, n: int) -> Column:
    """Drop the first ``n`` characters unconditionally."""
    return F.substring(_col(c), n + 1, 1 << 30)


def contains_or_false(c: Column | str, needle: str) -> Column:
    """Substring test where a null text counts as not containing ``needle``."""
    return F.coalesce(F.contains(_col(c), F.lit(needle)), F.lit(False))


def choose(cond: Column, when_true: Column, when_false: Column) -> Column:
    """Conditional value; a null condition picks ``when_false``."""
    return F.when(cond, when_true).otherwise(when_false)


def latest_of(*cols: Column | str) -> Column:
    """Greatest value, null if any input is null (unlike ``greatest``)."""
    cs = [_col(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def earliest_of(*cols: Column | str) -> Column:
    """Least value, null if any input is null (unlike ``least``)."""
    cs = [_col(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.least(*cs))


def plain_number_text(c: Column | str, decimal_sep: str = ".") -> Column:
    """A double as plain decimal text (no exponent, no grouping).

    Built from the shortest text that reads back to the same double, so the text
    round-trips exactly.  ``1.23E-7`` becomes ``0.000000123``; null stays null.
    For many columns prefer ``with_plain_number_texts``, which keeps the generated
    code small.
    """
    s = _col(c).cast("string")
    return _plain_from_parts(s, F.regexp_extract(s, r"^-?([0-9.]+)E", 1),
                             F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int"), decimal_sep)


def _plain_from_parts(s: Column, mant: Column, exp: Column, decimal_sep: str) -> Column:
    neg = F.startswith(s, F.lit("-"))
    body = F.regexp_replace(s, "^-", "")
    digits = F.regexp_replace(mant, r"\.", "")
    point = F.instr(mant, ".") - F.lit(1) + exp
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, F.lit(1 << 30)))))
    plain = F.when(F.contains(s, F.lit("E")), shifted).otherwise(body)
    plain = F.when(neg, F.concat(F.lit("-"), plain)).otherwise(plain)
    if decimal_sep != ".":
        plain = F.regexp_replace(plain, r"\.", decimal_sep)
    return plain


def with_plain_number_texts(df, cols, decimal_sep: str = "."):
    """Replace double columns ``cols`` of ``df`` by their plain decimal text.

    The work is split into small projections (text, parts, digits, result) so the
    generated code per column stays small and Spark keeps compiling it.
    """
    cols = list(cols)
    if not cols:
        return df
    df = df.withColumns({f"_s_{c}": F.col(c).cast("string") for c in cols})
    df = df.withColumns({
        **{f"_m_{c}": F.regexp_extract(F.col(f"_s_{c}"), r"^-?([0-9.]+)E", 1) for c in cols},
        **{f"_e_{c}": F.regexp_extract(F.col(f"_s_{c}"), r"E(-?[0-9]+)$", 1).try_cast("int")
           for c in cols}})
    df = df.withColumns({
        **{f"_d_{c}": F.regexp_replace(F.col(f"_m_{c}"), r"\.", "") for c in cols},
        **{f"_p_{c}": F.instr(F.col(f"_m_{c}"), ".") - F.lit(1) + F.col(f"_e_{c}") for c in cols}})
    df = df.withColumns({f"_n_{c}": F.length(F.col(f"_d_{c}")) for c in cols})
    out = {}
    for c in cols:
        s, digits, point, n = (F.col(f"_{k}_{c}") for k in "sdpn")
        shifted = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                F.substring(digits, point + 1, F.lit(1 << 30)))))
        body = F.when(F.contains(s, F.lit("E")), shifted).otherwise(F.regexp_replace(s, "^-", ""))
        plain = F.when(F.startswith(s, F.lit("-")), F.concat(F.lit("-"), body)).otherwise(body)
        if decimal_sep != ".":
            plain = F.translate(plain, ".", decimal_sep)
        out[c] = plain
    df = df.withColumns(out)
    return df.drop(*[f"_{k}_{c}" for c in cols for k in "smedpn"])
