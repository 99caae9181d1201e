"""Column expressions that type survey text and map classes to labels.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from empcast import schemas

# Text accepted as an integer: optional sign and digits, surrounding white space allowed.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Text accepted as a decimal number: digits with an optional point and exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, spark_type: str = "int") -> Column:
    """Integer value of sign-and-digits text; anything else ('', 'NA', '7.0', overflow) is null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast(spark_type))


def parse_double(c: str | Column) -> Column:
    """Double value of decimal-number text (exponent allowed); NaN, Infinity and other text are null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def empty_to_null(c: str | Column) -> Column:
    """Text with '' turned into null; every other value is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)


def typed_fields(prefix: str | None = None) -> list[Column]:
    """The 15 string fields typed as in ``schemas.TYPED_SCHEMA``."""
    out = []
    for f in schemas.FIELDS:
        src = F.col(f"{prefix}.{f}" if prefix else f)
        if f in schemas.BIGINT_FIELDS:
            e = parse_int(src, "bigint")
        elif f in schemas.INT_FIELDS:
            e = parse_int(src, "int")
        elif f in schemas.DOUBLE_FIELDS:
            e = parse_double(src)
        else:
            e = empty_to_null(src)
        out.append(e.alias(f))
    return out


def age_flag(c: str | Column = "Age") -> Column:
    """1 for exactly '>35', 0 for anything else, null included."""
    return F.when(_col(c) == ">35", F.lit(1)).otherwise(F.lit(0)).cast("int")


def employment_label(c: str | Column = "prediction") -> Column:
    """'Employed' for class 1, 'Unemployed' for class 0, 'Other' for any other value or null."""
    c = _col(c)
    return F.when(c == 1, F.lit("Employed")).when(c == 0, F.lit("Unemployed")).otherwise(F.lit("Other"))


def skill_count(c: str | Column) -> Column:
    """Number of ';'-separated pieces, empty pieces included ('' is 1, 'a;;b;' is 4)."""
    return F.size(F.split(_col(c), ";", -1)).cast("int")
