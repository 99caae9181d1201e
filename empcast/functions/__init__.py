"""Column expressions shared by the operators."""
from empcast.functions.typing import (
    age_flag,
    empty_to_null,
    employment_label,
    parse_double,
    parse_int,
    skill_count,
    typed_fields,
)

__all__ = [
    "age_flag", "empty_to_null", "employment_label", "parse_double", "parse_int", "skill_count",
    "typed_fields",
]
