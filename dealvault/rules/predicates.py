"""Compile rule conditions into Spark SQL predicates.

Predicates are built as SQL strings because a workbook has hundreds of them, and one ``F.expr`` is far
cheaper than thousands of Column calls. To prevent SQL injection, strings containing anything other
than word characters and spaces are encoded as hex literals, and numbers are parsed as decimals.
"""

import math
import re
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from enum import Enum

from dealvault.schemas import BUSINESS_TYPES, NUMERIC_COLUMNS, TEXT_COLUMNS


class Dialect(Enum):
    """The semantics used to evaluate rules.

    ``BATCH`` (source loads) is case-sensitive, except that CONTAINS ignores ASCII case, and skips
    conditions with an unknown operator. ``RECORD`` (change records) is always case-insensitive, and
    an unknown operator fails like any other invalid condition.
    """

    BATCH = "batch"
    RECORD = "record"


@dataclass(frozen=True)
class Condition:
    seq: int
    column: str
    operator: str
    value: str | None
    operands: tuple[str, ...]
    connector: str
    fault: str | None


# Subexpressions shared by many conditions, computed once per row.
SHARED_EXPRESSIONS = {
    **{f"_lower_{name}": f"lower({name})" for name in TEXT_COLUMNS},
    "_rating": "try_cast(product_rating AS decimal(18,2))",
}


def build_predicate(condition: Condition, dialect: Dialect) -> str:
    """Build the condition's SQL predicate over the business columns and ``SHARED_EXPRESSIONS``."""
    if condition.fault:
        return "false"
    if condition.column in NUMERIC_COLUMNS:
        return _build_numeric_predicate(condition)
    return _build_text_predicate(condition, dialect)


def text_literal(text: str) -> str:
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def _build_text_predicate(condition: Condition, dialect: Dialect) -> str:
    column, values = condition.column, [
        text_literal(operand) for operand in condition.operands
    ]
    if dialect is Dialect.RECORD:
        column, values = f"_lower_{column}", [f"lower({value})" for value in values]
    elif condition.operator == "CONTAINS":
        return _contains_ignoring_ascii_case(condition)
    if condition.operator in ("EQUALS", "IN"):
        return f"{column} IN ({', '.join(values)})"
    sql_functions = {
        "CONTAINS": "contains",
        "STARTS_WITH": "startswith",
        "ENDS_WITH": "endswith",
    }
    return f"{sql_functions[condition.operator]}({column}, {values[0]})"


def _contains_ignoring_ascii_case(condition: Condition) -> str:
    # Without the Unicode flag, a Java regex is case-insensitive for ASCII letters only.
    pattern = "(?i)" + "".join(f"\\x{{{ord(char):x}}}" for char in condition.value)
    regex_match = f"{condition.column} RLIKE {text_literal(pattern)}"
    # Prefilter with a much cheaper lowercase substring search, which eliminates most rows. This is
    # unsafe for capital sigma, the only letter whose lowercase form depends on adjacent characters.
    return (
        regex_match
        if "Σ" in condition.value
        else f"({_build_text_predicate(condition, Dialect.RECORD)} AND {regex_match})"
    )


def _build_numeric_predicate(condition: Condition) -> str:
    """Build a numeric predicate from inclusive ranges of values representable in the column's type.

    Bounds are cast to that type, so comparisons are exact and can be pushed down to the file scan.
    """
    if BUSINESS_TYPES[condition.column] == "bigint":
        data_type, step, min_value, max_value = (
            "bigint",
            Decimal(1),
            Decimal(-(2**63)),
            Decimal(2**63 - 1),
        )
    else:
        data_type, step = "decimal(18,2)", Decimal("0.01")
        min_value, max_value = step - 10**16, 10**16 - step
    numbers = [_parse_number(operand) for operand in condition.operands]
    ceilings = [number.quantize(step, ROUND_CEILING) for number in numbers]
    floors = [number.quantize(step, ROUND_FLOOR) for number in numbers]
    match condition.operator:
        case "GREATER_THAN":
            ranges = [(floors[0] + step, max_value)]
        case "LESS_THAN":
            ranges = [(min_value, ceilings[0] - step)]
        case "BETWEEN":
            ranges = [(ceilings[0], floors[1])]
        case _:
            ranges = list(zip(ceilings, floors))
    ranges = [(max(low, min_value), min(high, max_value)) for low, high in ranges]
    bounds = [
        [f"cast('{bound}' AS {data_type})" for bound in interval]
        for interval in ranges
        if interval[0] <= interval[1]
    ]
    column = "_rating" if condition.column == "product_rating" else condition.column
    if not bounds:
        return "false"
    if condition.operator in ("EQUALS", "IN"):
        return f"{column} IN ({', '.join(low for low, _ in bounds)})"
    lower_check = f"{column} >= {bounds[0][0]}"
    upper_check = f"{column} <= {bounds[0][1]}"
    return {"GREATER_THAN": lower_check, "LESS_THAN": upper_check}.get(
        condition.operator, f"({lower_check} AND {upper_check})"
    )


def _parse_number(text: str) -> Decimal:
    """Parse a decimal, replacing extreme magnitudes with values that compare the same against column data."""
    approx_value = float(text)
    if abs(approx_value) > 1e20:
        return Decimal(math.copysign(1e20, approx_value))
    if approx_value == 0:
        return Decimal(text.lower().partition("e")[0]).compare(0) / 1000
    return Decimal(text)
