"""Safe arithmetic formulas stored in rule tables.

Rule rows carry formula text such as ``(FRAMEDIE*3)/GROSSDIE``. The text is
never executed. Its tokens are checked against a fixed grammar and brought into
the order in which a stack evaluates them, over whole columns at a time. Neither
step recurses, so formulas may have any length and depth.

Grammar: decimal numbers (digits with an optional fraction), the variables
below, binary ``+ - * /``, unary minus, parentheses and spaces. Arithmetic is
IEEE double: a division by zero gives an infinity or NaN rather than an error.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Formula variable names and the rule-table columns that feed them.
VARIABLES = {"GROSSDIE": "gross_die", "FRAMEDIE": "frame_die", "ProductSize": "product_size"}

_TOKEN = re.compile(r"[0-9]+(?:\.[0-9]+)?(?![0-9.A-Za-z_])|[A-Za-z_][A-Za-z0-9_]*|[-+*/()]| +")
#: Operators by how tightly they bind; '~' stands for the unary minus.
_BINDS = {"+": 1, "-": 1, "*": 2, "/": 2, "~": 3}
_APPLY = {"+": np.add, "-": np.subtract, "*": np.multiply, "/": np.divide}


def parse_formula(text: str | None) -> list[float | str] | None:
    """The numbers, columns and operators of a valid formula in stack order, or ``None`` when it is invalid."""
    out, held, position, value_next = [], [], 0, True
    for match in _TOKEN.finditer(text or ""):
        token = match.group(0)
        if match.start() != position:
            return None
        position = match.end()
        if token[0] == " ":
            continue
        if value_next:
            if token in "(-":
                held.append("(" if token == "(" else "~")
            elif token[0].isdigit() or token in VARIABLES:
                out.append(VARIABLES.get(token) or float(token))
                value_next = False
            else:
                return None
        elif token == ")":
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held:
                return None
            held.pop()
        elif token in _APPLY:
            while held and _BINDS.get(held[-1], 0) >= _BINDS[token]:
                out.append(held.pop())
            held.append(token)
            value_next = True
        else:
            return None
    if value_next or position != len(text) or "(" in held:
        return None
    return out + held[::-1]


def is_valid(text: str | None) -> bool:
    return parse_formula(text) is not None


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Double division with IEEE results for a zero divisor.

    Spark returns null (or raises, under ANSI mode) for ``x / 0``; formulas
    need ``inf``, ``-inf`` or ``NaN``. The sign of a zero divisor counts, as
    in IEEE arithmetic.
    """
    negative_zero = F.startswith(denominator.cast("string"), F.lit("-"))
    sign = F.when(negative_zero, F.lit(-1.0)).otherwise(F.lit(1.0))
    by_zero = (
        F.when(numerator.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(numerator) | (numerator == 0), F.lit(float("nan")))
        .when(numerator > 0, sign * F.lit(float("inf")))
        .otherwise(-sign * F.lit(float("inf")))
    )
    return F.when(denominator == 0, by_zero).otherwise(F.try_divide(numerator, denominator))


def evaluate_numpy(steps: list[float | str], values: dict[str, np.ndarray]) -> np.ndarray:
    """Evaluates a parsed formula over column arrays."""
    stack, size = [], len(next(iter(values.values())))
    with np.errstate(all="ignore"):
        for step in steps:
            if step == "~":
                stack.append(-stack.pop())
            elif step in _APPLY:
                right = stack.pop()
                stack.append(_APPLY[step](stack.pop(), right))
            else:
                stack.append(values[step] if isinstance(step, str) else np.full(size, step))
    return stack.pop()
