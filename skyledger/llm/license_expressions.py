"""Parse SPDX licence expressions with the shunting-yard algorithm and score their restrictiveness."""

import re
from typing import NamedTuple

PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.9
PROPRIETARY = 1.0

# SPDX identifier families, grouped by restriction score. The longest matching prefix applies.
_FAMILIES = {
    PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense", "wtfpl"),
    PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "python",
        "zlib",
    ),
    WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LIMITED_USE: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    PROPRIETARY: ("all-rights-reserved",),
}
_RESTRICTION_BY_FAMILY = {
    family: level for level, families in _FAMILIES.items() for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The labels of all licences in an expression, and its overall restriction score."""

    labels: frozenset[str]
    restriction: float


def evaluate(expression: str) -> LicenseTerms | None:
    """Evaluate the SPDX expression at the start of a string. Return None if it is malformed.

    OR lets the user choose, so it takes the lower restriction score; AND takes the higher one.
    WITH grants an exception to a single licence, which turns copyleft into weak copyleft.
    """
    postfix = to_postfix(expression)
    if postfix is None:
        return None
    labels: set[str] = set()
    stack: list[str | float] = []

    def evaluate_operand(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        labels.add(normalize_license_id(operand))
        return get_restriction(normalize_license_id(operand))

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    evaluate_operand(left), evaluate_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(
                WEAK_COPYLEFT
                if evaluate_operand(left) == COPYLEFT
                else evaluate_operand(left)
            )
        else:
            return None
    restriction = evaluate_operand(stack.pop())
    return LicenseTerms(frozenset(labels), restriction)


def to_postfix(expression: str) -> list[str] | None:
    """Convert an expression to lower-case postfix tokens. Return None if it is malformed.

    Text after a complete expression, such as prose or a closing comment delimiter, is ignored.
    """
    text = expression.lower()
    output: list[str] = []
    operator_stack: list[str] = []
    position, depth, expects_operand = 0, 0, True
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def normalize_license_id(identifier: str) -> str:
    """Shorten an identifier to the notice label format: ``gpl-3.0-or-later`` becomes ``gpl-3``."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier, count=1)


def get_restriction(label: str) -> float:
    while label and label not in _RESTRICTION_BY_FAMILY:
        label = label.rpartition("-")[0]
    return _RESTRICTION_BY_FAMILY.get(label, UNKNOWN)
