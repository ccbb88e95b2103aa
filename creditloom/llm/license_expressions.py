"""Parse SPDX license expressions with the shunting-yard algorithm and evaluate the terms they impose."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


# License families, given as lowercase SPDX identifier prefixes.
FAMILIES = {
    LicenseTerms.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense", "wtfpl"),
    LicenseTerms.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "psf",
        "python",
        "zlib",
    ),
    LicenseTerms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseTerms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseTerms.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    LicenseTerms.UNKNOWN: ("unknown",),
    LicenseTerms.RESERVED: ("all-rights-reserved",),
}
TERMS_BY_FAMILY = {
    family: terms for terms, families in FAMILIES.items() for family in families
}

# Exceptions that allow a copyleft work to be combined with others.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "font-exception",
    "linux-syscall-note",
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^()\s]+")
_LONGEST_FAMILY = re.compile(
    f"(?:{'|'.join(sorted(TERMS_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)


class LicenseInfo(NamedTuple):
    families: frozenset[str]
    terms: LicenseTerms


def get_license_family(identifier: str) -> str:
    family_match = _LONGEST_FAMILY.match(identifier)
    return family_match[0] if family_match else "unknown"


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase tokens in postfix order. Operator precedence is WITH > AND > OR."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not operator_stack or operator_stack.pop() != "(":
                raise ValueError("a bracket closes that was never opened")
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> LicenseInfo:
    """Return the license families in an expression and the least restrictive terms that satisfy it.

    OR takes the less restrictive operand and AND the more restrictive. A linking exception after WITH
    downgrades copyleft to weak copyleft. Raises ValueError if the expression is malformed.
    """
    families = set()

    def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        families.add(family := get_license_family(operand))
        return TERMS_BY_FAMILY[family]

    stack: list[str | LicenseTerms] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
            raise ValueError("WITH takes one licence and one exception")
        else:
            exception_applies = resolve_terms(
                left
            ) == LicenseTerms.COPYLEFT and right.startswith(_LINKING_EXCEPTIONS)
            stack.append(
                LicenseTerms.WEAK_COPYLEFT if exception_applies else resolve_terms(left)
            )
    terms = resolve_terms(stack.pop())
    return LicenseInfo(frozenset(families), terms)
