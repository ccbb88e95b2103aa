"""Mapping from upstream field names to the five standard transaction fields."""

from collections.abc import Sequence
from itertools import chain

# Accepted aliases for each standard field, matched case-insensitively.
ALIASES = {
    "user": ("address", "wallet", "account", "from", "to", "userAddress"),
    "action": ("type", "event", "method", "function", "eventName"),
    "reserve": ("token", "asset", "symbol", "currency", "reserveAddress"),
    "amount": ("value", "amount_usd", "amount_wei", "volume", "size"),
    "timestamp": ("time", "block_time", "date", "created_at", "blockTime"),
}

# The primary protocol's nested schema. When present, these fields take precedence over all other names.
WALLET_FIELD = "userWallet"
DETAILS_FIELD = "actionData"
DETAIL_KEYS = {"amount": "amount", "reserve": "assetSymbol"}

# All source names that can map to a standard field.
RECOGNISED_NAMES = (WALLET_FIELD, DETAILS_FIELD, *chain(ALIASES, *ALIASES.values()))

# Default value when an input has no wallet, action or reserve field.
UNKNOWN = "unknown"


def resolve_source_fields(fields: Sequence[str]) -> dict[str, str | None]:
    """Map each standard field to its source in `fields`, or to None if its default applies.

    The nested schema takes precedence, then the standard name itself, then the first field that matches an alias.
    """
    alias_to_target = {
        alias.lower(): target
        for target, aliases in ALIASES.items()
        for alias in aliases
    }
    alias_matches = {
        alias_to_target.get(field.lower()): field for field in reversed(fields)
    }
    sources = {
        target: target if target in fields else alias_matches.get(target)
        for target in ALIASES
    }
    if WALLET_FIELD in fields:
        sources["user"] = WALLET_FIELD
    if DETAILS_FIELD in fields:
        sources |= {
            target: f"{DETAILS_FIELD}.{key}" for target, key in DETAIL_KEYS.items()
        }
    return sources
