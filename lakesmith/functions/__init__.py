"""Column expressions: keys, fingerprints, masks, money and time parsing."""

from lakesmith.functions.keys import (
    composite_key,
    hash_diff,
    hash_key,
    link_hash_key,
    normalise_key,
    row_hash,
)
from lakesmith.functions.values import (
    mask_hidden_short,
    mask_prefix,
    mask_when,
    money,
    money_text,
    parse_order_time,
)

__all__ = [
    "composite_key",
    "hash_diff",
    "hash_key",
    "link_hash_key",
    "mask_hidden_short",
    "mask_prefix",
    "mask_when",
    "money",
    "money_text",
    "normalise_key",
    "parse_order_time",
    "row_hash",
]
