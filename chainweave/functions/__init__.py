"""Built-in column expressions for decoding quantities and identifiers."""

from chainweave.functions.identifiers import (
    ZERO_ADDRESS,
    is_valid_address,
    lenient_address,
    lenient_hash,
    lower_id,
    pad32_address,
    probe_key,
    strict_address,
    strict_hash,
)
from chainweave.functions.quantities import (
    hex64_to_decimal38,
    hex64_to_decimal_text,
    is_valid_quantity,
    quantity_bigint,
    quantity_decimal20,
    quantity_decimal38,
    quantity_decimal_text,
    quantity_hex64,
    quantity_reason,
    quantity_wei_hex,
    wei_high,
    wei_low,
    wei_parts_text,
)

__all__ = [
    "ZERO_ADDRESS",
    "hex64_to_decimal38",
    "hex64_to_decimal_text",
    "is_valid_address",
    "is_valid_quantity",
    "lenient_address",
    "lenient_hash",
    "lower_id",
    "pad32_address",
    "probe_key",
    "quantity_bigint",
    "quantity_decimal20",
    "quantity_decimal38",
    "quantity_decimal_text",
    "quantity_hex64",
    "quantity_reason",
    "quantity_wei_hex",
    "strict_address",
    "strict_hash",
    "wei_high",
    "wei_low",
    "wei_parts_text",
]
