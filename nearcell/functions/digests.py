"""Compact binary encoding of IDs and communes for shuffles, since shuffle compression cannot shrink hex strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX, _PLAIN = b"\x01", b"\x00"


def pack_string(name: str) -> Column:
    """Losslessly encode a string column as binary. Lowercase hex strings shrink to about half their size."""
    is_hex = (F.octet_length(name) % 2 == 0) & F.col(name).rlike(r"\A[0-9a-f]*+\z")
    plain_bytes = F.concat(F.lit(_PLAIN), F.col(name).cast("binary"))
    return F.when(is_hex, F.concat(F.lit(_HEX), F.unhex(name))).otherwise(plain_bytes)


def unpacked(name: str) -> Column:
    """Decode a column encoded by `pack_string` back to the original string."""
    payload = F.substr(F.col(name), F.lit(2))
    return F.when(
        F.substring(name, 1, 1) == F.lit(_HEX), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
