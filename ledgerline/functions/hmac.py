"""HMAC-SHA256 (RFC 2104) as a plain Spark column expression.

Spark has ``sha2`` but no HMAC.  The key-dependent inner and outer pads are
computed once on the driver and enter the plan as binary literals, so the
hash runs inside whole-stage code generation with no Python UDF.  The pads
reveal the key: treat query plans and event logs as secret and always alias
the resulting column (its generated name contains the pads).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: str | bytes) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in raw)
    opad = bytes(b ^ 0x5C for b in raw)
    return ipad, opad


def hmac_sha256_hex(text: Column, key: str | bytes) -> Column:
    """Lowercase hex HMAC-SHA256 of the UTF-8 bytes of ``text``; null stays null."""
    if key is None or (isinstance(key, (str, bytes)) and len(key) == 0):
        raise ValueError("an HMAC key is required")
    ipad, opad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)
