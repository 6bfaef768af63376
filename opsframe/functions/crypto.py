"""Column encryption with Spark's AES functions, keyed equality tokens, and keys kept out of plans.

* ``encrypt`` uses AES-GCM with a fresh random IV per value, so equal plaintexts give
  different ciphertexts and any change to a ciphertext makes decryption fail.
* ``token`` is HMAC-SHA-256 (RFC 2104) built from two nested ``sha2`` calls: equal texts
  give equal tokens, so protected columns can still be joined, grouped and looked up.
* ``secret`` passes keys and key-derived pads so that plans and logs do not show them.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # SHA-256 block size in bytes


def _key_bytes(key: str | bytes) -> bytes:
    return key.encode("utf-8") if isinstance(key, str) else key


def _pads(token_key: str | bytes) -> tuple[bytes, bytes]:
    k = _key_bytes(token_key)
    if len(k) > BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def secret(value: bytes) -> Column:
    """``value`` as a column whose plan does not show it.

    Literals are printed in plans, which Spark writes to its event log without redaction. A
    scalar subquery over a one-row table is printed by its number only.
    """
    return SparkSession.getActiveSession().createDataFrame([(value,)], "secret binary").scalar()


def encrypt(col: Column, key: str | bytes) -> Column:
    """Randomized authenticated ciphertext (AES-GCM) of a column's UTF-8 text; NULL stays NULL.

    Every evaluation draws a new IV, so store (write or checkpoint) the result before
    referring to the ciphertext column more than once in later expressions.
    """
    return F.aes_encrypt(col.cast("string").cast("binary"), secret(_key_bytes(key)), F.lit("GCM"))


def decrypt(col: Column, key: str | bytes) -> Column:
    """Plaintext of ``encrypt``; fails on a wrong key or a changed ciphertext."""
    return F.aes_decrypt(col, secret(_key_bytes(key)), F.lit("GCM")).cast("string")


def try_decrypt(col: Column, key: str | bytes) -> Column:
    """Like ``decrypt`` but NULL where the integrity check fails."""
    return F.try_aes_decrypt(col, secret(_key_bytes(key)), F.lit("GCM")).cast("string")


def token(col: Column, token_key: str | bytes) -> Column:
    """HMAC-SHA-256 of a column's UTF-8 text under ``token_key``, as 32 bytes."""
    ipad, opad = _pads(token_key)
    text = col.cast("string").cast("binary")
    inner = F.unhex(F.sha2(F.concat(secret(ipad), text), 256))
    return F.unhex(F.sha2(F.concat(secret(opad), inner), 256))


def token_of(value: str, token_key: str | bytes) -> bytes:
    """The token of one value, for lookups by equality."""
    return hmac.new(_key_bytes(token_key), value.encode("utf-8"), hashlib.sha256).digest()
