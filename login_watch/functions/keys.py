"""Column expressions that define identity, eligibility and arrival order.

Every job in the library agrees on three rules:

- An attempt is *eligible* unless its result is exactly ``FAILURE``. A missing or unknown
  result passes.
- A record's *pair key* is ``"<user_id>:<ip>"`` with ``null`` standing in for a missing
  value. The address is exact text: no trimming, case folding or normalisation, so a null
  ip and the text ``"null"`` share a key.
- *Arrival order* is ``ts``, then registrations before attempts, then ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILURE = "FAILURE"
SUCCESS = "SUCCESS"

# Rank of each record kind inside arrival order: at equal ts a registration comes first.
KIND_REGISTRATION = 0
KIND_ATTEMPT = 1

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eligible(result: Column | str = "result") -> Column:
    """True unless the result is exactly FAILURE; never null."""
    return ~col_or_name(result).eqNullSafe(F.lit(FAILURE))


def is_failure(result: Column | str = "result") -> Column:
    """True when the result is exactly FAILURE; never null."""
    return col_or_name(result).eqNullSafe(F.lit(FAILURE))


def pair_key(user_id: Column | str = "user_id", ip: Column | str = "ip") -> Column:
    """``"<user_id>:<ip>"``; a null part prints as ``null``. Never null."""
    null = F.lit("null")
    return F.concat(
        F.coalesce(col_or_name(user_id).cast("string"), null), F.lit(":"), F.coalesce(col_or_name(ip), null)
    )


def kind_name(kind_rank: Column | str = "kind_rank") -> Column:
    """``registration`` or ``attempt`` for a kind rank."""
    return F.when(col_or_name(kind_rank) == KIND_REGISTRATION, F.lit("registration")).otherwise(
        F.lit("attempt")
    )


def utc_day(ts: Column | str = "ts") -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_or_name(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str = "ts") -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_or_name(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def key_hex(user_id: Column | str = "user_id") -> Column:
    """User id as a 4-byte big-endian two's-complement key, in 8 upper-case hex digits.

    ``hex`` of a negative bigint prints 16 digits, so the last 8 are the 32-bit pattern;
    non-negative values are padded to 16 first. Null stays null.
    """
    return F.upper(F.right(F.lpad(F.hex(col_or_name(user_id).cast("bigint")), 16, "0"), F.lit(8)))


def key_bytes(user_id: Column | str = "user_id") -> Column:
    """User id as the 4 bytes of a message key (big-endian); null stays null."""
    return F.unhex(key_hex(user_id))


def int_from_key(key: Column | str = "key") -> Column:
    """Big-endian signed 32-bit value of a 4-byte key; null for any other length."""
    k = col_or_name(key)
    unsigned = F.conv(F.hex(k), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(k) == 4, signed.cast("int"))


def login_json(
    user_id: Column | str = "user_id", ip: Column | str = "ip", result: Column | str = "result"
) -> Column:
    """Compact JSON value of a login record, fields in order, null fields omitted."""
    return F.to_json(
        F.struct(
            col_or_name(user_id).alias("user_id"),
            col_or_name(ip).alias("ip"),
            col_or_name(result).alias("result"),
        )
    )
