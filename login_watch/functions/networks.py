"""Address text to its network range, as a column expression.

Addresses arrive as text, in any state. Only two exact forms are addresses here:

- IPv4: four decimal numbers from 0 to 255 without leading zeros. Its network is the /24.
- IPv6: eight groups of one to four hex digits, where one ``::`` may stand for one or more groups of
  zeros. Its network is the /64, written as four groups in lower case without leading zeros.

Anything else (proxy chains, zones, ports, IPv4 tails in IPv6) has no network.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from login_watch.functions.keys import col_or_name

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,7}"
IPV4 = rf"^(?:{_BYTE}\.){{3}}{_BYTE}\z"
IPV6 = rf"^(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?\z"


def network_of(ip: Column | str = "ip") -> Column:
    """The /24 or /64 that holds an address, surrounding spaces ignored; null for other text."""
    text = F.trim(col_or_name(ip))
    v4 = F.concat(F.substring_index(text, ".", 3), F.lit(".0/24"))

    head, tail = (
        F.filter(F.split(part, ":"), lambda group: group != "")
        for part in (F.substring_index(text, "::", 1), F.when(F.contains(text, F.lit("::")), F.substring_index(text, "::", -1)).otherwise(""))
    )
    zeros = 8 - F.size(head) - F.size(tail)
    whole = F.concat(head, F.array_repeat(F.lit("0"), zeros), tail)
    start = F.transform(F.slice(whole, 1, 4), lambda group: F.regexp_replace(F.lower(group), "^0+(?=.)", ""))
    v6 = F.when(F.when(F.contains(text, F.lit("::")), zeros >= 1).otherwise(zeros == 0), F.concat(F.array_join(start, ":"), F.lit("::/64")))
    return F.when(text.rlike(IPV4), v4).when(text.rlike(IPV6), v6)
