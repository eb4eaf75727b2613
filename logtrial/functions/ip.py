"""IPv4/IPv6 address expressions, all native ``Column -> Column``.

Everything here compiles to JVM expressions (regex, splits, long arithmetic),
so the address path stays inside whole-stage code generation.  Attributes are
returned as text, the way the log job exports them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leftmost run of four dot-separated groups of 1-3 ASCII digits.  No word
# boundaries and no range check: '1234.5.6.7' yields '234.5.6.7'.
FIRST_IPV4_PATTERN = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"

# One decimal octet 0-255 without leading zeros ('0' itself is allowed).
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
VALID_IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# Address with an optional prefix length, e.g. '10.1.0.0/16'.
IPV4_CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(/([0-9]{{1,2}}))?\z"

# Non-global IPv4 ranges as classified by Python 3.13's ``ipaddress``
# (``is_private``).  192.0.0.9 and 192.0.0.10 inside 192.0.0.0/24 are global.
PRIVATE_IPV4_RANGES = [
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
]
PRIVATE_IPV4_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]

_FULL = 4294967295  # 2**32 - 1


def _dotted_to_int(text: str) -> int:
    a, b, c, d = (int(p) for p in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def _range_bounds(cidr: str) -> tuple[int, int]:
    base, prefix = cidr.split("/")
    size = 1 << (32 - int(prefix))
    lo = _dotted_to_int(base)
    return lo, lo + size - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_ipv4(line: Column | str) -> Column:
    """First IPv4-looking text of a line, or null when there is none."""
    return F.regexp_substr(_c(line), F.lit(FIRST_IPV4_PATTERN))


def ip_is_valid(ip: Column | str) -> Column:
    """True when the text is exactly four decimal octets 0-255, no leading zeros."""
    ip = _c(ip)
    return F.coalesce(ip.rlike(VALID_IPV4_PATTERN), F.lit(False))


def ipv4_to_long(ip: Column | str) -> Column:
    """Address as an unsigned 32-bit value in a long; null unless valid."""
    ip = _c(ip)
    parts = F.split(ip, r"\.")
    n = (
        F.get(parts, 0).cast("long") * F.lit(16777216)
        + F.get(parts, 1).cast("long") * F.lit(65536)
        + F.get(parts, 2).cast("long") * F.lit(256)
        + F.get(parts, 3).cast("long")
    )
    return F.when(ip_is_valid(ip), n)


def long_to_ipv4(n: Column) -> Column:
    """Render a 32-bit value held in a long as dotted text."""
    return F.concat_ws(
        ".",
        F.shiftright(n, 24).bitwiseAND(255).cast("string"),
        F.shiftright(n, 16).bitwiseAND(255).cast("string"),
        F.shiftright(n, 8).bitwiseAND(255).cast("string"),
        n.bitwiseAND(255).cast("string"),
    )


def in_private_ranges(n: Column) -> Column:
    """Membership test on an address number (see :func:`ipv4_to_long`)."""
    return _in_private_ranges(n)


def _in_private_ranges(n: Column) -> Column:
    cond = F.lit(False)
    for cidr in PRIVATE_IPV4_RANGES:
        lo, hi = _range_bounds(cidr)
        cond = cond | n.between(lo, hi)
    for host in PRIVATE_IPV4_EXCEPTIONS:
        cond = cond & (n != F.lit(_dotted_to_int(host)))
    return cond


def _bool_text(b: Column) -> Column:
    # Python's str(bool) spelling, as the exported descriptions use.
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def ip_is_private_flag(ip: Column | str) -> Column:
    """Boolean membership of the non-global ranges; null for invalid text."""
    n = ipv4_to_long(ip)
    return F.when(n.isNotNull(), _in_private_ranges(n))


def ip_is_private(ip: Column | str) -> Column:
    """'True' / 'False' for a valid address in / outside the ranges, else null."""
    return _bool_text(ip_is_private_flag(ip))


def ip_version(value: Column | str) -> Column:
    """'4' for valid dotted IPv4 text, '6' for valid IPv6 text, else null."""
    value = _c(value)
    return F.when(ip_is_valid(value), F.lit("4")).when(ipv6_is_valid(value), F.lit("6"))


# Zero or more colon-separated hex groups, one side of a '::'.
_HEX_RUN = r"^([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?\z"


def ipv6_is_valid(value: Column | str) -> Column:
    """Hex groups of 1-4 digits: eight of them, or fewer around exactly one '::'.

    A trailing dotted IPv4 part counts as two groups, as in ``::ffff:1.2.3.4``.
    """
    v = _c(value)
    tail_v4 = F.regexp_extract(v, r"(^|:)([0-9.]+)\z", 2)
    has_v4 = tail_v4.contains(".")
    v4_ok = ip_is_valid(tail_v4)
    # Replace an embedded IPv4 tail by two placeholder groups before counting.
    hexpart = F.when(has_v4, F.concat(F.regexp_replace(v, r"[0-9.]+\z", ""), F.lit("0:0"))).otherwise(v)
    pieces = F.split(hexpart, "::", -1)
    n_double = F.size(pieces) - 1
    left = F.get(pieces, 0)
    right = F.get(pieces, 1)

    def groups(s: Column) -> Column:
        return F.when(s == "", F.lit(0)).otherwise(F.size(F.split(s, ":", -1)))

    full_ok = hexpart.rlike(r"^[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}\z")
    compressed_ok = (
        (n_double == 1)
        & left.rlike(_HEX_RUN)
        & right.rlike(_HEX_RUN)
        & ((groups(left) + groups(right)) <= 7)
    )
    ok = F.when(n_double == 0, full_ok).when(n_double == 1, compressed_ok).otherwise(F.lit(False))
    return F.coalesce(v.contains(":") & ok & (~has_v4 | v4_ok), F.lit(False))


def ip_network(ip: Column | str) -> Column:
    """The one-host network '<ip>/32' of a valid address."""
    ip = _c(ip)
    return F.when(ip_is_valid(ip), F.concat(ip, F.lit("/32")))


def ip_broadcast(ip: Column | str) -> Column:
    """Last address of the address's /32 network: the address itself."""
    ip = _c(ip)
    return F.when(ip_is_valid(ip), ip)


def ip_network_address(ip: Column | str) -> Column:
    """First address of the address's /32 network: the address itself."""
    ip = _c(ip)
    return F.when(ip_is_valid(ip), ip)


def ip_netmask(ip: Column | str) -> Column:
    """Dotted mask of a host network."""
    return F.when(ip_is_valid(ip), F.lit("255.255.255.255"))


INFO_FIELDS = ["ip", "network", "version", "is_private", "broadcast", "network_address", "subnet_mask"]


def ip_info(word: Column | str) -> Column:
    """Seven-field text description of an address; invalid text keeps only ``ip``."""
    w = _c(word)
    return F.struct(
        w.alias("ip"),
        ip_network(w).alias("network"),
        F.when(ip_is_valid(w), F.lit("4")).alias("version"),
        ip_is_private(w).alias("is_private"),
        ip_broadcast(w).alias("broadcast"),
        ip_network_address(w).alias("network_address"),
        ip_netmask(w).alias("subnet_mask"),
    )


def strict_ip_info(word: Column | str) -> Column:
    """As :func:`ip_info`, but a malformed address fails the query."""
    w = _c(word)
    return F.when(ip_is_valid(w), ip_info(w)).otherwise(
        F.raise_error(F.concat(F.lit("not a valid IPv4 address: "), w))
    )


def with_cidr_columns(df, value: str = "value"):
    """Add prefix, network, network address, broadcast and mask of 'a.b.c.d[/p]' text.

    ``prefix`` is null for text that is not of that shape (or has p > 32).  A
    value with host bits set under its prefix keeps its prefix but gets null
    for the four network fields.  The address number, mask and host mask are
    computed in separate projections, so each is evaluated once per row.
    """
    v = F.col(value)
    shaped = v.rlike(IPV4_CIDR_PATTERN)
    p_text = F.regexp_extract(v, r"/([0-9]{1,2})\z", 1)
    prefix = F.when(shaped, F.when(p_text == "", F.lit(32)).otherwise(p_text.cast("int")))
    step1 = df.withColumns(
        {
            "prefix": F.when(prefix.between(0, 32), prefix),
            "_n": ipv4_to_long(F.split(v, "/").getItem(0)),
        }
    )
    mask = F.lit(_FULL + 1) - F.pow(F.lit(2.0), F.lit(32) - F.col("prefix")).cast("long")
    step2 = step1.withColumn("_mask", mask)
    host = F.lit(_FULL) - F.col("_mask")
    step3 = step2.withColumns(
        {"_host": host, "_ok": F.col("prefix").isNotNull() & (F.col("_n").bitwiseAND(host) == 0)}
    )
    ok, n = F.col("_ok"), F.col("_n")
    net = n.bitwiseAND(F.col("_mask"))
    return step3.withColumns(
        {
            "network": F.when(ok, F.concat(long_to_ipv4(net), F.lit("/"), F.col("prefix").cast("string"))),
            "network_address": F.when(ok, long_to_ipv4(net)),
            "broadcast": F.when(ok, long_to_ipv4(n.bitwiseOR(F.col("_host")))),
            "netmask": F.when(ok, long_to_ipv4(F.col("_mask"))),
        }
    ).drop("_n", "_mask", "_host", "_ok")


NETWORK_SCHEMA = "version string, network string, network_address string, broadcast string, netmask string"


def _describe_network(text):
    import ipaddress

    if text is None:
        return (None, None, None, None, None)
    try:
        net = ipaddress.ip_network(text, strict=True)
    except ValueError:
        return (None, None, None, None, None)
    return (
        str(net.version),
        str(net),
        str(net.network_address),
        str(net.broadcast_address),
        str(net.netmask),
    )


def any_network(value: Column | str) -> Column:
    """Canonical network attributes of IPv4 or IPv6 text, with or without a prefix.

    IPv6 needs canonical compression ('2001:DB8:0::1' is '2001:db8::1/128'),
    which Spark has no expression for, so this is a Pandas UDF; apply it to
    distinct values.  Text with host bits set under its prefix gives nulls.
    """
    @F.pandas_udf(NETWORK_SCHEMA)
    def describe(values: pd.Series) -> pd.DataFrame:
        rows = [_describe_network(v) for v in values]
        return pd.DataFrame(rows, columns=["version", "network", "network_address", "broadcast", "netmask"])

    return describe(_c(value))
