"""IP address validation, canonicalization (RFC 5952) and subnets, all evaluated in the JVM.

IPv6 addresses are processed in an expanded form that has all eight groups, no leading zeros and a
colon at both ends, such as ``:2001:db8:0:0:0:0:0:1:``.
"""

from pyspark.sql import DataFrame

from edgelog.functions.steps import with_derived_columns

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-f]{1,4}"
_OPTIONAL_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_MAPPED_PREFIX = ":0:0:0:0:0:ffff:"


def _build_parse_steps(address_expr: str) -> dict[str, str]:
    """Build steps deriving ``_ipv4``, the expanded IPv6 ``_long`` and its IPv4 part ``_mapped``."""
    return {
        "_address": address_expr,
        "_ipv4": rf"CASE WHEN _address RLIKE r'\A{_IPV4}\z' THEN _address END",
        "_octets": rf"""
            CASE WHEN contains(_address, ':') AND _address RLIKE r':{_IPV4}\z'
                 THEN CAST(split(substring_index(_address, ':', -1), r'\.') AS array<int>) END""",
        "_hex": """
            lower(CASE WHEN _octets IS NOT NULL
                       THEN concat(regexp_extract(_address, '(?s)^(.*:)'),
                                   hex(_octets[0] * 256 + _octets[1]), ':',
                                   hex(_octets[2] * 256 + _octets[3]))
                       WHEN contains(_address, ':') THEN _address END)""",
        "_omitted": "8 - regexp_count(_hex, '[^:]+')",
        "_full": rf"""
            CASE WHEN _omitted = 0 AND _hex RLIKE r'\A{_GROUP}(?::{_GROUP}){{7}}\z' THEN _hex
                 WHEN _omitted > 0 AND _hex RLIKE r'\A{_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS}\z'
                 THEN btrim(replace(_hex, '::', concat(repeat(':0', _omitted), ':')), ':') END""",
        "_long": "regexp_replace(concat(':', _full, ':'), ':0+(?=[^:])', ':')",
        "_groups": f"CASE WHEN startswith(_long, '{_MAPPED_PREFIX}') THEN split(_long, ':') END",
        "_high": "int(conv(_groups[7], 16, 10))",
        "_low": "int(conv(_groups[8], 16, 10))",
        "_mapped": "concat(_high DIV 256, '.', _high % 256, '.', _low DIV 256, '.', _low % 256)",
    }


def _build_ipv6_compression_steps(expanded_expr: str) -> dict[str, str]:
    """Build steps deriving ``_short``, with the first longest run of zero groups as ``::``."""
    return {
        "_zeros": f"array_max(regexp_extract_all({expanded_expr}, '(?::0){{2,}}', 0))",
        "_elided": f"overlay({expanded_expr}, ':', instr({expanded_expr}, _zeros), length(_zeros))",
        "_short": f"regexp_replace(coalesce(_elided, {expanded_expr}), '^:(?!:)|(?<!:):$', '')",
    }


def with_address(df: DataFrame, address_expr: str) -> DataFrame:
    """Add ``address``, the canonical form of the SQL expression ``address_expr``; null if invalid.

    Equivalent addresses normalize to the same string, which has a colon if and only if it is IPv6.
    """
    return with_derived_columns(
        df,
        **_build_parse_steps(address_expr),
        **_build_ipv6_compression_steps("_long"),
        address="coalesce(_ipv4, concat('::ffff:', _mapped), _short)",
    )


def with_subnet(df: DataFrame, address_expr: str) -> DataFrame:
    """Add ``subnet``: the /24 of an IPv4 or IPv4-mapped address, else the /48; null if invalid."""
    return with_derived_columns(
        df,
        **_build_parse_steps(address_expr),
        _prefix="concat(substring_index(_long, ':', 4), ':0:0:0:0:0:')",
        **_build_ipv6_compression_steps("_prefix"),
        subnet="""
            coalesce(concat(substring_index(coalesce(_ipv4, _mapped), '.', 3), '.0/24'),
                     concat(_short, '/48'))""",
    )


def split_by_ip_version(address: str) -> tuple[str, str]:
    """Return SQL expressions that route a canonical address to the ``ipv4`` or ``ipv6`` column."""
    return (
        f"IF(contains({address}, ':'), NULL, {address}) AS ipv4",
        f"IF(contains({address}, ':'), {address}, NULL) AS ipv6",
    )
