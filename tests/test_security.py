"""Test the subnet blocklist against the standard library's ipaddress module."""

import ipaddress
from collections import defaultdict

from edgelog.plans import analytics
from tests.brute_force import try_convert
from tests.support import query, collect_sorted


def subnet(text: str) -> str:
    address = ipaddress.ip_address(text)
    address = getattr(address, "ipv4_mapped", None) or address
    return str(
        ipaddress.ip_network(
            (address, 24 if address.version == 4 else 48), strict=False
        )
    )


def test_scanner_subnets_match_ipaddress_reference(run, folder):
    requests_by_subnet = defaultdict(list)
    expected = []
    for request in query(
        folder,
        """SELECT coalesce(c.ipv4, c.ipv6) AS address, client_ip, path_id, is_scan
           FROM {{ spelled_out }} r JOIN client_ips c ON c.id = r.client_ip""",
    ):
        requests_by_subnet[try_convert(subnet, request["address"])].append(request)
    for cidr, requests in requests_by_subnet.items():
        scans = [request for request in requests if request["is_scan"]]
        scanners = {scan["client_ip"] for scan in scans}
        other_request_count = sum(
            request["client_ip"] not in scanners for request in requests
        )
        if cidr and scans:
            targets = {scan["path_id"] for scan in scans}
            expected.append(
                (cidr, len(scans), len(scanners), len(targets), other_request_count)
            )
    assert collect_sorted(run(analytics.scanner_subnets)) == sorted(expected)
