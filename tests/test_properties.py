"""Property tests: random inputs against plain-Python references."""

import ipaddress

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtrial.functions import ip as ipf
from logtrial.plans.log_jobs import describe_addresses

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

token = st.text(alphabet=st.sampled_from(list("aAbB .,\tİΣςßé")), min_size=0, max_size=12)


@FAST
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=30))
def test_address_attributes_match_python(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    df = spark.createDataFrame([(t, 1) for t in texts], "word string, count long")
    rows = describe_addresses(df).collect()
    for r in rows:
        a = ipaddress.ip_address(r.ip)
        net = ipaddress.ip_network(r.ip)
        assert (r.network, r.version, r.is_private) == (str(net), "4", str(a.is_private))
        assert (r.broadcast, r.network_address, r.subnet_mask) == (str(net.broadcast_address), str(net.network_address), str(net.netmask))


def test_strict_descriptions_fail_on_malformed(spark):
    df = spark.createDataFrame([("1.2.3.4", 1), ("999.1.1.1", 2)], "word string, count long")
    assert describe_addresses(df, "null").count() == 2
    with pytest.raises(Exception, match="not a valid IPv4 address"):
        describe_addresses(df, "error").collect()
    assert ipf.VALID_IPV4_PATTERN.startswith("^")
