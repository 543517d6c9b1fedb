"""Device scans against recorded replies, and device types added from outside the library."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from fabriclens.sources import  live

# Made-up devices, passwords and tokens.
INVENTORY = [("a", " h1:443", "u", "secret1", "cisco_apic", "c"), ("a", "h1:443", "t", "secret0", "cisco_apic", "c"),
             ("b", "h2", "u", "secret2", "f5_ltm", "l"), ("c", "h3", "u", "secret3", "cisco_mso", "m"),
             ("d", "h4", "u", "secret4", "f5_ltm", "l"), ("e", "h5", "u", "secret5", None, "l")]
CATALOG = [("c", 1, "fvBD", None, None), ("c", 1, "fvAp", None, None), ("l", 1, "pool", None, None),
           ("m", 0, "sites", "sites", None)]


@pytest.fixture()
def tables(spark):
    inventory_rows = spark.createDataFrame(INVENTORY, "environment string, ip string, username string, password string, "
                                                      "device_type string, tables string")
    catalog = spark.createDataFrame(CATALOG, "catalog string, remove_properties_flag int, key string, uri string, "
                                             "tenants_id string").withColumn("remove_properties", F.array().cast("array<string>"))
    return inventory_rows, catalog


def replies():
    apic = lambda user, pwd: json.dumps({"aaaUser": {"attributes": {"pwd": pwd, "name": user}}})
    token = json.dumps({"imdata": [{"aaaLogin": {"attributes": {"token": "TOKEN1"}}}]})
    return [(0, "h1:443", "POST", "/api/aaaLogin.json", None, apic("t", "secret0"), 401, "no"),
            (1, "h1:443", "POST", "/api/aaaLogin.json", None, apic("u", "secret1"), 200, token),
            (2, "h1:443", "GET", "/api/class/fvBD.json", "Cookie: APIC-Cookie=TOKEN1", None, 200, '{"totalCount": "0", "imdata": []}'),
            (3, "h2", "POST", "/mgmt/shared/authn/login", None,
             json.dumps({"username": "u", "password": "secret2", "loginProviderName": "tmos"}), 200, '{"token": {}}'),
            (4, "h3", "POST", "/login", None, json.dumps({"userName": "u", "userPasswd": "secret3", "domain": "local"}), 200,
             '{"token": "TOKEN3"}'),
            (5, "h3", "GET", "/api/v1/sites", "Authorization: Bearer TOKEN3", None, 503, "<html>")]


def test_failures_become_rows_and_secrets_stay_out(spark, tables):
    recorded = spark.createDataFrame(replies(), "reply_id long, ip string, method string, path string, header string, "
                                                "request_body string, http_status int, body string")
    requests = live.with_recorded_replies(live.device_requests(*tables), recorded)
    rows = live.scan_devices(requests, "20260101_0100", live.recorded_exchange, connections=3).collect()
    assert {(r.environment, r.class_key): (r.http_status, r.error) for r in rows} == {
        ("a", "fvBD"): (200, None), ("a", "fvAp"): (None, "no answer"), ("b", "pool"): (200, "login answered without a token"),
        ("c", "sites"): (503, "status 503"), ("d", "pool"): (None, "login not answered")}
    assert len(rows) == len({r.response_id for r in rows}) == 5
    assert not any(word in str(rows) for word in ("secret", "TOKEN"))
