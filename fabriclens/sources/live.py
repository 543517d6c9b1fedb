"""Fetching classes from live devices over HTTPS.

Every usable device is one row with its logins and the classes of its catalog.
Tasks take devices, log in once to each and land one response per class, in the
layout of ``api_responses``. Whatever goes wrong becomes the ``error`` of a row:
a refused login, a login without a token, a missing answer, or a status other than
200. A session that expires on the way is opened anew once. Credentials and tokens
reach neither the output nor any message.

How a request travels is a parameter: :func:`https_exchange` opens connections, and
:func:`recorded_exchange` answers from recorded ones, for dry runs and tests.
"""

from __future__ import annotations

import http.client
import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.sources.devices import DEVICE_TYPES, DeviceType
from fabriclens.sources.inventory import manifest, read_catalog, read_devices
from fabriclens.sources.objects import table_path
from fabriclens.sources.stored import output_folder

#: Sends method, path, header line and body to a device; returns status and text, or None without an answer.
Exchange = Callable[[str, str, str | None, str | None], tuple[int, str] | None]

#: How many devices are scanned at a time.
CONNECTIONS = 64
TIMEOUT_SECONDS = 60
RESPONSE_TYPE = ("response_id bigint, environment string, device_ip string, device_type string, class_key string, "
                 "uri string, tenants_id string, run_stamp string, fetched_at timestamp, http_status int, "
                 "body string, error string")


def device_requests(devices: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per device: ``environment, ip, device_type``, its ``logins`` and its ``fetches``.

    A device that is listed with several credentials has them all, in text order.
    """
    device = ["environment", "ip", "device_type"]
    logins = devices.withColumn("ip", F.trim("ip")).groupBy(*device).agg(
        F.array_sort(F.collect_set(F.struct("username", "password"))).alias("logins"))
    fetches = manifest(devices, catalog).groupBy(*device).agg(
        F.array_sort(F.collect_list(F.struct("class_key", "uri", "tenants_id"))).alias("fetches"))
    return fetches.join(logins, device)


def https_exchange(device: Mapping[str, Any]) -> Exchange:
    """Requests to one device over a connection that is kept open; certificates are verified."""
    connections: list[http.client.HTTPSConnection] = []

    def send(method: str, path: str, header: str | None, body: str | None) -> tuple[int, str] | None:
        headers = {"Content-Type": "application/json"}
        if header:
            name, _, value = header.partition(": ")
            headers[name] = value
        if not connections:
            connections.append(http.client.HTTPSConnection(device["ip"], timeout=TIMEOUT_SECONDS))
        try:
            connections[0].request(method, path, body, headers)
            answer = connections[0].getresponse()
            return answer.status, answer.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            connections.pop().close()
            return None
    return send


def recorded_exchange(device: Mapping[str, Any]) -> Exchange:
    """Answers from the device's ``replies``, see :func:`with_recorded_replies`; what isn't recorded gets none."""
    def key(method: str, path: str, header: str | None, body: str | None) -> tuple:
        return method, path, header, body and json.dumps(json.loads(body), sort_keys=True)
    answers = {key(r["method"], r["path"], r["header"], r["request_body"]): (r["http_status"], r["body"])
               for r in reversed(device["replies"] or [])}
    return lambda *request: answers.get(key(*request))


def with_recorded_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Add to each device the exchanges recorded for its ``ip``, first recording first."""
    fields = ["reply_id", "method", "path", "header", "request_body", "http_status", "body"]
    by_device = replies.groupBy("ip").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("replies"))
    return requests.join(by_device, "ip", "left")


def open_session(exchange: Exchange, kind: DeviceType,
                 logins: list[dict[str, str]]) -> tuple[str | None, int | None, str | None]:
    """Try the logins in turn: the header line of the first session, or the last status and error."""
    status, error = None, "no login listed"
    for login in logins:
        body = json.dumps(kind.login_body(login["username"], login["password"]))
        answer = exchange("POST", kind.login_path, None, body)
        status, error = (answer[0], "login refused") if answer else (None, "login not answered")
        if status == 200:
            try:
                return kind.header.format(kind.token(json.loads(answer[1]))), status, None
            except (ValueError, LookupError, TypeError):
                error = "login answered without a token"
    return None, status, error


def scan_device(device: Mapping[str, Any], exchange: Exchange, kind: DeviceType) -> Iterator[dict[str, Any]]:
    """Log in and fetch every class of one device."""
    header, login_status, login_error = open_session(exchange, kind, device["logins"])
    for fetch in device["fetches"]:
        path = kind.fetch_path(fetch["class_key"], fetch["uri"])
        status, body, error = login_status, None, login_error
        if header:
            answer = exchange("GET", path, header, None)
            if answer and answer[0] in (401, 403):
                # The session may have expired on the way.
                header = open_session(exchange, kind, device["logins"])[0] or header
                answer = exchange("GET", path, header, None)
            status, body = answer or (None, None)
            error = "no answer" if answer is None else None if status == 200 else f"status {status}"
        yield {"environment": device["environment"], "device_ip": device["ip"], "device_type": device["device_type"],
               "class_key": fetch["class_key"], "uri": fetch["uri"] or path, "tenants_id": fetch["tenants_id"],
               "fetched_at": datetime.now(timezone.utc), "http_status": status, "body": body, "error": error}


def scan_devices(requests: DataFrame, run_stamp: str, connect: Callable[[Mapping[str, Any]], Exchange] = https_exchange,
                 connections: int = CONNECTIONS) -> DataFrame:
    """Fetch every class of every device, see ``RESPONSE_TYPE``.

    ``requests`` comes from :func:`device_requests`. Evaluating the result scans the
    devices again, so write it before use; a repeated fetch of one run has the same ``response_id``.
    """
    kinds = dict(DEVICE_TYPES)
    fields = [("environment", pa.string()), ("device_ip", pa.string()), ("device_type", pa.string()),
              ("class_key", pa.string()), ("uri", pa.string()), ("tenants_id", pa.string()),
              ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("body", pa.string()),
              ("error", pa.string())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                device = batch.slice(k, 1).to_pylist()[0]
                rows = list(scan_device(device, connect(device), kinds[device["device_type"]]))
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    # A fixed number of tasks, since waiting for devices takes the time and not the size of these rows.
    spread = requests.repartition(connections, "environment", "ip", "device_type")
    fetched = spread.mapInArrow(scan, ", ".join(part for part in RESPONSE_TYPE.split(", ")
                                                if part.split()[0] not in ("response_id", "run_stamp")))
    identity = F.xxhash64(F.lit(run_stamp), "environment", "device_ip", "device_type", "class_key", "uri", "tenants_id")
    columns = [part.split()[0] for part in RESPONSE_TYPE.split(", ")]
    return fetched.withColumns({"response_id": identity, "run_stamp": F.lit(run_stamp)}).select(*columns)


# -- queries over a data folder -------------------------------------------------

def rest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan every device of the inventory, with recorded replies in place of connections, and land the responses."""
    requests = device_requests(read_devices(spark, root), read_catalog(spark, root))
    recorded = with_recorded_replies(requests, spark.read.parquet(table_path(root, "device_replies")))
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M")
    folder = output_folder(spark, "responses")
    scan_devices(recorded, stamp, recorded_exchange).write.parquet(folder)
    return spark.read.schema(RESPONSE_TYPE).parquet(folder)
