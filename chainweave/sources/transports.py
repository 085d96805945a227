"""How executors talk to nodes: JSON-RPC for the execution layer, REST for the beacon node.

A transport is built inside each task from a small, picklable options dict, so
no client object is ever shipped from the Spark driver.  Two kinds exist:

* ``http``: JSON-RPC batches over HTTP POST and beacon GETs (standard library only);
* ``replay``: answers recorded earlier, read from a folder of Parquet files
  (``key``, ``response``) bucketed by the first two hex digits of the MD5 of the
  request key; used to rerun a fetch without a node.
"""

from __future__ import annotations

import glob
import hashlib
import json
import os
import re
import urllib.error
import urllib.request

NOT_FOUND = "not found"


def request_key(method: str, params: list) -> str:
    """Canonical text of one request: method, then compact JSON of the parameters."""
    return f"{method}|{json.dumps(params, separators=(',', ':'))}"


def request_bucket(key: str) -> str:
    return hashlib.md5(key.encode()).hexdigest()[:2]


class HttpTransport:
    def __init__(self, rpc_url: str | None = None, beacon_url: str | None = None, timeout: float = 30.0):
        self.rpc_url = rpc_url
        self.beacon_url = (beacon_url or "").rstrip("/")
        self.timeout = timeout

    def rpc(self, calls: list[tuple[str, list]]) -> list[tuple[str | None, str | None]]:
        """Send one JSON-RPC batch; per call the result as JSON text, or an error."""
        body = json.dumps(
            [{"jsonrpc": "2.0", "id": i, "method": m, "params": p} for i, (m, p) in enumerate(calls)]
        ).encode()
        req = urllib.request.Request(self.rpc_url, data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                answers = json.loads(resp.read())
        except (urllib.error.URLError, OSError, ValueError) as exc:
            return [(None, f"transport: {exc}")] * len(calls)
        if isinstance(answers, dict):
            answers = [answers]
        by_id = {a.get("id"): a for a in answers if isinstance(a, dict)}
        out = []
        for i in range(len(calls)):
            a = by_id.get(i)
            if a is None:
                out.append((None, "no answer"))
            elif a.get("error") is not None:
                out.append((None, json.dumps(a["error"])))
            elif a.get("result") is None:
                out.append((None, NOT_FOUND))
            else:
                out.append((json.dumps(a["result"]), None))
        return out

    def get(self, path: str) -> tuple[str | None, str | None]:
        try:
            with urllib.request.urlopen(self.beacon_url + path, timeout=self.timeout) as resp:
                return resp.read().decode(), None
        except urllib.error.HTTPError as exc:
            return None, NOT_FOUND if exc.code == 404 else f"http {exc.code}"
        except (urllib.error.URLError, OSError) as exc:
            return None, f"transport: {exc}"


class ReplayTransport:
    """Answers from recorded responses; a request that was never recorded is not found.

    Tasks read the folder as plain files, so it must be mounted on every executor.
    """

    def __init__(self, folder: str):
        self.folder = re.sub(r"\Afile:(//)?(?=/)", "", folder)
        if "://" in self.folder:
            raise ValueError(f"recorded answers must be in a mounted folder, not at {folder}")
        self._buckets: dict[str, dict[str, str]] = {}

    def _lookup(self, key: str) -> str | None:
        bucket = request_bucket(key)
        if bucket not in self._buckets:
            import pyarrow.parquet as pq

            answers: dict[str, str] = {}
            for path in sorted(glob.glob(os.path.join(self.folder, f"bucket={bucket}", "*.parquet"))):
                t = pq.read_table(path, columns=["key", "response"])
                answers.update(zip(t.column("key").to_pylist(), t.column("response").to_pylist()))
            self._buckets[bucket] = answers
        return self._buckets[bucket].get(key)

    def rpc(self, calls: list[tuple[str, list]]) -> list[tuple[str | None, str | None]]:
        out = []
        for method, params in calls:
            found = self._lookup(request_key(method, params))
            out.append((found, None) if found is not None else (None, NOT_FOUND))
        return out

    def get(self, path: str) -> tuple[str | None, str | None]:
        found = self._lookup(request_key("GET", [path]))
        return (found, None) if found is not None else (None, NOT_FOUND)


def transport_from_options(options: dict):
    kind = options.get("kind", "http")
    if kind == "http":
        return HttpTransport(options.get("rpc_url"), options.get("beacon_url"), float(options.get("timeout", 30)))
    if kind == "replay":
        return ReplayTransport(options["folder"])
    raise ValueError(f"unknown transport kind {kind!r}")
