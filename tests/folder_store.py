"""An object store, token endpoint and consumer in a folder, for tests that deliver archives."""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

from pyspark import cloudpickle

from lake_export.functions.sigv4 import Store
from lake_export.operators.delivery import Consumer

# Workers can't import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up endpoints and credentials.
STORE = Store("http://store.example", "made-up-key", "made-up-secret")
CONSUMER = Consumer("http://auth.example/token", "http://consumer.example/files", "made-up-client", "made-up-secret")


@dataclass
class FolderStore:
    root: str
    refuses: str = ""

    def path(self, url: str) -> str:
        return os.path.join(self.root, quote(unquote(urlsplit(url).path.lstrip("/")), safe=""))

    def objects(self) -> list[str]:
        return sorted(unquote(name) for name in os.listdir(self.root))

    def request(self, method, url, body=None, length=None, headers=None):
        if url.startswith(CONSUMER.token_url):
            return 200, '{"access_token": "made-up", "token_type": "Bearer"}'
        if url.startswith(CONSUMER.upload_url):
            return 202, ""
        if self.refuses and self.refuses in unquote(url):
            return 503, ""
        if method == "PUT" and "tagging=" not in url:
            os.makedirs(self.root, exist_ok=True)
            with open(self.path(url), "wb") as file:
                file.write(body if isinstance(body, bytes) else body.read())
        return 200, ""

    def fetch(self, url, write):
        if self.refuses and self.refuses in unquote(url):
            return 500
        if not os.path.exists(self.path(url)):
            return 404
        with open(self.path(url), "rb") as file:
            write(file.read())
        return 200
