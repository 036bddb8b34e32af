"""S3 Signature Version 4 query-string presigning (the public AWS scheme).

Spark has no HMAC function, so signing is a small per-row helper run inside
tasks over Arrow batches. Credentials are passed in a ``Store`` and never
appear in URLs (only the access key id does, as the scheme requires), in
logs or in error messages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from dataclasses import dataclass, field
from urllib.parse import quote, urlsplit

ALGORITHM = "AWS4-HMAC-SHA256"
UNSIGNED_PAYLOAD = "UNSIGNED-PAYLOAD"
MAX_EXPIRES = 604_800  # seven days, the longest a presigned URL may live


@dataclass(frozen=True)
class Store:
    """An S3-compatible object store reached path-style."""
    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    region: str = "us-east-1"

    def __post_init__(self):
        if not self.access_key or not self.secret_key:
            raise ValueError("store credentials are required")
        if not urlsplit(self.endpoint).netloc:
            raise ValueError("store endpoint must be scheme://host[:port]")


def amz_date(when: dt.datetime) -> str:
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return when.strftime("%Y%m%dT%H%M%SZ")


def _hmac(key: bytes, msg: str) -> bytes:
    return hmac.new(key, msg.encode("utf-8"), hashlib.sha256).digest()


def signing_key(secret: str, date: str, region: str, service: str = "s3") -> bytes:
    k = _hmac(("AWS4" + secret).encode("utf-8"), date)
    k = _hmac(k, region)
    k = _hmac(k, service)
    return _hmac(k, "aws4_request")


def encode_path(path: str) -> str:
    """Percent-encode a path, keeping unreserved characters and '/'."""
    return quote(path, safe="/~")


def presign(method: str, scheme: str, host: str, path: str, access_key: str, secret: str, region: str,
            when: str, expires: int, extra_query: dict | None = None) -> str:
    """A presigned URL for ``method`` on ``scheme://host`` + ``path`` (``path`` already encoded)."""
    if not 1 <= int(expires) <= MAX_EXPIRES:
        raise ValueError("expiry must lie between 1 second and 7 days")
    date = when[:8]
    scope = f"{date}/{region}/s3/aws4_request"
    params = {
        "X-Amz-Algorithm": ALGORITHM,
        "X-Amz-Credential": f"{access_key}/{scope}",
        "X-Amz-Date": when,
        "X-Amz-Expires": str(int(expires)),
        "X-Amz-SignedHeaders": "host",
    }
    params.update(extra_query or {})
    query = "&".join(f"{quote(k, safe='~')}={quote(v, safe='~')}" for k, v in sorted(params.items()))
    canonical = "\n".join([method, path, query, f"host:{host}\n", "host", UNSIGNED_PAYLOAD])
    to_sign = "\n".join([ALGORITHM, when, scope, hashlib.sha256(canonical.encode("utf-8")).hexdigest()])
    signature = hmac.new(signing_key(secret, date, region), to_sign.encode("utf-8"), hashlib.sha256).hexdigest()
    return f"{scheme}://{host}{path}?{query}&X-Amz-Signature={signature}"


def presign_object(store: Store, method: str, bucket: str, key: str, when: str, expires: int,
                   extra_query: dict | None = None) -> str:
    """Path-style presigned URL ``<endpoint>/<bucket>/<key>``."""
    parts = urlsplit(store.endpoint)
    path = "/" + encode_path(bucket) + ("/" + encode_path(key) if key else "")
    return presign(method, parts.scheme, parts.netloc, path, store.access_key, store.secret_key, store.region,
                   when, expires, extra_query)
