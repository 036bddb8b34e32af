"""Delivering archives: keys, presigned URLs, uploads and consumer notifications.

Every step is a job over a table with one row per object. Signing and HTTP
run inside tasks (``mapInArrow``) with one transport per task; file bytes
are streamed from the archive's file system straight into the request and
never reach the driver. Each job writes its receipts before it reports a
failure, so a failed run can be resumed from what it recorded.

A transport is any picklable object with
``request(method, url, body=None, length=None, headers=None) -> (status, text)``
and ``fetch(url, write) -> status``, which hands an object's bytes to ``write`` piece by
piece. Both raise ``OSError`` when no answer comes. ``HttpTransport`` is the real one.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.functions import sigv4
from lake_export.functions.tokens import check_token_body
from lake_export.session import ensure_shipped, spread


class DeliveryError(RuntimeError):
    """Raised after receipts were recorded, when some rows failed."""


class HttpTransport:
    """Plain HTTP(S) with a finite timeout and fixed-length bodies."""

    def __init__(self, timeout: float = 300.0):
        self.timeout = timeout

    def request(self, method, url, body=None, length=None, headers=None):
        hdrs = dict(headers or {})
        if length is not None:
            hdrs["Content-Length"] = str(length)
        req = urllib.request.Request(url, data=body, method=method, headers=hdrs)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace")
        except urllib.error.URLError as exc:
            raise OSError(f"no answer: {type(exc.reason).__name__}") from None


    def fetch(self, url, write):
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                while piece := resp.read(1 << 20):
                    write(piece)
                return resp.status
        except urllib.error.HTTPError as exc:
            return exc.code
        except urllib.error.URLError as exc:
            raise OSError(f"no answer: {type(exc.reason).__name__}") from None


@dataclass(frozen=True)
class Consumer:
    """The consumer API: token endpoint, upload endpoint and client credentials."""
    token_url: str
    upload_url: str
    client_id: str
    client_secret: str = field(repr=False)
    producer_id: str = ""
    signature: str = field(default="", repr=False)
    scope: str | None = None


def _utc(now: dt.datetime | None) -> dt.datetime:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def presign_objects(objects: DataFrame, store: sigv4.Store, expires_in: int = 3600,
                    now: dt.datetime | None = None, methods: tuple[str, ...] = ("PUT", "GET")) -> DataFrame:
    """Add ``put_url``, ``get_url`` and ``expires_at`` to rows of (bucket, object_key, ...).

    The signing time is fixed once for the job; both URLs share one expiry.
    Existence of buckets is not checked.
    """
    ensure_shipped(objects.sparkSession)
    if not 1 <= expires_in <= sigv4.MAX_EXPIRES:
        raise ValueError("expires_in must lie between 1 second and 7 days")
    when = _utc(now)
    stamp = sigv4.amz_date(when)
    expires_at = when + dt.timedelta(seconds=expires_in)

    def run(batches):
        import pyarrow as pa
        for b in batches:
            buckets = b.column("bucket").to_pylist()
            keys = b.column("object_key").to_pylist()
            put = [sigv4.presign_object(store, "PUT", bk, k, stamp, expires_in) if "PUT" in methods else None
                   for bk, k in zip(buckets, keys)]
            get = [sigv4.presign_object(store, "GET", bk, k, stamp, expires_in) if "GET" in methods else None
                   for bk, k in zip(buckets, keys)]
            cols = [b.column(n) for n in b.schema.names]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(put, pa.string()), pa.array(get, pa.string()),
                        pa.array([expires_at] * b.num_rows, pa.timestamp("us", tz="UTC"))],
                names=list(b.schema.names) + ["put_url", "get_url", "expires_at"])

    out_schema = T.StructType(list(objects.schema.fields) + [
        T.StructField("put_url", T.StringType()), T.StructField("get_url", T.StringType()),
        T.StructField("expires_at", T.TimestampType())])
    return objects.mapInArrow(run, out_schema)


UPLOAD_RECEIPT_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("bytes", T.LongType()),
])
#: The same with every try of an upload, first to last.
PRESIGNED_RECEIPT_SCHEMA = T.StructType([*UPLOAD_RECEIPT_SCHEMA.fields, T.StructField("tries", T.ArrayType(T.StructType([
    T.StructField("mode", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])))])


def _receipt_arrow_schema():
    import pyarrow as pa
    return pa.schema([
        ("archive_path", pa.string()), ("bucket", pa.string()), ("object_key", pa.string()),
        ("ok", pa.bool_()), ("http_status", pa.int32()), ("mode", pa.string()),
        ("attempts", pa.int32()), ("error", pa.string()), ("bytes", pa.int64())])


def _presigned_arrow_schema():
    import pyarrow as pa
    at = pa.timestamp("us", tz="UTC")
    return _receipt_arrow_schema().append(pa.field("tries", pa.list_(pa.struct([
        ("mode", pa.string()), ("http_status", pa.int32()), ("error", pa.string()), ("bytes", pa.int64()),
        ("started_at", at), ("finished_at", at)]))))


def _send_file(transport, url, path, content_type):
    """PUT one file with its length; returns (status, error)."""
    from lake_export.sources.filesystem import resolve
    from pyarrow import fs as pafs
    filesystem, p, _ = resolve(path)
    info = filesystem.get_file_info(p)
    if info.type != pafs.FileType.File:
        raise FileNotFoundError("archive file is missing")
    with filesystem.open_input_stream(p) as body:
        status, _ = transport.request("PUT", url, body=body, length=int(info.size),
                                      headers={"Content-Type": content_type})
    return status, int(info.size)


def _copy(src_uri: str, dst_uri: str) -> None:
    from lake_export.sources.filesystem import resolve
    src_fs, sp, _ = resolve(src_uri)
    dst_fs, dp, _ = resolve(dst_uri)
    with src_fs.open_input_stream(sp) as src, dst_fs.open_output_stream(dp) as dst:
        while True:
            chunk = src.read(1 << 20)
            if not chunk:
                break
            dst.write(chunk)


def _retry_from_spool(transport, url, archive_path, spool_dir, content_type):
    """Copy the archive to a unique spool file, send it once more, remove the copy."""
    from pyarrow import fs as pafs
    from lake_export.sources.filesystem import resolve
    spool_fs, spool_root, prefix = resolve(spool_dir)
    spool_fs.create_dir(spool_root, recursive=True)
    spool = prefix + posixpath.join(spool_root, f"spool-{uuid.uuid4().hex}.tar")
    status, size, error = None, None, None
    try:
        _copy(archive_path, spool)
        status, size = _send_file(transport, url, spool, content_type)
        if not (200 <= status <= 299):
            error = f"HTTP {status}"
    except FileNotFoundError:
        error = "archive file is missing"
    except OSError as exc:
        error = f"{type(exc).__name__}: retry failed"
    finally:
        _, sp, _ = resolve(spool)
        if spool_fs.get_file_info(sp).type != pafs.FileType.NotFound:
            spool_fs.delete_file(sp)
    return status, size, error


def _upload_rows(transport, content_type, spool_dir, sign):
    def one_try(mode, status, error, size, started):
        return {"mode": mode, "http_status": status, "error": error, "bytes": size, "started_at": started,
                "finished_at": dt.datetime.now(dt.timezone.utc)}

    def run(batches):
        import pyarrow as pa
        for b in batches:
            d = b.to_pydict()
            out = {f.name: [] for f in PRESIGNED_RECEIPT_SCHEMA.fields}
            for ap, src, bucket, key, url in zip(d["archive_path"], d["source"], d["bucket"], d["object_key"],
                                                 d["put_url"]):
                status, error, mode, attempts, size = None, None, "stream", 1, None
                started = dt.datetime.now(dt.timezone.utc)
                try:
                    status, size = _send_file(transport, sign(bucket, key) if sign else url, src, content_type)
                    if not (200 <= status <= 299):
                        error = f"HTTP {status}"
                except FileNotFoundError as exc:
                    error = str(exc)
                except OSError as exc:
                    error = f"{type(exc).__name__}: no answer"
                tries = [one_try(mode, status, error, size, started)]
                if error is not None:
                    mode, attempts = "spool", 2
                    started = dt.datetime.now(dt.timezone.utc)
                    status, size, error = _retry_from_spool(transport, sign(bucket, key) if sign else url, src, spool_dir, content_type)
                    tries.append(one_try(mode, status, error, size, started))
                ok = error is None and status is not None and 200 <= status <= 299
                for k, v in zip(out, [ap, bucket, key, ok, status, mode, attempts, None if ok else error, size, tries]):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=_presigned_arrow_schema())
    return run


def upload_presigned(spark: SparkSession, deliveries: DataFrame, transport, results_path: str, spool_dir: str,
                     content_type: str = "application/x-tar", on_error: str = "raise",
                     parallelism: int | None = None, source_col: str = "archive_path", store: sigv4.Store | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """PUT every archive to its presigned URL; retry once from a spool copy on failure.

    ``deliveries``: archive_path, bucket, object_key, put_url. With ``store`` each URL is
    signed for an hour just before it is used, so a long job doesn't outlive it, and put_url is
    not needed. Spool copies
    are unique files under ``spool_dir`` and are removed after the retry.
    The bytes are read from ``source_col`` (by default the archive path).
    Receipts are written to ``results_path`` first; with
    ``on_error='raise'`` the job then raises if any row failed.
    """
    ensure_shipped(spark)
    if on_error not in ("raise", "record"):
        raise ValueError("on_error must be 'raise' or 'record'")
    sign = store and (lambda bucket, key: sigv4.presign_object(store, "PUT", bucket, key, sigv4.amz_date(_utc(now)), 3600))
    rows = deliveries.select("archive_path", F.col(source_col).alias("source"), "bucket", "object_key",
                             F.lit(None).cast("string").alias("put_url") if store else "put_url")
    rows = rows.repartition(parallelism) if parallelism else spread(rows)
    rows.mapInArrow(_upload_rows(transport, content_type, spool_dir, sign), PRESIGNED_RECEIPT_SCHEMA) \
        .write.mode("errorifexists").parquet(results_path)
    receipts = spark.read.parquet(results_path)
    if on_error == "raise":
        failed = receipts.where(~F.col("ok")).count()
        if failed:
            raise DeliveryError(f"{failed} uploads failed; receipts are in {results_path}")
    return receipts


def ensure_buckets(buckets: list[str], store: sigv4.Store, transport, now: dt.datetime | None = None) -> list[str]:
    """Create each missing bucket once (presigned HEAD, then PUT); returns those created."""
    stamp = sigv4.amz_date(_utc(now))
    created = []
    for bucket in sorted(set(buckets)):
        status, _ = transport.request("HEAD", sigv4.presign_object(store, "HEAD", bucket, "", stamp, 900))
        if status == 404:
            status, _ = transport.request("PUT", sigv4.presign_object(store, "PUT", bucket, "", stamp, 900))
            if not (200 <= status <= 299):
                raise DeliveryError(f"bucket {bucket!r} could not be created (HTTP {status})")
            created.append(bucket)
    return created


def upload_to_bucket(spark: SparkSession, objects: DataFrame, store: sigv4.Store, transport, results_path: str,
                     now: dt.datetime | None = None, source_col: str = "archive_path") -> DataFrame:
    """Upload every archive with store credentials, creating missing buckets first.

    The distinct bucket names (a handful) are checked on the driver before
    any put; each object is then signed and PUT once inside the tasks, so a
    URL is fresh however long the job runs. A missing file fails only its own row.
    """
    ensure_shipped(spark)
    buckets = [r[0] for r in objects.select("bucket").distinct().collect()]
    ensure_buckets(buckets, store, transport, now)
    rows = spread(objects.select("archive_path", F.col(source_col).alias("source"), "bucket", "object_key"))

    def run(batches):
        import pyarrow as pa
        for b in batches:
            d = b.to_pydict()
            out = {f.name: [] for f in UPLOAD_RECEIPT_SCHEMA.fields}
            for ap, src, bucket, key in zip(d["archive_path"], d["source"], d["bucket"], d["object_key"]):
                status, error, size = None, None, None
                url = sigv4.presign_object(store, "PUT", bucket, key, sigv4.amz_date(_utc(now)), 3600)
                try:
                    status, size = _send_file(transport, url, src, "application/octet-stream")
                    if not (200 <= status <= 299):
                        error = f"HTTP {status}"
                except FileNotFoundError:
                    error = "archive file is missing"
                except OSError as exc:
                    error = f"{type(exc).__name__}: no answer"
                ok = error is None
                for k, v in zip(out, [ap, bucket, key, ok, status, "put", 1, error, size]):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=_receipt_arrow_schema())

    rows.mapInArrow(run, UPLOAD_RECEIPT_SCHEMA).write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)


OBJECT_RECEIPT_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
])


def for_each_object(spark: SparkSession, objects: DataFrame, act, results_path: str) -> DataFrame:
    """Run ``act(bucket, object_key, path) -> (status, bytes, sha256)`` on each object and keep the receipts."""
    ensure_shipped(spark)

    def run(batches):
        import pyarrow as pa
        schema = pa.schema(list(zip(OBJECT_RECEIPT_SCHEMA.names, [
            pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.string(), pa.int64(), pa.string()])))
        for batch in batches:
            out = []
            for bucket, key, path in zip(*(c.to_pylist() for c in batch.columns)):
                status, size, digest, error = None, None, None, None
                try:
                    status, size, digest = act(bucket, key, path)
                    error = None if 200 <= status <= 299 else f"HTTP {status}"
                except OSError as exc:
                    error = f"{type(exc).__name__}: no answer"
                done = error is None
                out.append((bucket, key, done, status, error, size if done else None, digest if done else None))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    path = "path" if "path" in objects.columns else F.lit(None).cast("string").alias("path")
    rows = spread(objects.select("bucket", "object_key", path))
    rows.mapInArrow(run, OBJECT_RECEIPT_SCHEMA).write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)


def fetch_objects(spark: SparkSession, objects: DataFrame, store: sigv4.Store, transport, results_path: str,
                  now: dt.datetime | None = None) -> DataFrame:
    """Fetch every object through a download URL signed just before; returns its size and SHA-256.

    ``objects``: bucket, object_key and, to keep the bytes, the ``path`` they go to. The file
    appears under its name only when it is whole. A failed fetch is a row with ``ok`` false.
    """

    def fetch(bucket, key, path):
        import hashlib

        from lake_export.sources.filesystem import resolve
        digest, size = hashlib.sha256(), [0]
        files, inner, out = None, None, None
        if path is not None:
            files, inner, _ = resolve(path)
            files.create_dir(posixpath.dirname(inner), recursive=True)
            part = f"{inner}.{uuid.uuid4().hex}"
            out = files.open_output_stream(part)

        def write(piece):
            digest.update(piece)
            size[0] += len(piece)
            if out is not None:
                out.write(piece)

        url = sigv4.presign_object(store, "GET", bucket, key, sigv4.amz_date(_utc(now)), 3600)
        try:
            status = transport.fetch(url, write)
        finally:
            if out is not None:
                out.close()
        if out is not None:
            if 200 <= status <= 299:
                files.move(part, inner)
            else:
                files.delete_file(part)
        return status, size[0], digest.hexdigest()

    return for_each_object(spark, objects, fetch, results_path)


#: Receipts of compared objects: what the fetch gave, and the archive's own size and hash.
COMPARED_RECEIPT_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    *OBJECT_RECEIPT_SCHEMA.fields,
    T.StructField("local_bytes", T.LongType()),
    T.StructField("local_sha256", T.StringType()),
])


class _SideBySide:
    """Size and SHA-256 of an archive and of the object that arrives for it, piece by piece.

    Both share one digest as long as their bytes agree; from the first difference on each has its own.
    """

    def __init__(self, archive):
        import hashlib
        self.archive = archive
        self.local = self.remote = hashlib.sha256()
        self.local_bytes = self.remote_bytes = 0

    def _part(self):
        if self.remote is self.local:
            self.remote = self.local.copy()

    def write(self, piece):
        self.remote_bytes += len(piece)
        if self.remote is self.local:
            own = self.archive.read(len(piece))
            self.local_bytes += len(own)
            if own != piece:
                self._part()
            self.local.update(own)
        if self.remote is not self.local:
            self.remote.update(piece)

    def finish(self):
        """Read what the archive has beyond the bytes that arrived."""
        while own := self.archive.read(1 << 20):
            self._part()
            self.local_bytes += len(own)
            self.local.update(own)


def _compare_rows(transport, sign):
    """Task body: fetch each object and read its archive beside it."""
    def compare(path, bucket, key, source):
        import io

        from lake_export.sources.filesystem import resolve
        files, inner, _ = resolve(source)
        try:
            archive, missing = files.open_input_stream(inner), False
        except FileNotFoundError:
            archive, missing = io.BytesIO(), True
        status, error = None, None
        with archive:
            both = _SideBySide(archive)
            try:
                status = transport.fetch(sign(bucket, key), both.write)
                error = None if 200 <= status <= 299 else f"HTTP {status}"
            except OSError as exc:
                error = f"{type(exc).__name__}: no answer"
            both.finish()
        remote = (both.remote_bytes, both.remote.hexdigest()) if error is None else (None, None)
        local = (None, None) if missing else (both.local_bytes, both.local.hexdigest())
        return path, bucket, key, error is None, status, error, *remote, *local

    def run(batches):
        import pyarrow as pa
        schema = pa.schema(list(zip(COMPARED_RECEIPT_SCHEMA.names, [
            pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()])))
        for batch in batches:
            out = [compare(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)
    return run


def verify_objects(spark: SparkSession, uploads: DataFrame, store: sigv4.Store, transport, results_path: str,
                   now: dt.datetime | None = None, source_col: str = "archive_path") -> DataFrame:
    """Compare each stored object with the archive that was sent, by size and SHA-256.

    ``uploads``: archive_path, bucket, object_key and, in ``source_col``, where the archive's bytes are. ``state`` is
    'match', 'mismatch', 'missing' (the store answers 404) or 'error'. The object is fetched through a download URL
    signed just before, and the archive is read beside it, each once and by tasks. Bytes that agree are hashed
    once for both. Nothing is kept of them but the receipts in ``results_path``.
    """
    ensure_shipped(spark)
    sign = lambda bucket, key: sigv4.presign_object(store, "GET", bucket, key, sigv4.amz_date(_utc(now)), 3600)
    rows = spread(uploads.select("archive_path", "bucket", "object_key", F.col(source_col).alias("source")))
    rows.mapInArrow(_compare_rows(transport, sign), COMPARED_RECEIPT_SCHEMA).write.mode("errorifexists").parquet(results_path)
    same = F.col("local_sha256").eqNullSafe(F.col("sha256")) & F.col("local_bytes").eqNullSafe(F.col("bytes"))
    state = (F.when(F.col("http_status") == 404, "missing").when(~F.col("ok"), "error").when(same, "match").otherwise("mismatch"))
    return spark.read.parquet(results_path).select(
        "archive_path", "object_key", "local_bytes", F.col("bytes").alias("remote_bytes"), "local_sha256",
        F.col("sha256").alias("remote_sha256"), state.alias("state"))


NOTIFY_RECEIPT_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])


def fetch_token(consumer: Consumer, transport) -> str:
    """One client-credentials token request; raises unless the body is a usable token."""
    form = {"grant_type": "client_credentials", "client_id": consumer.client_id,
            "client_secret": consumer.client_secret}
    if consumer.scope:
        form["scope"] = consumer.scope
    body = urllib.parse.urlencode(form).encode("utf-8")
    _, text = transport.request("POST", consumer.token_url, body=body, length=len(body),
                                headers={"Content-Type": "application/x-www-form-urlencoded"})
    token, token_type, _, reason = check_token_body(text)
    if reason is not None:
        raise DeliveryError(f"token endpoint gave no usable token ({reason}); nothing was sent")
    return token


def notify_deliveries(spark: SparkSession, deliveries: DataFrame, consumer: Consumer, transport,
                      results_path: str, url_col: str = "get_url") -> DataFrame:
    """Announce every delivered object to the consumer: one token, then one POST per object.

    Each POST carries ``{"url": <download URL>}`` and the producer id and
    signature as query parameters; any answer is recorded, none raises.
    Speculative execution would send duplicates, so keep it off for this job.
    """
    ensure_shipped(spark)
    token = fetch_token(consumer, transport)
    query = urllib.parse.urlencode({"producer-id": consumer.producer_id, "signature": consumer.signature})
    target = f"{consumer.upload_url}?{query}"
    bodies = deliveries.select("archive_id", "object_key",
                               F.to_json(F.struct(F.col(url_col).alias("url"))).alias("body"))

    def run(batches):
        import pyarrow as pa
        for b in batches:
            d = b.to_pydict()
            out = {f.name: [] for f in NOTIFY_RECEIPT_SCHEMA.fields}
            for aid, key, body in zip(d["archive_id"], d["object_key"], d["body"]):
                raw = body.encode("utf-8")
                status, text, error = None, None, None
                try:
                    status, text = transport.request(
                        "POST", target, body=raw, length=len(raw),
                        headers={"Authorization": f"Bearer {token}", "Content-Type": "application/json"})
                except OSError as exc:
                    error = f"{type(exc).__name__}: no answer"
                ok = status is not None and 200 <= status <= 299
                for k, v in zip(out, [aid, key, status, text, ok, error, dt.datetime.now(dt.timezone.utc)]):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("archive_id", pa.int64()), ("object_key", pa.string()), ("http_status", pa.int32()),
                ("response_body", pa.string()), ("ok", pa.bool_()), ("error", pa.string()),
                ("sent_at", pa.timestamp("us", tz="UTC"))]))

    bodies.mapInArrow(run, NOTIFY_RECEIPT_SCHEMA).write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)
