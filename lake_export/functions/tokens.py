"""Validation of OAuth2 token-endpoint answers.

A body is accepted exactly when it is one JSON object (white space around it
allowed) with a string ``access_token``, a string ``token_type`` and, when
present and not null, a numeric ``expires_in`` that fits a 32-bit int after
dropping any fraction. Spark's ``from_json`` coerces types (a number parses
into a string field), so the type checks run as a vectorised pandas UDF over
Arrow batches; the helper is a few lines per row and holds no state.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# Reasons, in the order the checks run.
REASONS = ["not_json", "no_access_token", "no_token_type", "bad_expires_in"]

TOKEN_SCHEMA = T.StructType([
    T.StructField("access_token", T.StringType()),
    T.StructField("token_type", T.StringType()),
    T.StructField("expires_in", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def check_token_body(body):
    """(access_token, token_type, expires_in, reason) for one raw body."""
    if body is None:
        return None, None, None, "not_json"
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, None, None, "not_json"
    if not isinstance(obj, dict):
        return None, None, None, "not_json"
    token = obj.get("access_token")
    if not isinstance(token, str):
        return None, None, None, "no_access_token"
    token_type = obj.get("token_type")
    if not isinstance(token_type, str):
        return None, None, None, "no_token_type"
    expires = obj.get("expires_in")
    if expires is None:
        return token, token_type, None, None
    if isinstance(expires, bool) or not isinstance(expires, (int, float)):
        return None, None, None, "bad_expires_in"
    if isinstance(expires, float) and not math.isfinite(expires):
        return None, None, None, "bad_expires_in"
    whole = int(expires)
    if whole < INT_MIN or whole > INT_MAX:
        return None, None, None, "bad_expires_in"
    return token, token_type, whole, None


@F.pandas_udf(TOKEN_SCHEMA)
def _parse_token_bodies(bodies: pd.Series) -> pd.DataFrame:
    rows = [check_token_body(b) for b in bodies]
    out = pd.DataFrame(rows, columns=["access_token", "token_type", "expires_in", "reason"])
    out["expires_in"] = out["expires_in"].astype("Int32")
    return out


def parse_token_body(body: Column) -> Column:
    """Struct of access_token, token_type, expires_in and reason (null when valid)."""
    return _parse_token_bodies(body)
