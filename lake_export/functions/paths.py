"""Column expressions for paths, partition directory names and object keys.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen. Paths are treated as exact strings: nothing is decoded unless a
function says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the directory Spark writes null and empty partition values to.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters Spark escapes in partition directory names as '%' plus two
# upper-case hex digits: the control characters U+0001..U+001F, DEL, and
# " # % ' * / : = ? \ { [ ] ^
ESCAPED_CHARS = [chr(c) for c in range(0x01, 0x20)] + [
    '"', "#", "%", "'", "*", "/", ":", "=", "?", "\\", "\x7f", "{", "[", "]", "^",
]

# Longest directory name most file systems accept, in UTF-8 bytes.
MAX_NAME_BYTES = 255


def canonical_root(root: Column) -> Column:
    """Drop one trailing '/' and spell 'file:///x' as 'file:/x'."""
    no_slash = F.regexp_replace(root, "/$", "")
    return F.regexp_replace(no_slash, "^file:///", "file:/")


def rel_path(path: Column, root: Column) -> Column:
    """The part of ``path`` after ``root`` plus '/'."""
    return F.substring(path, F.length(root) + 2, F.lit(2**31 - 1))


def is_below(path: Column, root: Column) -> Column:
    return path.startswith(F.concat(root, F.lit("/"))) & (F.length(path) > F.length(root) + 1)


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def first_segment(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def parent_of(rel: Column) -> Column:
    """Relative path of the parent directory ('' for top-level entries)."""
    parent = F.substring(rel, F.lit(1), F.length(rel) - F.length(F.substring_index(rel, "/", -1)) - 1)
    return F.when(F.instr(rel, "/") > 0, parent).otherwise(F.lit(""))


def segment_count(rel: Column) -> Column:
    """Number of '/'-separated segments."""
    return (F.length(rel) - F.length(F.regexp_replace(rel, "/", "")) + 1).cast("int")


def is_checksum_name(name: Column) -> Column:
    """Hidden checksum files: a name starting with '.' and ending with '.crc'."""
    return name.startswith(".") & name.endswith(".crc")


def escape_partition_value(value: Column) -> Column:
    """The directory-name form of a partition value, escaped as Spark writes it.

    '%' is replaced first so that the escapes added later are not escaped again.
    """
    out = F.replace(value, F.lit("%"), F.lit("%25"))
    for ch in ESCAPED_CHARS:
        if ch == "%":
            continue
        out = F.replace(out, F.lit(ch), F.lit("%{:02X}".format(ord(ch))))
    return out


def partition_dir_name(key: str, value: Column) -> Column:
    """'key=' plus the escaped value; null and empty values share the default directory."""
    escaped = F.when(value.isNull() | (value == ""), F.lit(DEFAULT_PARTITION)).otherwise(
        escape_partition_value(value))
    return F.concat(F.lit(f"{key}="), escaped)


def decode_partition_value(text: Column) -> Column:
    """A partition value as a reader gets it back from its directory name.

    '%XX' escapes are undone ('+' stays '+'), the result stays text, and the
    default directory reads as null. Malformed escapes are left as they are.
    """
    decoded = F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
    return F.when(text == DEFAULT_PARTITION, F.lit(None).cast("string")).otherwise(decoded)


def object_key(path: Column, strip_prefix: str | None = "file:/") -> Column:
    """Flatten a path into an object key: drop ``strip_prefix`` when the path
    starts with it, then turn every '/' into '~'."""
    if strip_prefix:
        stripped = F.when(path.startswith(strip_prefix),
                          F.substring(path, len(strip_prefix) + 1, 2**31 - 1)).otherwise(path)
    else:
        stripped = path
    return F.translate(stripped, "/", "~")
