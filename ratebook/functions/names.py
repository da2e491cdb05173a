"""Column expressions for file names, path segments and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    sha2,
    split_part,
    struct,
    substring_index,
    to_json,
    translate,
    unhex,
    url_decode,
)


def path_segment(path: Column | str, position: int) -> Column:
    """Return the path segment at the 1-based `position`, or '' if it is out of range."""
    return split_part(path, lit("/"), lit(position))


def feed_folder(feed_file: Column | str = "feed_file") -> Column:
    """Return the payer folder, which is the first segment of a feed file's path."""
    return substring_index(feed_file, "/", 1)


def base_name(data_file: Column | str = "data_file") -> Column:
    """Return the file name before the first dot, with '-' and space replaced by '_'.

    This is the key for the document's chunks.
    """
    return translate(substring_index(data_file, ".", 1), "- ", "__")


def cleansed_base_name(data_file: Column | str = "data_file") -> Column:
    """Return the base name with all characters except Unicode letters and numbers replaced by '_'."""
    return regexp_replace(base_name(data_file), r"[^\p{L}\p{N}]", "_")


def relative_path(file_uri: Column | str, depth: int) -> Column:
    """Return the decoded path of a percent-encoded file URI, without its first `depth` directories."""
    encoded = regexp_replace(
        file_uri, rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def is_npi(text: Column) -> Column:
    """Check for exactly ten ASCII digits, which rules out placeholders such as '0'."""
    return text.rlike(r"^[0-9]{10}\z")


def content_hash(*values: Column | str) -> Column:
    """Return a SHA-256 digest of the values, for use as a join key in place of long arrays."""
    return unhex(sha2(to_json(struct(*values)), 256))
