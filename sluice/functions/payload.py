"""Column expressions for record payloads and user records.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on batch and streaming DataFrames alike.

A user record is four comma-separated text fields, ``first,last,id,ip``.  The
field count follows the classic ``String.split(",")`` rule: the text is split at
every comma and trailing empty fields are dropped before counting, so
``a,b,c,d,,,`` is a valid record while ``a,b,c,`` and ``,,,`` are not.  Nothing
is trimmed or unquoted, and id and ip are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a user record, in payload order.
USER_FIELDS = ("first_name", "last_name", "id", "ip")

# Default label of the one-line text form of a user record.
USER_LABEL = "org.example.User"

# Text form of a user record; the label is prepended and each %s is replaced
# by a field, verbatim; a null field prints as "null".
USER_TEMPLATE = "{firstName='%s', lastName='%s', id='%s', ip='%s'}"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def decode_utf8(data: Column | str) -> Column:
    """Binary payload to text; each invalid UTF-8 sequence becomes U+FFFD.

    Never fails on bad bytes (``decode`` raises on them under ANSI mode).  A
    byte-order mark is kept as U+FEFF, null stays null, empty stays empty.
    """
    return F.make_valid_utf8(_col(data).cast("string"))


def _without_trailing_commas(text: Column) -> Column:
    # A plain trim of the trailing comma run; no regular expression per row.
    return F.rtrim(text, F.lit(","))


def user_parts(text: Column | str) -> Column:
    """Fields of a payload after dropping trailing empty fields (array of strings)."""
    return F.split(_without_trailing_commas(_col(text)), ",", -1)


def field_count(text: Column | str) -> Column:
    """Number of fields after dropping trailing empty fields.

    Text without a comma is one field (the empty text too); text made only of
    commas has none; null stays null.
    """
    text = _col(text)
    stripped = _without_trailing_commas(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when((stripped == "") & (text != ""), F.lit(0))
        .otherwise(F.size(F.split(stripped, ",", -1)))
    )


def is_valid_user(text: Column | str) -> Column:
    """True exactly when the text holds a four-field user record; never null."""
    return F.coalesce(F.size(user_parts(text)) == 4, F.lit(False))


def parse_user(text: Column | str) -> Column:
    """Struct of the four user fields, or null when the text is malformed."""
    parts = user_parts(text)
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(USER_FIELDS)]
    return F.when(F.size(parts) == 4, F.struct(*fields))


def format_fields(first_name: Column, last_name: Column, id: Column, ip: Column, label: str = USER_LABEL) -> Column:
    """One-line text form of four user fields; a null field prints as ``null``.

    Built by concatenation (the template's literal pieces around the fields),
    which is much cheaper per row than ``format_string``.
    """
    pieces = (label + USER_TEMPLATE).split("%s")
    values = [F.coalesce(field, F.lit("null")) for field in (first_name, last_name, id, ip)]
    parts = [F.lit(pieces[0])]
    for value, piece in zip(values, pieces[1:]):
        parts += [value, F.lit(piece)]
    return F.concat(*parts)


def format_user(user: Column | str, label: str = USER_LABEL) -> Column:
    """One-line text form of a user struct; null for a null struct."""
    user = _col(user)
    return F.when(user.isNotNull(), format_fields(*[user[name] for name in USER_FIELDS], label=label))


def csv_safe_line_breaks(text: Column | str) -> Column:
    """Store CR LF inside a value as LF.

    CSV readers that detect the line separator treat an embedded CR LF
    differently depending on which break they meet first; writing LF makes
    every read of the landed files return the same value.
    """
    return F.regexp_replace(_col(text), "\r\n", "\n")
