"""Column expressions for record keys, tokenizing and line cleaning.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A training token is a maximal run of characters other than these five ASCII
# white-space characters: space, tab, line feed, carriage return, form feed.
# Vertical tab, no-break space and U+2028 are not breaks.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Runs of the three in-line white-space characters (space, tab, form feed).
INLINE_SPACE_PATTERN = r"[ \t\f]+"

# A line the packer keeps: one or more ASCII letters and nothing else, found
# in text whose line breaks were all made LF.  (?d) (UNIX_LINES) makes LF the
# only line terminator, so a line holding U+2028 or U+0085 fails.
ALPHA_LINE_PATTERN = r"(?dm)^[a-zA-Z]+$"

# CRLF or a lone CR, both read as one line break.
CR_BREAK_PATTERN = r"\r\n?"

# Separator between a label and a document name (or a word) in a packed key.
KEY_SEPARATOR = ":"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """The text itself, with null read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def key_label(key: Column | str) -> Column:
    """Label of a packed key: the text before its first colon, or the whole key."""
    return F.substring_index(_col(key), KEY_SEPARATOR, 1)


def key_doc_id(key: Column | str) -> Column:
    """Document name of a packed key: the text after its first colon, or the whole key."""
    k = _col(key)
    pos = F.instr(k, KEY_SEPARATOR)
    return F.when(pos == 0, k).otherwise(k.substr(pos + 1, F.length(k)))


def key_has_label(key: Column | str) -> Column:
    """True when the key carries a label, that is, contains a colon."""
    return F.instr(_col(key), KEY_SEPARATOR) > 0


def whitespace_tokens(text: Column | str) -> Column:
    """Training tokens of a text as an array; null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(TOKEN_PATTERN), 0)


def single_space_tokens(text: Column | str) -> Column:
    """Pieces of a text split at every single space, as the scoring side splits.

    Trailing empty pieces are dropped, leading and inner ones kept; the empty
    text gives one empty piece, and a non-empty text of only spaces gives none.
    Tabs and line breaks stay inside pieces.
    """
    t = text_or_empty(text)
    trimmed = F.rtrim(t, F.lit(" "))
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def clean_alpha_lines(text: Column | str) -> Column:
    """Keep only the lines made of ASCII letters, each followed by one space.

    Lines end at CRLF, CR or LF; null text and a text without such a line
    give the empty string.  Line breaks are first made LF, then the kept
    lines are extracted with one anchored pattern, which stays inside
    generated code.
    """
    unix = F.regexp_replace(text_or_empty(text), CR_BREAK_PATTERN, "\n")
    kept = F.regexp_extract_all(unix, F.lit(ALPHA_LINE_PATTERN), 0)
    return F.when(F.size(kept) == 0, F.lit("")).otherwise(F.concat(F.array_join(kept, " "), F.lit(" ")))


def one_word_per_line(text: Column | str) -> Column:
    """Replace every run of space, tab and form feed by one line feed."""
    return F.regexp_replace(text_or_empty(text), INLINE_SPACE_PATTERN, "\n")


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(content).cast("string"))


def key_fold(key: Column | str, n_folds: int = 5) -> Column:
    """Fold number of a key: CRC-32 (IEEE) of its UTF-8 bytes modulo ``n_folds``.

    Every row of a key lands in the same fold, whatever its position or run.
    """
    return F.pmod(F.crc32(F.encode(_col(key), "UTF-8")), F.lit(n_folds)).cast("int")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))
