"""Column expressions for the text rules every job shares.

All of them are built-in Spark expressions (regular expressions run in the JVM with Java
syntax), so they stay inside whole-stage code generation. Patterns anchor with ``\\A`` and
``\\z`` because ``$`` would also match before a final U+0085 or U+2028.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters U+0000 to U+0020: what Java's ``String.trim`` strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

#: Token separators: space, tab, LF, CR and form feed (the default delimiters of a Java
#: ``StringTokenizer``).
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_SPLIT = r"[ \t\n\r\f]+"

#: A hashtag is a whole token: '#' then optionally an ASCII letter or '_' followed by ASCII
#: word characters. '#', '#_x' and '#FF' qualify; '#1st', '#end.', '#café' and '##dbl' do not.
HASHTAG_TOKEN = r"\A#(?:[A-Za-z_][A-Za-z0-9_]*)?\z"

#: The same rule found inside a whole line: the match must start and end on token boundaries.
HASHTAG_IN_LINE = r"(?<![^ \t\n\r\f])#(?:[A-Za-z_][A-Za-z0-9_]*)?(?![^ \t\n\r\f])"

#: A raw mention: one whitespace character (space, LF, VT, FF, CR), '@', then one or more
#: ASCII letters, digits, '_' or '-'. Fields never hold a tab, as they come from a tab split.
RAW_MENTION = r"[ \n\x0B\f\r]@[A-Za-z0-9_\-]+"

#: Punctuation deleted when a mention or a retweet field is normalized: , . ! ? : ; ) ( -
HANDLE_PUNCTUATION = r"[,.!?:;)(\-]"

#: In a normalized retweet field, the first whitespace character followed by a handle.
RETWEET_HANDLE = r"[ \t\n\x0B\f\r](@[A-Za-z0-9_]+)"

#: A day token: four digits, '-', two digits, '-', two digits; only the shape is tested.
DAY_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

ALL_DIGITS = r"\A[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def is_blank(col: Column) -> Column:
    """True when nothing is left after :func:`java_trim`."""
    return java_trim(col) == F.lit("")


def split_tabs(col: Column) -> Column:
    """All tab-separated fields, empty ones included."""
    return F.split(col, "\t", -1)


def split_tabs_trailing_dropped(col: Column) -> Column:
    """Tab-separated fields with trailing empty fields dropped, as Java's ``split`` does."""
    return F.split(F.regexp_replace(col, r"\t+\z", ""), "\t", -1)


def before_first_tab(col: Column) -> Column:
    return F.substring_index(col, "\t", 1)


def tokens(col: Column) -> Column:
    """The non-empty tokens of a text, split on runs of space, tab, LF, CR and form feed."""
    return F.filter(F.split(col, TOKEN_SPLIT, -1), lambda t: t != F.lit(""))


def hashtags_in(col: Column) -> Column:
    """Array of every hashtag occurrence in a text, in order, repeats kept."""
    return F.regexp_extract_all(col, F.lit(HASHTAG_IN_LINE), 0)


def is_hashtag(col: Column) -> Column:
    return col.rlike(HASHTAG_TOKEN)


def normalize_handle_text(col: Column) -> Column:
    """Delete , . ! ? : ; ) ( - then trim and lowercase."""
    return F.lower(java_trim(F.regexp_replace(col, HANDLE_PUNCTUATION, "")))


def field_raw_mentions(field: Column) -> Column:
    """The distinct raw mentions of one tab field, with their leading whitespace, case kept."""
    return F.array_distinct(F.regexp_extract_all(field, F.lit(RAW_MENTION), 0))


def line_raw_mentions(line: Column) -> Column:
    """Distinct raw mentions per tab field of a line, concatenated over its fields."""
    return F.flatten(F.transform(split_tabs(line), field_raw_mentions))


def retweet_handle_of_field(field: Column) -> Column:
    """The handle a field starting with 'RT' credits, or '' when it names none."""
    return F.regexp_extract(normalize_handle_text(field), RETWEET_HANDLE, 1)


def line_retweet_handles(line: Column) -> Column:
    """Credited handles of every field of a line that starts with 'RT'; '' for no match."""
    rt_fields = F.filter(split_tabs(line), lambda f: f.startswith("RT"))
    return F.transform(rt_fields, retweet_handle_of_field)


def city_of_location(location: Column) -> Column:
    """Trimmed text before the first comma."""
    return java_trim(F.substring_index(location, ",", 1))


def blank_if_all_digits(city: Column) -> Column:
    """A postal code is not a city: an all-digit value becomes ''."""
    return F.when(city.rlike(ALL_DIGITS), F.lit("")).otherwise(city)
