"""SQL fragments for the statements that give each job's result in DuckDB SQL.

The statements run over the four tables registered as views under their own names.
They restate the text rules with RE2 patterns (no look-around), so they check the Spark
expressions independently rather than reusing them.
"""

from __future__ import annotations

TAB = "chr(9)"


def jtrim(expr: str) -> str:
    """Strip U+0000..U+0020 from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_blank(expr: str) -> str:
    return f"({jtrim(expr)} = '')"


def fields_trailing_dropped(expr: str) -> str:
    return f"string_split(regexp_replace({expr}, '\\t+$', ''), {TAB})"


def tokens(expr: str) -> str:
    return f"list_filter(string_split_regex({expr}, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')"


HASHTAG_FULL = "'#([A-Za-z_][A-Za-z0-9_]*)?'"


def hashtag_list(expr: str) -> str:
    """Every hashtag token of a text, in order."""
    return f"list_filter({tokens(expr)}, lambda t: regexp_full_match(t, {HASHTAG_FULL}))"


def normalize_handle(expr: str) -> str:
    return f"lower({jtrim(f'regexp_replace({expr}, {PUNCT}, {EMPTY}, {G})')})"


PUNCT = "'[,.!?:;)(-]'"
EMPTY = "''"
G = "'g'"

RAW_MENTION = "'[ \\n\\x0B\\f\\r]@[A-Za-z0-9_-]+'"


def raw_mention_list(expr: str) -> str:
    """Distinct raw mentions per tab field, concatenated over the fields."""
    return (f"flatten(list_transform(string_split({expr}, {TAB}), "
            f"lambda f: list_distinct(regexp_extract_all(f, {RAW_MENTION}))))")


def retweet_handle(field: str) -> str:
    return f"regexp_extract({normalize_handle(field)}, '[ \\t\\n\\x0B\\f\\r](@[A-Za-z0-9_]+)', 1)"


def retweet_handle_list(expr: str) -> str:
    return (f"list_filter(list_transform(list_filter(string_split({expr}, {TAB}), lambda f: starts_with(f, 'RT')), "
            f"lambda f: {retweet_handle('f')}), lambda h: h <> '')")


def field(expr: str, i: int) -> str:
    """Field ``i`` (0-based) of a tab split, null when missing or empty."""
    return f"nullif(split_part({expr}, {TAB}, {i + 1}), '')"


def leading_date(expr: str) -> str:
    return (f"try_cast(nullif(regexp_extract({jtrim(expr)}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:$|[ T])', 1), '') "
            f"AS DATE)")


def city_of(expr: str) -> str:
    return jtrim(f"split_part({expr}, ',', 1)")


def blank_if_digits(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN '' ELSE {expr} END)"
