"""Normalize text to a template by replacing numbers, names and units with typed placeholders.

"Ann ran 12 km" and "Bob ran five miles" both become ``<name> ran <number> <unit>``. These functions
build SQL expressions. A template has one entry per token, so token positions are preserved.
"""

from collections.abc import Iterable

from comeback.functions.sql import text

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
""".split()

# Matched as units only after a number, with an optional plural -s. Currency signs always match.
UNITS = """
mm cm m km ft yd mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre
inch inches foot feet yard mile mg g kg oz lb gram kilogram ounce pound ton tonne ml l liter litre
cup pint quart gallon ms sec min h hr second minute hour day week month year mph kph degree percent
cent dollar euro yen usd eur gbp
""".split()

# Common sentence-initial words, which are not treated as names despite being capitalized.
SENTENCE_OPENERS = """
After All An And Are As At Before But By Calculate Can Compute Did Do Does Each Every Find For From
Given He Her His How If In Is It Its Let My Of On She Since So Solve Suppose That The Their Then
There These They This To Was We What When Where Which While Who Why With You Your
""".split()

# A word, a number with its separators, or a currency or percent sign.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%]"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _replace_tokens(padded_expr: str, pattern: str, placeholder: str) -> str:
    return f"regexp_replace({padded_expr}, {text(f' {pattern}(?= )')}, {text(f' {placeholder}')})"


def tokenize_sql(text_expr: str) -> str:
    """Build SQL that extracts tokens verbatim, dropping whitespace and other punctuation."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), {text(_TOKEN_PATTERN)}, 0)"


def template_sql(tokens_expr: str, with_names: bool = True) -> str:
    """Build SQL that lowercases tokens and substitutes placeholders.

    A name is a token that starts with an uppercase letter followed by a lowercase letter.
    """
    padded_expr = f"concat(' ', concat_ws(' ', {tokens_expr}), ' ')"
    if with_names:
        name_pattern = (
            rf"(?=\p{{Lu}}\p{{Ll}})(?!{_regex_alternation(SENTENCE_OPENERS)} )[^ ]++"
        )
        padded_expr = _replace_tokens(padded_expr, name_pattern, NAME)
    number_pattern = rf"(?:\p{{N}}[^ ]*+|{_regex_alternation(NUMBER_WORDS)})"
    padded_expr = _replace_tokens(f"lower({padded_expr})", number_pattern, NUMBER)
    padded_expr = _replace_tokens(
        padded_expr,
        rf"(?:[\p{{Sc}}%]|(?<={NUMBER} ){_regex_alternation(UNITS)}s?)",
        UNIT,
    )
    return f"split(trim({padded_expr}), ' ')"


def is_placeholder(entry_expr: str) -> str:
    """Build SQL that tests whether a template entry is a placeholder. No token starts with ``<``."""
    return f"startswith({entry_expr}, '<')"
