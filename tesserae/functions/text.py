"""Text expressions: trimming, casing, ASCII filtering and junk-title rules.

All are JVM-side ``Column`` expressions, so they stay inside whole-stage
code generation and run on every executor without Python workers.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation used wherever bank text is compared: case- and accent-insensitive,
# spaces significant.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C..U+001F.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# ASCII punctuation (Python's string.punctuation) without the apostrophe and
# the backslash, as a regex character class: !"#$%&()*+,-./:;<=>?@[]^_`{|}~
PUNCT_CLASS_BODY = r"""!"#$%&()*+,\-./:;<=>?@\[\]^_`{|}~"""

# Junk-title rules, tested in this order on a cleaned title.
JUNK_RULES = ("blank", "punct_only", "punct_digit_only", "no_letter")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case_accents(c) -> Column:
    """``c`` under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def equals_folded(c, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and accents, but not spaces."""
    return fold_case_accents(c) == F.lit(value)


def in_folded(c, values) -> Column:
    """``c`` is one of ``values`` ignoring case and accents, but not spaces."""
    return fold_case_accents(c).isin(list(values))


def strip_text(c) -> Column:
    """Remove Unicode white space from both ends, like Python's ``str.strip``."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"
    return F.regexp_replace(_col(c), pattern, "")


def capitalize_text(c) -> Column:
    """Upper-case the first character and lower-case the rest."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def strip_non_ascii(c) -> Column:
    """Delete every character above U+007F."""
    return F.regexp_replace(_col(c), r"[^\x{00}-\x{7F}]+", "")


def clean_title(c) -> Column:
    """Title cleaning: strip, capitalize, then delete non-ASCII; no second strip."""
    return strip_non_ascii(capitalize_text(strip_text(c)))


def junk_rule(clean) -> Column:
    """First junk rule a cleaned title matches, or NULL for a kept title."""
    clean = _col(clean)
    # \z, not $: in Java regex $ also matches before a final line break.
    blank = clean.rlike(r"^[\t\n\x{0B}\f\r\x{1C}-\x{1F} ]*\z")
    punct_only = clean.rlike(f"^[{PUNCT_CLASS_BODY}]+\\z")
    punct_digit_only = clean.rlike(f"^[0-9{PUNCT_CLASS_BODY}]*\\z")
    no_letter = ~clean.rlike("[A-Za-z]")
    return (
        F.when(blank, F.lit("blank"))
        .when(punct_only, F.lit("punct_only"))
        .when(punct_digit_only, F.lit("punct_digit_only"))
        .when(no_letter, F.lit("no_letter"))
    )


def is_kept_title(clean) -> Column:
    """True when a cleaned title matches no junk rule.

    Blank, punctuation-only and punctuation-and-digit titles have no ASCII
    letter either, so "no rule matches" is exactly "has an ASCII letter": one
    test instead of four, which matters when the optimizer inlines the
    cleaning expression into each test of a pushed-down filter.
    """
    return _col(clean).rlike("[A-Za-z]")
