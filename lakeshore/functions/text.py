"""Text expressions: title match keys, accent folding, markup stripping, tokens.

All are built-in Spark expressions, so they run inside generated code on the
executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case accented letters folded for sorting Portuguese names, and their plain letters.
ACCENTED_UPPER = "ÁÀÃÉÊÍÓÔÚÇ"
PLAIN_UPPER = "AAAEEIOOUC"

# Words dropped from film titles when building the reconciliation key.
TITLE_STOPWORDS = ("the", "a", "an", "and", "or", "but")
# Punctuation dropped from film titles when building the reconciliation key.
TITLE_PUNCTUATION = "'\":;,.!?-"

_WORD_CHAR = r"[\p{L}\p{Nd}]"


# Characters treated as white space when stripping text ends: ASCII and Unicode spaces.
WHITESPACE = (" \t\n\r\f\u000b\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_py(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (plain ``trim`` removes only spaces)."""
    return F.trim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Null for null or text that is empty after trimming; otherwise the text unchanged."""
    return F.when(F.length(strip_py(c)) > 0, c)


def fold_portuguese_upper(c: Column) -> Column:
    """Unicode upper-case with the common Portuguese accents folded to plain letters."""
    return F.translate(F.upper(c), ACCENTED_UPPER, PLAIN_UPPER)


def alnum_key(title: Column) -> Column:
    """Lower-case and keep only ``a-z`` and ``0-9``; empty gives null."""
    key = F.regexp_replace(F.lower(title), "[^a-z0-9]", "")
    return F.when(F.length(key) > 0, key)


def stopword_key(title: Column) -> Column:
    """Title key for reconciling sources.

    Lower-cases, deletes the whole words in ``TITLE_STOPWORDS`` (bounded by
    anything that is not a letter or digit), deletes ``TITLE_PUNCTUATION``,
    then deletes all white space; empty gives null.
    """
    words = "|".join(TITLE_STOPWORDS)
    pattern = rf"(?<!{_WORD_CHAR})(?:{words})(?!{_WORD_CHAR})"
    no_words = F.regexp_replace(F.lower(F.trim(title)), pattern, "")
    no_punct = F.regexp_replace(no_words, r"['\":;,.!?\-]", "")
    key = F.regexp_replace(no_punct, r"(?U)\s+", "")
    return F.when(F.length(key) > 0, key)


def strip_markup(text: Column) -> Column:
    """Per line: drop ``<...>`` tags and turn ``[label](target)`` links into ``label``."""
    no_tags = F.regexp_replace(text, r"<[^>\n]*>", "")
    return F.regexp_replace(no_tags, r"\[([^\]\n]*)\]\([^)\n]*\)", "$1")


def word_tokens(text: Column) -> Column:
    """Array of lower-case word tokens of a text, by the word-count rules.

    Lines are cut at ``\\n``; markup is stripped per line; characters other
    than ``a-z``, ``A-Z``, ``0-9``, U+00C0..U+00FA and white space are
    deleted; text is lower-cased and split at single spaces (and line ends).
    Empty and all-digit tokens are removed.
    """
    return F.filter(word_pieces(text), is_word)


def word_pieces(text: Column) -> Column:
    """Markup-stripped, filtered, lower-cased text split at single spaces and line ends."""
    kept = F.regexp_replace(strip_markup(text), r"(?U)[^a-zA-Z0-9\x{00C0}-\x{00FA}\s]+", "")
    return F.split(F.lower(kept), "[ \n]")


def is_word(token: Column) -> Column:
    """A piece counts as a word unless it is empty or made only of digits."""
    return (F.length(token) > 0) & ~token.rlike(r"^[0-9]+\z")
