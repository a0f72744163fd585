"""Column expressions for the text-cleaning stages.

All of these are built-in Spark expressions, evaluated in the JVM, one row at a
time and without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Punctuation stripped from the start of a token: . ! ? , : ; ' " ( [ > < -
LEADING_PUNCTUATION = ".!?,:;'\"(\\[><-"
# Punctuation stripped from the end of a token: . ! ? , : ; ' " ) ] < > -
TRAILING_PUNCTUATION = ".!?,:;'\"\\])<>-"

# Remove the leading run; remove the trailing run, but never from the token's
# first character when no leading run was removed (the lookbehind needs one
# character before the trailing run).
STRIP_PATTERN = (
    "(?s)^[" + LEADING_PUNCTUATION + "]+|(?<=.)[" + TRAILING_PUNCTUATION + "]+\\z"
)

# A word token: only ASCII letters, apostrophes, colons and hyphens.
WORD_TOKEN_PATTERN = "^[a-zA-Z':-]+\\z"


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it at ASCII whitespace, dropping empty tokens.

    Null text gives an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITESPACE_RUN)
    return F.filter(pieces, lambda t: t != F.lit(""))


def strip_punctuation(tokens: Column | str) -> Column:
    """Strip punctuation from both ends of every token; emptied tokens stay as ''."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(tokens, lambda t: F.regexp_replace(t, STRIP_PATTERN, ""))


def keep_word_tokens(tokens: Column | str) -> Column:
    """Keep non-empty tokens made only of ASCII letters, ``'``, ``:`` and ``-``."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(tokens, lambda t: t.rlike(WORD_TOKEN_PATTERN))


def word_tokens(text: Column | str) -> Column:
    """Tokenise, strip punctuation and keep word tokens, in one expression."""
    return keep_word_tokens(strip_punctuation(tokenize(text)))
