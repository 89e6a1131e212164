"""Word tokens and adjacent word pairs of post texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text before splitting: every code
# point from U+0000 to U+0020 (controls and the plain space).
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x00, 0x21))

# Token separators: runs of space, tab, newline, carriage return, form feed
# and vertical tab.  A no-break space is not a separator.
SEPARATOR_PATTERN = "[ \\t\\n\\r\\f\\x0B]+"


def tokenize(text: Column) -> Column:
    """Lower-cased word tokens of ``text``.

    The text is trimmed of U+0000..U+0020 at both ends, lower-cased and split
    on runs of ASCII whitespace.  Punctuation, tags, links and emoji stay in
    the tokens; an empty or blank text gives one empty token.
    """
    # In a Unicode collation, lower-casing doesn't depend on the JVM's locale.
    trimmed = F.btrim(text, F.lit(TRIM_CHARACTERS))
    return F.split(F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY"), SEPARATOR_PATTERN, -1)


def bigram_count(tokens: Column) -> Column:
    """Number of adjacent pairs in a token array: ``max(n - 1, 0)``."""
    return F.greatest(F.size(tokens) - 1, F.lit(0))


def first_words(tokens: Column) -> Column:
    """Tokens that start a pair: all but the last (empty for fewer than two)."""
    return F.slice(tokens, 1, bigram_count(tokens))
