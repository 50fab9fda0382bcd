"""Column expressions for tokenizing text.

The tokenizers reproduce the JVM string rules the word-count jobs are defined by:
``String.trim`` strips every character up to U+0020 (not just spaces), lower-casing
is full Unicode lower-casing, and splitting on ``\\s+`` uses the ASCII whitespace
class and drops trailing empty pieces.  All of them stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM-style trim: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# ASCII whitespace as the JVM regex class \s defines it: space, tab, newline,
# vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
ASCII_SPACE_RUN = ASCII_SPACE_CLASS + "+"

# Default separator for the "clean" tokenizer: anything that is not a Unicode
# letter, a Unicode decimal digit or an underscore.
NON_WORD_RUN = "[^\\p{L}\\p{Nd}_]+"

# ASCII word characters, the JVM \w class.
ASCII_WORD_RUN = "[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (``String.trim``)."""
    return F.trim(_col(c), F.lit(TRIM_CHARS))


def whitespace_tokens(c: Column | str) -> Column:
    """Trim, lower-case and split at runs of ASCII whitespace.

    A blank or empty string gives exactly one empty token; because the string is
    trimmed first, no other empty token can arise.  Null in, null out.
    """
    return F.split(F.lower(jvm_trim(c)), ASCII_SPACE_RUN)


def nonempty(tokens: Column) -> Column:
    """Drop empty strings from an array of tokens."""
    return F.filter(tokens, lambda t: t != F.lit(""))


def pattern_tokens(c: Column | str, separator: str = NON_WORD_RUN) -> Column:
    """Lower-case and split at runs of ``separator``, keeping non-empty tokens only."""
    return nonempty(F.split(F.lower(_col(c)), separator))


def context_pattern(prefix: str, escape: bool = False) -> str:
    """Regex for a prefix, then ASCII whitespace, then one ASCII word.

    The prefix is a case-sensitive regex with no word boundary unless ``escape``
    is set, in which case it is matched literally.
    """
    head = re.escape(prefix) if escape else prefix
    return head + ASCII_SPACE_RUN + ASCII_WORD_RUN


def find_all(c: Column | str, pattern: str) -> Column:
    """Every non-overlapping whole match of ``pattern``, left to right."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def ngrams(tokens: Column, n: int, sep: str = " ") -> Column:
    """All runs of ``n`` consecutive tokens joined with ``sep``; empty when too short.

    ``tokens`` is evaluated once per start position, so pass a column reference
    (materialize the token array in an earlier ``select``), not an expression.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    size = F.size(tokens)
    starts = F.sequence(F.lit(1), size - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), sep))
    return F.when(size >= F.lit(n), grams).otherwise(F.array().cast("array<string>"))
