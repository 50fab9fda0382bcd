"""The whitespace word count equals a direct Python rendering of its rules on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

TRIM = "".join(chr(i) for i in range(0x21))
# Letters whose lower-casing agrees between Python and the JVM, plus every kind of blank.
ALPHABET = "aZéÉß_1.,'  \t\x0b\x0c\r\x00\x01\x1f"


def tokens(line: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\x0c\r]+", line.strip(TRIM).lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


WORDS = st.text(alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFF), max_size=4)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(WORDS, st.integers(min_value=1, max_value=3)), min_size=1, max_size=30, unique_by=lambda t: t[0]))
def test_chunked_concatenation_equals_plain_sort(spark, pairs):
    from weft.operators.relational import group_concat

    df = spark.createDataFrame(pairs, "word string, count long")
    got = {r["count"]: r.words for r in group_concat(df, "count", "word", out="words").collect()}
    want = {}
    for word, count in pairs:
        want.setdefault(count, []).append(word)
    assert got == {c: "\t".join(sorted(ws)) for c, ws in want.items()}
