"""Building blocks for regular expressions that run on every row."""

import re


def char_class(characters: str) -> str:
    """Build a regex character class that lists each of the given ASCII characters explicitly.

    Java matches listed characters with a lookup table, in a tight loop under a greedy ``*``
    or ``+``. Ranges, negations and possessive quantifiers require several calls per character.
    """
    return f"[{re.escape(characters)}]"
