"""Column expressions for word tokens.

Text is cut at every space, CR and LF only, so tabs, no-break spaces and punctuation
stay inside tokens. A piece counts as a token when it holds a character other than
tab, vertical tab, form feed, Unicode space separators, U+2028, U+2029 and U+FEFF,
the characters that a JavaScript ``trim`` removes once CR and LF are gone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, carriage return, line feed.
SEPARATORS = r"[ \r\n]"

# A character that makes a piece a token (anything but the blanks listed above).
NON_BLANK = r"[^\t\x0B\f\p{Zs}\x{2028}\x{2029}\x{FEFF}]"


def token_array(text: Column) -> Column:
    """The tokens of ``text`` in order, as an array; null text gives null."""
    return F.filter(F.split(text, SEPARATORS, -1), lambda piece: piece.rlike(NON_BLANK))


def word(token: Column) -> Column:
    """The lower-case form of a token.

    Spark lower-cases with the JVM's full default mapping, which applies the
    final-sigma rule and maps dotted capital I to i plus U+0307; there is no
    Unicode normalization, so composed and decomposed accents stay different.
    """
    return F.lower(token)
