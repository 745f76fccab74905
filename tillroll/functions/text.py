"""Unicode-aware white-space handling as JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII spaces and controls \t\n\v\f\r, next line, no-break
# space, Ogham space, the en/em space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# The same characters as a plain set, for native trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text that starts and ends with a visible ASCII character, and such text with
# nothing but single spaces between its words: most values, which stay as they are.
STRIPPED_PATTERN = r"(?s)^[!-~](.*[!-~])?\z"
COLLAPSED_PATTERN = r"^[!-~]+( [!-~]+)*\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.when(col.rlike(STRIPPED_PATTERN), col).otherwise(F.btrim(col, F.lit(WHITESPACE_CHARS)))


def collapse_ws(col: Column) -> Column:
    """Turn every run of Unicode white space into one space, then strip."""
    collapsed = F.btrim(F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " "), F.lit(WHITESPACE_CHARS))
    return F.when(col.rlike(COLLAPSED_PATTERN), col).otherwise(collapsed)
