"""Yes/no flags stored as free text.

Yes is ``si`` or ``s`` once the text is in NFC form, trimmed of spaces and lower-cased with
``ì`` read as ``i``.  The only decomposed sequences that NFC turns into a letter of those two
words are ``i`` followed by a combining grave accent (U+0300 or its duplicate U+0340), so
replacing those pairs gives the same answer as full normalization while staying a plain codegen
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two spellings of yes, after normalization.
YES = ("si", "s")


def _normalized(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c))
    t = F.regexp_replace(t, "i[\u0300\u0340]", "i")
    return F.translate(t, "\u00ec", "i")


def flag_yes(c) -> Column:
    """True when the flag reads yes; NULL and every other value give False."""
    return F.coalesce(_normalized(c).isin(*YES), F.lit(False))


def flag_or_null(c) -> Column:
    """True or False as :func:`flag_yes`, but NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(_normalized(c).isin(*YES))
