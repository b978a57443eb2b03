"""Column expressions shared by the operators.  All run in the JVM, inside codegen where Spark allows."""

from tessera.functions.text import nfc, folded_text, text_length, split_multivalued
from tessera.functions.flags import flag_yes, flag_or_null
from tessera.functions.dates import completed_years
from tessera.functions.keys import row_key

__all__ = [
    "nfc",
    "folded_text",
    "text_length",
    "split_multivalued",
    "flag_yes",
    "flag_or_null",
    "completed_years",
    "row_key",
]
