"""Word splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Split at every single ASCII space, keeping empty words.

    Repeated, leading or trailing spaces give the empty word, and an empty text gives
    one empty word. Tabs and punctuation stay inside words; case is kept.
    """
    return F.split(text, " ", -1)
