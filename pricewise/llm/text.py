"""Column helpers shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone, unlike ``lower``."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def spaced_words(text: Column) -> Column:
    """The words of a text, each followed by one space.

    Words are runs of digits, letters (A-Z lower-cased) and characters beyond ASCII.
    """
    return F.ltrim(F.regexp_replace(F.concat(ascii_lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++", " "))


def others(df: DataFrame, *replaced: str) -> list[str]:
    """Names of the columns of ``df`` that an operator's own columns do not replace, quoted for ``col``."""
    taken = {name.lower() for name in replaced}
    return [name for name in df.columns if name.lower() not in taken]


def quoted(name: str) -> Column:
    """The column called exactly ``name``, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(df: DataFrame, *replaced: str) -> Column:
    """One struct with all columns of ``df`` but the replaced ones, safe from name clashes in joins."""
    kept = others(df, *replaced)
    return F.struct(*[quoted(name) for name in kept]) if kept else F.struct(F.lit(None).alias("none"))
