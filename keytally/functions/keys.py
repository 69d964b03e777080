"""Key text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_key_text(text: str | None) -> str | None:
    """Unicode NFC, surrounding white space removed, then lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def canonical_key(keys: pd.Series) -> pd.Series:
    """Vectorised ``canonical_key_text``; Spark has no Unicode normalisation."""
    return keys.map(canonical_key_text, na_action="ignore")


# White space that Python's str.strip removes from ASCII text.
_ASCII_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f ]"


def is_ascii(text) -> F.Column:
    return text.rlike(r"\A[\x00-\x7f]*\z")


def canonical_ascii_key(text) -> F.Column:
    """``canonical_key`` for ASCII text, with built-ins: NFC leaves ASCII
    unchanged, so only trimming and lower-casing remain."""
    return F.lower(F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", ""))
