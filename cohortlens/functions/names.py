"""Name comparison helpers: a comparable core of a game name and a
Ratcliff/Obershelp similarity of two cores.

Spark SQL has neither Unicode case folding nor compatibility decomposition,
so the core is computed in a vectorised pandas UDF; both helpers run once
per listed game, never per review.
"""

from __future__ import annotations

import difflib
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Trademark, registered, copyright and service-mark signs, deleted outright.
MARK_SIGNS = "™®©℠"
_DROP_MARKS = str.maketrans("", "", MARK_SIGNS)
_NOT_ALNUM = re.compile(r"[^0-9a-z]+")


def name_core(name: str | None) -> str:
    """Case-folded, sign-free, accent-free name with runs of anything other
    than ASCII letters and digits turned into single spaces; '' for None."""
    if name is None:
        return ""
    folded = name.casefold().translate(_DROP_MARKS)
    decomposed = unicodedata.normalize("NFKD", folded)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _NOT_ALNUM.sub(" ", bare).strip()


def core_similarity(a: str, b: str) -> float:
    """2M / (len a + len b) where M is the size of the matching blocks found
    by the longest-common-block recursion (no junk heuristics); 1.0 for two
    empty strings.  The order (a, b) matters on ties."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(StringType())
def _core_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda n: name_core(None if pd.isna(n) else n))


@F.pandas_udf(DoubleType())
def _similarity_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([core_similarity(name_core(None if pd.isna(x) else x),
                                      name_core(None if pd.isna(y) else y))
                      for x, y in zip(a, b)], dtype="float64")


def normalized_name(c: str | Column) -> Column:
    return _core_udf(F.col(c) if isinstance(c, str) else c)


def name_ratio(expected: str | Column, actual: str | Column) -> Column:
    """Similarity of the normalised names, NULL names read as ''."""
    e = F.col(expected) if isinstance(expected, str) else expected
    a = F.col(actual) if isinstance(actual, str) else actual
    return _similarity_udf(F.coalesce(e, F.lit("")), F.coalesce(a, F.lit("")))


def words(core: Column) -> Column:
    """Words of a normalised name; an empty name has none."""
    return F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, " "))


def is_edition(expected_core: Column, actual_core: Column) -> Column:
    """Actual is expected plus trailing words: expected has 2+ words and is a
    strict word prefix of actual."""
    e, a = words(expected_core), words(actual_core)
    return (F.size(e) >= 2) & (F.size(a) > F.size(e)) & (F.slice(a, 1, F.size(e)) == e)
