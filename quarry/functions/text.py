"""String normalisation, tokenisation and word n-grams."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def norm_name(c: Column) -> Column:
    """Event name normal form: white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def words(text: Column) -> Column:
    """Array of lower-cased words (letter/digit runs) of ``text``."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def word_ngrams(word_array: Column, n: int) -> Column:
    """Array of the space-joined runs of ``n`` consecutive words; empty when too short.

    ``word_array`` should be a column computed in an earlier projection (see
    :func:`with_words`): the lambda below reads it once per gram, and an
    inline expression there would be re-evaluated for every gram.
    """
    count = F.size(word_array) - (n - 1)
    grams = F.transform(F.sequence(F.lit(1), count),
                        lambda i: F.array_join(F.slice(word_array, i, n), " "))
    return (F.when(word_array.isNull(), F.lit(None).cast("array<string>"))
            .when(count >= 1, grams).otherwise(F.array().cast("array<string>")))


def collapse_spaces(c: Column) -> Column:
    """Strip white space at both ends and replace inner runs by one space."""
    return F.regexp_replace(strip_ws(c), r"[ \t\n\u000b\f\r]+", " ")


def with_words(df, text_col: str = "text", out: str = "words"):
    """``df`` with an array column ``out`` of the words of ``text_col``."""
    return df.withColumn(out, words(F.col(text_col)))


def _gram_hash_lists(texts, n: int):
    import numpy as np
    import regex
    import xxhash

    word_re = regex.compile(WORD_PATTERN)
    out = []
    for t in texts:
        if t is None:
            out.append(None)
            continue
        w = [x.lower() for x in word_re.findall(t)]
        grams = {" ".join(w[i:i + n]) for i in range(len(w) - n + 1)}
        h = np.fromiter((xxhash.xxh64_intdigest(g.encode()) for g in grams), dtype=np.uint64,
                        count=len(grams))
        out.append(h.view(np.int64))
    return out


def gram_hashes(text: Column, n: int) -> Column:
    """Distinct 64-bit hashes (xxHash64) of the word ``n``-grams of ``text``.

    Words are maximal runs of Unicode letters and digits, lower-cased; a text
    with fewer than ``n`` words gives an empty array, a null text null.
    Runs as an Arrow-batched pandas UDF: tokenising and hashing a document is
    one vectorised step instead of one interpreted lambda call per gram.
    """
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_gram_hash_lists(texts, n))

    return F.pandas_udf(run, "array<bigint>")(text)
