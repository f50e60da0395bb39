"""Sentiment scorers: a deterministic built-in one and a hook for user models.

A scorer adds ``sentiment_score``, ``sentiment_magnitude`` and ``salience``
(each in [0, 1)) to rows of entity mentions.  The built-in scorer derives
them from a 64-bit hash of the mention, so it is reproducible, needs no
model and runs in generated code; it stands in where no model is deployed.
A user model runs through :func:`pandas_scorer`, which applies a pandas
function to Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.text import entity_tokens

SCORE_COLUMNS = ["sentiment_score", "sentiment_magnitude", "salience"]

_MANTISSA = (1 << 53) - 1


def unit_hash(*cols: Column, salt: str) -> Column:
    """A value in [0, 1) from a 64-bit hash of the columns and a salt."""
    h = F.xxhash64(F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))).cast("double")


def hash_scorer(df: DataFrame, identity: Sequence[str] = ("id", "token_pos", "entity")) -> DataFrame:
    """Deterministic stand-in scores from the mention's identity."""
    cols = [F.col(c) for c in identity]
    return df.withColumns({name: unit_hash(*cols, salt=name) for name in SCORE_COLUMNS})


#: Words of the built-in model.
POSITIVE_WORDS = ["moon", "hodl", "buy", "pump", "rally", "bullish", "long", "up"]
NEGATIVE_WORDS = ["sell", "dip", "dump", "crash", "bearish", "short", "down"]


def word_list_scorer(positive: Sequence[str] = POSITIVE_WORDS,
                     negative: Sequence[str] = NEGATIVE_WORDS) -> Callable[[DataFrame], DataFrame]:
    """A sentiment model that counts positive and negative tokens of ``text``.

    The score is ``(1 + p) / (2 + p + n)``, one half without any such word;
    the magnitude is the share of tokens that are such words, and the salience
    the share of tokens that name the entity, both with one token more, so that they stay below 1.
    """
    def score(df: DataFrame) -> DataFrame:
        words = entity_tokens("text")
        count = lambda test: F.size(F.filter(words, test))
        p, n = (count(lambda w: w.isin(list(known))) for known in (positive, negative))
        total = F.greatest(F.size(words), F.lit(0)) + 1
        return df.withColumns({"sentiment_score": (1 + p) / (2 + p + n), "sentiment_magnitude": (p + n) / total,
                               "salience": count(lambda w: w == F.col("entity")) / total})

    return score


def pandas_scorer(model: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Wrap a pandas model (rows in, the three score columns out) as a scorer."""

    def score(df: DataFrame) -> DataFrame:
        out_schema = T.StructType(list(df.schema.fields) + [
            T.StructField(c, T.DoubleType(), False) for c in SCORE_COLUMNS])

        def apply(batches):
            for pdf in batches:
                scores = model(pdf)
                yield pd.concat([pdf.reset_index(drop=True),
                                 scores[SCORE_COLUMNS].reset_index(drop=True)], axis=1)

        return df.mapInPandas(apply, out_schema)

    return score
