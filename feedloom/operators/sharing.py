"""Silver posts for sharing: authors can still be counted and linked, but not named."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTHOR_COLUMNS = {
    "author": "user_id",
    "original_author": "original_user_id",
    "reply_to_author": "reply_to_user_id",
    "quoted_author": "quoted_user_id",
}


class Secret:
    """A text that shows itself neither in messages nor in plans."""

    def __init__(self, text: str):
        if not text:
            raise ValueError("the secret is empty")
        self._key = text.encode()

    def __repr__(self) -> str:
        return "Secret(...)"

    def pseudonym(self, value: str) -> str:
        return hmac.new(self._key, value.encode(), hashlib.sha256).hexdigest()


def pseudonym(ids: Column, secret: Secret) -> Column:
    """A keyed digest of each id: equal for equal ids and not to be made or undone without the secret.

    This is a Python function, since the secret would be part of the query's text in SQL.
    """

    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        names = {v: secret.pseudonym(v) for v in values.dropna().unique()}
        return values.map(names, na_action="ignore").astype(object).where(values.notna(), None)

    return masked(ids)


def masked_posts(posts: DataFrame, secret: Secret) -> DataFrame:
    """One row per post with pseudonyms for authors, ``@user`` for names in texts, and no other author column."""
    unnamed = [F.regexp_replace(c, "@[A-Za-z0-9_]+", "@user").alias(c) for c in ("text", "quoted_text")]
    return posts.select(
        "tweet_id",
        "created_at",
        *[pseudonym(F.col(c), secret).alias(name) for name, c in AUTHOR_COLUMNS.items()],
        *unnamed,
        F.when(F.col("mentions").isNotNull(), F.size("mentions")).alias("mention_count"),
    )
