"""Token counts of whole texts, without keeping the ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.llm.word_tokens import groups, library_encoder


def token_count(text: Column, tokenizer_path: str) -> Column:
    """How many tokens the tokenizer file gives for ``text``; a null counts as empty.

    No begin, end or other tokens are added.  Each Arrow batch is worked off
    in groups of about equal size, and texts are encoded in stretches cut
    where no token can cross, so a very long text needs no more memory than
    its own size.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = library_encoder(tokenizer_path)
        return pa.array([len(ids) // 4 for group in groups(texts) for ids in encoder.encode(group)], pa.int64())

    return count(text)
