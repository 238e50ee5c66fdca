"""Windows of embedding vectors.

Every token gets its vector by one join, before windows are made; an unknown id
becomes zeros. Text repeats few words very often, so ids that fill more than one
task are counted first, and their tokens are dealt over as many tasks as they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS
from slidetrain.operators.windows import sliding_windows

ROWS_PER_TASK = 1_000_000


def zeros(embedding_dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), embedding_dim)


def embed_tokens(tokens: DataFrame, lookup: DataFrame, embedding_dim: int = 4, pos_col: str = "pos",
                 rows_per_task: int = ROWS_PER_TASK, missing: Column | None = None) -> DataFrame:
    """``tokens`` with ``vector`` (``missing`` or zeros for an unknown id) and ``unknown`` (1 for such an id, else 0)."""
    if embedding_dim < 1:
        raise ValueError("embedding_dim must be at least 1")
    # At most one id per rows_per_task tokens is that frequent, so this table is small.
    frequent = F.broadcast(tokens.groupBy("token_id").count().where(F.col("count") > rows_per_task)
                           .select("token_id", F.ceil(F.col("count") / rows_per_task).cast("bigint").alias("_parts")))
    dealt = tokens.join(frequent, "token_id", "left").withColumn(
        "_part", F.coalesce(F.pmod(F.col(pos_col), F.col("_parts")), F.lit(0)))
    copies = lookup.select("token_id", "embedding").join(frequent, "token_id", "left").select(
        "token_id", "embedding", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part"))
    return dealt.join(copies, ["token_id", "_part"], "left").select(
        *tokens.columns, F.coalesce("embedding", zeros(embedding_dim) if missing is None else missing).alias("vector"),
        F.col("embedding").isNull().cast("int").alias("unknown"))


def embed_windows(tokens: DataFrame, lookup: DataFrame, window_size: int = 4, embedding_dim: int = 4,
                  group_cols: Sequence[str] = (), pos_col: str = "pos", keep_ids: bool = False,
                  rows_per_task: int = ROWS_PER_TASK, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(group..., pos, features, label, unknown) for every window of a dense token sequence.

    features concatenates the context's vectors, oldest first; label is the
    target's vector; unknown counts the ids among the w + 1 without a vector.
    Vectors of another width are used as they are. ``keep_ids`` adds context and
    target, the ids themselves.
    """
    embedded = embed_tokens(tokens, lookup, embedding_dim, pos_col, rows_per_task)
    token = F.struct(*(["token_id"] if keep_ids else []), "vector", "unknown")
    windows = sliding_windows(embedded.select(*group_cols, pos_col, token.alias("_t")), window_size, pos_col=pos_col,
                              value_col="_t", group_cols=group_cols, block_rows=block_rows)
    unknown = F.aggregate("context.unknown", F.col("target.unknown"), lambda n, u: n + u)
    ids = [F.col(f"{c}.token_id").alias(c) for c in ("context", "target")] if keep_ids else []
    return windows.select(*group_cols, "pos", *ids, F.flatten("context.vector").alias("features"),
                          F.col("target.vector").alias("label"), unknown.alias("unknown"))
