"""Skew-safe lookup joins.

Citation data is skewed: one paper can be cited by a tenth of all rows, and the
centre of a component star is adjacent to every member. A plain shuffle join on
such a key sends all of its rows to one task. ``lookup_join`` splits the work:
rows whose key is hot are joined map-side against a broadcast of just the hot
keys' dimension rows, and only the remaining rows are shuffled.

Hot keys come from a count (exact, or over a Bernoulli sample that only detects
them; no row is ever dropped from a result) and are capped at ``max_keys`` by a
top-k, so the list brought to the driver and the broadcast built from it both
have a proven size bound whatever the data size.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_MIN_SAMPLED = 200
DEFAULT_MAX_HOT_KEYS = 1000


def hot_key_list(
    counts: DataFrame,
    key: str,
    count_col: str,
    min_count: int,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> list:
    """The at most ``max_keys`` keys of ``counts`` with ``count_col >= min_count``,
    most frequent first."""
    rows = (
        counts.where(F.col(count_col) >= min_count)
        .orderBy(F.col(count_col).desc(), F.col(key))
        .limit(max_keys)
        .select(key)
        .collect()
    )
    return [r[0] for r in rows]


def sampled_hot_key_list(
    df: DataFrame,
    key: str,
    *,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    min_sampled: int = DEFAULT_MIN_SAMPLED,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
    seed: int = 17,
) -> list:
    """Keys seen at least ``min_sampled`` times in a ``fraction`` sample of ``df``."""
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return hot_key_list(counts, "k", "n", min_sampled, max_keys)


def lookup_join(
    facts: DataFrame,
    dims: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    hot: Sequence | None = None,
    **sample_options,
) -> DataFrame:
    """Join ``facts`` to ``dims`` on ``facts[fact_key] == dims[dim_key]``.

    ``dims`` must hold at most one row per key (a lookup table); ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``hot`` is a bounded
    list of hot key values; when omitted it is found by sampling ``facts``.
    Output columns are those of the plain join with ``dims[dim_key]`` dropped.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = sampled_hot_key_list(facts, fact_key, **sample_options)
    dim_cols = [c for c in dims.columns if c != dim_key]
    keep = [F.col(f"f.{c}") for c in facts.columns]
    if how in ("inner", "left"):
        keep += [F.col(f"d.{c}") for c in dim_cols]

    def join(part: DataFrame, dim_part: DataFrame) -> DataFrame:
        f, d = part.alias("f"), dim_part.alias("d")
        joined = f.join(d, F.col(f"f.{fact_key}") == F.col(f"d.{dim_key}"), how)
        return joined.select(*keep) if how in ("inner", "left") else joined.select(facts.columns)

    if not hot:
        return join(facts, dims)
    values = list(hot)
    is_hot = F.col(fact_key).isin(values)
    hot_facts = facts.where(is_hot)
    cold_facts = facts.where(~is_hot | F.col(fact_key).isNull())
    # One dimension row per hot key at most, so this broadcast is bounded.
    hot_dims = F.broadcast(dims.where(F.col(dim_key).isin(values)))
    return join(hot_facts, hot_dims).unionByName(join(cold_facts, dims))
