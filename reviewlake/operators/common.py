"""Small building blocks the analyses share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHINESE, MEXICAN, AMERICAN = "Chinese", "Mexican", "American"


def top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """First ``n`` rows in a total order; ``orderBy`` next to ``limit`` plans
    as a per-partition top-k followed by one small merge."""
    return df.orderBy(*order).limit(n)


def spread_join(facts: DataFrame, dim: DataFrame, key: str, deal_by: str, parts: int = 1000) -> DataFrame:
    """Inner join on ``key`` that deals busy keys over many tasks.

    A key is busy when it holds more than one in ``parts`` rows of ``facts``. Its rows are dealt by the
    column ``deal_by`` and each share meets a copy of the key's ``dim`` rows. Fewer than ``parts`` keys can
    be busy, so their list is sent to every task however large the tables are."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    busy = counts.filter(F.col("n") * parts > total).select(key, F.ceil(F.col("n") * parts / total).alias("copies"))
    busy = F.broadcast(busy)
    share = F.coalesce(F.pmod(F.xxhash64(deal_by), F.col("copies")), F.lit(0).cast("bigint"))
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("copies", F.lit(1).cast("bigint")) - 1))
    dealt = facts.join(busy, key, "left").withColumn("share", share).drop("copies")
    copied = dim.join(busy, key, "left").withColumn("share", copies).drop("copies")
    return dealt.join(copied, [key, "share"]).drop("share")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null, not an error, when either side has
    no variation or fewer than two pairs remain; pairs with a null drop out."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    # regr_* take (y, x) and use only rows where both are non-null.
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def strict_american(text: Column) -> Column:
    return text.contains("American (Traditional)") | text.contains("American (New)")


def cuisine_first_broad(text: Column) -> Column:
    """First true of Chinese, any American, Mexican (case-sensitive)."""
    return (
        F.when(text.contains(CHINESE), F.lit(CHINESE))
        .when(text.contains(AMERICAN), F.lit(AMERICAN))
        .when(text.contains(MEXICAN), F.lit(MEXICAN))
    )


def cuisine_first_strict(text: Column) -> Column:
    """First true of Chinese, Mexican, American (Traditional) or (New)."""
    return (
        F.when(text.contains(CHINESE), F.lit(CHINESE))
        .when(text.contains(MEXICAN), F.lit(MEXICAN))
        .when(strict_american(text), F.lit(AMERICAN))
    )


def cuisine_all(text: Column) -> Column:
    """Every true one of Chinese, Mexican, strict American, as a list."""
    return F.filter(
        F.array(
            F.when(text.contains(CHINESE), F.lit(CHINESE)),
            F.when(text.contains(MEXICAN), F.lit(MEXICAN)),
            F.when(strict_american(text), F.lit(AMERICAN)),
        ),
        lambda c: c.isNotNull(),
    )


def stack_counts(df: DataFrame, label: str, value: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Turn one wide row of named counts into one row per label."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(lbl).alias(label), F.col(c).alias(value)) for lbl, c in pairs])).alias("s")
    ).select("s.*")
