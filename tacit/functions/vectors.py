"""Expressions over vectors stored as ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )


def norm(vector: str) -> Column:
    """Return the Euclidean (L2) norm of a vector column."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))")


def seeded_normal_vector(key: str, length: int, mean: float, stdev: float) -> Column:
    """Generate a vector of independent normal samples seeded by ``key``, a comma-separated list of SQL expressions.

    Unlike ``randn``, the result is deterministic across repartitioning and task retries: two hashes of the key
    and element index give two uniform samples, which the Box-Muller transform converts to a normal sample.
    """

    def uniform_sql(stream: int) -> str:
        return f"((shiftrightunsigned(xxhash64({key}, f, {stream}), 12) + 0.5D) / {2**52}D)"

    normal_sql = f"sqrt(-2D * ln({uniform_sql(0)})) * cos(2D * pi() * {uniform_sql(1)})"
    return F.expr(
        f"transform(sequence(0, {length - 1}), f -> {mean}D + {stdev}D * {normal_sql})"
    )


def entries(vector: str = "vec") -> Column:
    """Explode a vector column into one ``(factor, value)`` row per element."""
    return F.posexplode(vector).alias("factor", "value")
