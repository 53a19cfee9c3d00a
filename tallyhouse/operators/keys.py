"""Key generation: sequential surrogate keys for dimensions and UUIDs for transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions.draws import DEFAULT_SEED, SeededRandom
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.sources.tables import union_all


def get_max_key(key: str, *tables: DataFrame) -> int:
    """Return the maximum value of ``key`` across all tables, or 0 if there is none."""
    max_key = (
        union_all(table.select(key) for table in tables).agg(F.max(key)).first()[0]
    )
    return max_key or 0


def assign_surrogate_keys(
    df: DataFrame, key: str, order: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Assign consecutive keys in a unique ``order``, starting after the maximum stored key."""
    max_key = stored.select(coalesce(F.max(key), lit(0))).scalar()
    return with_row_numbers(df, order, key, after=max_key)


def assign_uuids(
    df: DataFrame, id_col: str, seed: int | str = DEFAULT_SEED
) -> DataFrame:
    """Add a ``transaction_id`` that depends only on the seed and the unique column ``id_col``."""
    return df.withColumn(
        "transaction_id", SeededRandom(id_col, seed).uuid("transaction_id")
    )
