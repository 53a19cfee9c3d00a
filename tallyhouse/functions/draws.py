"""Deterministic random values.

``rand(seed)`` depends on partitioning, so a rerun, or a task retry after executor loss, can give a
row a different value. These values are derived only from a hash of the seed, the field name and
the row id.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    get,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)

from tallyhouse.schema import MONEY

DEFAULT_SEED = 42
CENT = Decimal("0.01")


@dataclass(frozen=True)
class SeededRandom:
    """Generator of uniform random values, keyed by the ``row_id`` column.

    Values generated with different names are independent. All ranges are inclusive.
    """

    row_id: str
    seed: int | str = DEFAULT_SEED

    def index(self, name: str, size: int) -> Column:
        """Generate an integer from 0 to ``size - 1``."""
        return pmod(xxhash64(lit(f"{self.seed}:{name}"), self.row_id), lit(size))

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.index(name, len(values)).cast("int"))

    def amount(self, name: str, low: Decimal, high: Decimal) -> Column:
        cents = self.index(name, int((high - low) / CENT) + 1)
        return (cents * CENT + low).cast(MONEY)

    def day(self, name: str, start: date, end: date) -> Column:
        return date_add(
            lit(start), self.index(name, (end - start).days + 1).cast("int")
        )

    def uuid(self, name: str) -> Column:
        """Generate a UUID in version 3 (name-based) format, with 120 hash-derived bits."""
        digest = md5(concat_ws(":", lit(f"{self.seed}:{name}"), self.row_id))
        return concat_ws(
            "-",
            substring(digest, 1, 8),
            substring(digest, 9, 4),
            concat(lit("3"), substring(digest, 14, 3)),
            concat(lit("8"), substring(digest, 18, 3)),
            substring(digest, 21, 12),
        )
