"""Small fixed lookup tables expressed as map literals."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average video runtime in minutes for each trending category id; ids not
# listed have no runtime.  Category 29 is listed once, with 13.7.
CATEGORY_RUNTIME_MINUTES = {
    1: 4.4, 2: 15.0, 10: 7.2, 15: 6.6, 17: 4.6, 19: 10.9, 20: 11.3, 22: 17.3,
    23: 12.8, 24: 9.3, 25: 5.2, 26: 16.6, 27: 12.96, 28: 21.4, 29: 13.7,
    30: 30.8, 43: 21.1, 44: 21.2,
}


def map_lookup(c, mapping: dict, key_type: str = "bigint", value_type: str = "double") -> Column:
    """Look ``c`` up in a literal map; an unknown key or NULL gives NULL.

    The map is a literal inside the expression, so the lookup is a hash probe
    in generated code with no join and no shuffle.
    """
    c = F.col(c) if isinstance(c, str) else c
    pairs = chain.from_iterable(
        (F.lit(k).cast(key_type), F.lit(v).cast(value_type)) for k, v in mapping.items()
    )
    table = F.create_map(*pairs)
    return F.when(c.isNotNull(), F.try_element_at(table, c.cast(key_type)))
