"""Column functions: built-in Spark expressions only, so plans stay in whole-stage codegen."""
from streamkit.functions.time import (
    epoch_millis_to_timestamp,
    floor_time,
    utc_date,
    years_between,
)
from streamkit.functions.fields import (
    FieldSpec,
    parse_fields,
    strict_int,
    strict_long,
)

__all__ = [
    "FieldSpec",
    "epoch_millis_to_timestamp",
    "floor_time",
    "parse_fields",
    "strict_int",
    "strict_long",
    "utc_date",
    "years_between",
]
