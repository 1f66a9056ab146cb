"""Pack a join's pass-through string columns into one delimited column to reduce shuffle size.

A shuffle stores an offset, a length and padding for every column, which is significant overhead for short strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, split

from partyloom.operators.once import with_columns_computed_once

_SEPARATOR, _ESCAPE = "\x1f", "\x1e"


def pack_columns(
    df: DataFrame, columns: Sequence[str], packed_column: str
) -> DataFrame:
    """Replace the string ``columns`` with a single delimited ``packed_column``.

    Values that are unsafe to split are hex-encoded after an escape character. A lone escape character encodes null.
    """

    def encode_field(value: str) -> str:
        needs_escaping = f"contains({value}, '{_SEPARATOR}') OR startswith({value}, '{_ESCAPE}') OR NOT is_valid_utf8({value})"
        return f"coalesce(if({needs_escaping}, concat('{_ESCAPE}', hex({value})), {value}), '{_ESCAPE}')"

    fields = (expr(encode_field(f"`{name}`")) for name in columns)
    return df.withColumn(packed_column, concat_ws(_SEPARATOR, *fields)).drop(*columns)


def unpack_columns(
    df: DataFrame, columns: Sequence[str], packed_column: str
) -> DataFrame:
    """Restore the ``columns`` that ``pack_columns`` encoded in ``packed_column``, byte for byte."""

    def decode_field(field: str) -> str:
        unescaped = f"if({field} = '{_ESCAPE}', NULL, CAST(unhex(substr({field}, 2)) AS STRING))"
        return f"if(startswith({field}, '{_ESCAPE}'), {unescaped}, {field})"

    df = with_columns_computed_once(df, {"_fields": split(packed_column, _SEPARATOR)})
    decoded_columns = {
        name: expr(decode_field(f"_fields[{index}]"))
        for index, name in enumerate(columns)
    }
    return df.withColumns(decoded_columns).drop(packed_column, "_fields")
